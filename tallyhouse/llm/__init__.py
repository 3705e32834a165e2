"""Prepare text corpora for language-model training: extraction, filtering, deduplication, tokenization and packing.

Each operator is a module of DataFrame transformations; ``queries`` applies them to a folder of tables.
"""
