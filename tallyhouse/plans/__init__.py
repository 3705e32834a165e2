"""Execution plan utilities: lineage truncation, size estimation and concurrent job submission."""
