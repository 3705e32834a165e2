"""CLI entry point for the corpus queries: ``python -m tallyhouse.llm --help``."""

from tallyhouse.cli import main
from tallyhouse.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
