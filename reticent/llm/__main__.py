"""CLI entry point for corpus queries: `python -m reticent.llm <query> --data <folder>`."""

from reticent.cli import main
from reticent.llm import queries
from reticent.registry import discover_queries

main(queries=discover_queries(queries))
