"""Command-line entry point for corpus queries: `python -m kerbline.llm QUERY DATA_DIR [options]`."""

import sys

from kerbline.catalog import discover_queries
from kerbline.cli import main
from kerbline.llm import queries

if __name__ == "__main__":
    sys.exit(main(queries=discover_queries(queries)))
