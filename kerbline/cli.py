"""Command-line interface: `kerbline QUERY DATA_DIR [options]`, with one option per query parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from kerbline.catalog import QUERIES
from kerbline.functions.boxes import Box
from kerbline.operators.materialize import materialize
from kerbline.session import build_session


def _parse_datetime(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_box(text: str) -> Box:
    """Parse a bounding box given as `xmin,ymin,xmax,ymax` in grid metres."""
    return Box(*map(float, text.split(",")))


_ARGUMENT_PARSERS = {
    datetime: _parse_datetime,
    Box: _parse_box,
    int: int,
    int | None: int,
    float: float,
}


def _add_query_subcommand(subparsers, name: str, query: Callable) -> None:
    description = inspect.getdoc(query)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_ARGUMENT_PARSERS.get(parameter.annotation, str),
            default=(
                datetime.now(UTC)
                if parameter.name == "loaded_at"
                else parameter.default
            ),
            help="default: %(default)s",
        )
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result, instead of showing its first rows",
    )


def build_parser(queries: Mapping[str, Callable] = QUERIES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Run a job or report on a data folder."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in queries.items():
        _add_query_subcommand(subparsers, name, query)
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] = QUERIES
) -> int:
    """Run a query and return exit code 1 if its result is a test report with failures, otherwise 0."""
    options = vars(build_parser(queries).parse_args(argv))
    query = queries[options.pop("query")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)

    result_df = query(build_session(), **options)
    failure_count = 0
    if "passed" in result_df.columns:
        report = materialize(result_df, failed="count_if(NOT passed)")
        result_df = report.rows
        failure_count = report.metrics["failed"]
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
    return 1 if failure_count else 0
