"""Test helpers for building small input tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from kerbline.operators.shapes import with_grid_shape
from kerbline.schemas import TABLES
from kerbline.sources.store import Table
from kerbline.statements import build_statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(day, hour=0):
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def count(point_id=1, year=2024, borough="Aldermoth", flow=100, **overrides):
    """Build a raw traffic count row. Columns without a default or an override are null."""
    return {
        "count_point_id": point_id,
        "year": year,
        "local_authority_name": borough,
        "all_motor_vehicles": flow,
        "latitude": 51.5,
        "longitude": -0.1,
        "loaded_at": make_timestamp(1),
    } | overrides


def make_raw_road(
    road_id="r",
    borough="Aldermoth",
    length_m=100.0,
    geometry="LINESTRING (0 51, 0 52)",
    **overrides,
):
    """Build a raw road row."""
    row = {
        "road_id": road_id,
        "borough": borough,
        "length_m": length_m,
        "geometry": geometry,
    }
    return (
        row
        | {"road_type": "A Road", "crs_source": "test", "loaded_at": make_timestamp(1)}
        | overrides
    )


def make_feed_record(point_id=1, **overrides):
    """Build a traffic feed record in the default region."""
    return {
        "count_point_id": point_id,
        "year": 2025,
        "region_name": "Capital",
        "latitude": 51.5,
        "longitude": 0,
    } | overrides


def page(
    pull_id,
    page_number,
    records=(),
    *,
    year=2025,
    status=200,
    attempts=1,
    body=None,
    **pagination,
):
    """Build a landed API page. The body defaults to the records and pagination fields as JSON."""
    return {
        "pull_id": pull_id,
        "year": year,
        "page": page_number,
        "status": status,
        "attempts": attempts,
        "fetched_at": make_timestamp(1),
        "body": (
            json.dumps({"data": list(records), **pagination}) if body is None else body
        ),
    }


def create_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in TABLES[table_name].items()
        ]
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dict rows, using the schema of the named input table."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


@cache
def staged_counts(data_dir, *filled):
    """Return staged counts from the reference SQL as dicts, dropping rows with a null in any `filled` column."""
    if filled:
        return [
            row
            for row in staged_counts(data_dir)
            if all(row[column] is not None for column in filled)
        ]
    return run_sql(data_dir, build_statement("stg_traffic_counts")).to_pylist()


def evaluate_expression(spark, expression, values, sql_type="string"):
    """Evaluate an expression over the `value` column and map each input value to its result."""
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {sql_type}"
    )
    result_df = (
        input_df.selectExpr(expression)
        if isinstance(expression, str)
        else input_df.select(expression)
    )
    return dict(zip(values, (row[0] for row in result_df.collect()), strict=True))


def create_shapes_df(spark, geometries, srid=None):
    """Parse WKT geometries into shapes in grid metres, using each WKT string as the `id`."""
    rows = [{"id": wkt, "geometry": wkt, "srid": srid} for wkt in geometries]
    return with_grid_shape(create_input_df(spark, "road_link", rows))


def make_square_ring(west, south, side_length):
    """Return the WKT ring of a square."""
    east = west + side_length
    north = south + side_length
    return f"({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south})"


def group_by_key(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def to_tuples(rows):
    """Convert a DataFrame, an Arrow table or a list of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Floats may differ by `tolerance` (absolute) or 1e-9 (relative)."""
    actual, expected = to_tuples(actual), to_tuples(expected)
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            str(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            -math.inf if row[i] is None else round(row[i], 3)
            for i in sorted(float_indices)
        ]

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df, data_dir, sql):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(table_name, after=0):
    """Allow `after` publishes of the table, then inject a failure before the next and expect the block to raise."""
    original_publish = Table.publish
    published_versions = []

    def publish_or_fail(table, version):
        if table.path.endswith(f"/{table_name}"):
            if len(published_versions) == after:
                raise OSError("stopped midway")
            published_versions.append(version)
        original_publish(table, version)

    with mock.patch.object(Table, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped midway"
    ):
        yield
