"""Column-level DataFrame operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from kerbline.functions.sql import Sql, struct
from kerbline.schemas import Schema


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, in order, filling missing columns with null."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def with_computed(df: DataFrame, **expressions: Sql) -> DataFrame:
    """Add expensive derived columns so that each is evaluated only once per row.

    A filter or join on an ordinary derived column is pushed below the projection, which inlines the
    expression at every reference. Predicates on a generator's output are not pushed down.
    """
    return df.selectExpr("*", f"inline(array({struct(**expressions)}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. They must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
