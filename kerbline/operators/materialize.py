"""Reliable checkpoints with row count and size statistics."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kerbline.functions.sql import Sql
from kerbline.sources.scratch import get_checkpoint_dir

_WORD_BYTES = 8


@dataclass(frozen=True)
class Materialized:
    """A checkpointed DataFrame with its row count, estimated in-memory size and any additional metrics."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: dict[str, Any]


def materialize(rows: DataFrame, **metrics: Sql) -> Materialized:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory, collecting statistics in the same pass.

    The result has no lineage and survives executor loss. `metrics` are aggregate expressions over all
    rows and need no extra scan.
    """
    get_checkpoint_dir(rows.sparkSession)
    row_size = " + ".join(
        _size(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    metric_exprs = {
        "_count": "count(*)",
        "_size": f"coalesce(sum({_WORD_BYTES}L + {row_size}), 0L)",
        **metrics,
    }
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    checkpointed_df = observed_df.checkpoint()
    values = observation.get
    return Materialized(
        checkpointed_df,
        values["_count"],
        values["_size"],
        {name: values[name] for name in metrics},
    )


def _fixed_size(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, StructType):
        field_sizes = [_fixed_size(field.dataType) for field in data_type]
        return None if None in field_sizes else 2 * _WORD_BYTES + sum(field_sizes)
    return (
        None
        if isinstance(data_type, (ArrayType, StringType, BinaryType))
        else _WORD_BYTES
    )


def _size(value: Sql, data_type: DataType) -> Sql:
    """Build a SQL expression that estimates a value's size in bytes within a row."""
    if fixed_size := _fixed_size(data_type):
        return f"{fixed_size}L"
    if isinstance(data_type, StructType):
        payload_size = " + ".join(
            _size(f"{value}.`{field.name}`", field.dataType) for field in data_type
        )
    elif not isinstance(data_type, ArrayType):
        payload_size = f"octet_length({value})"
    elif element_size := _fixed_size(data_type.elementType):
        payload_size = f"array_size({value}) * {element_size}L"
    else:
        payload_size = f"aggregate({value}, 0L, (bytes, item) -> bytes + {_size('item', data_type.elementType)})"
    return f"({2 * _WORD_BYTES}L + coalesce({payload_size}, 0L))"
