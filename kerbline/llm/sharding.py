"""Partition documents into size-balanced shards of similar documents, using a k-d tree over their metadata.

All nodes in a level are split at once, each at the exact weighted median of its widest dimension, found with
a running total. Only a few numbers per document are shuffled; texts are shuffled once, at write time.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kerbline.functions.sql import Sql, double
from kerbline.llm.running import with_running_aggregates
from kerbline.llm.texts import TEXT_BYTES, TEXT_HASH
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import materialize

DIMENSIONS = ("log1p(octet_length(text))", "lang", "source")

# Identical texts are co-located unless their total size exceeds this fraction of a shard, which would cause skew.
MAX_GROUP_SHARE = 0.02


def plan_shards(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int = 256 * 2**20,
    dimensions: Sequence[Sql] = DIMENSIONS,
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `text_hash`, `text_crc32`, `size`, `shard` and `slot`.

    A document's size is the byte length of its `text` (0 if null) plus one separator byte. The shard count
    is `shards` if given, and is otherwise derived from `target_bytes` per shard. A node with an odd shard
    count is split proportionally rather than at the median. Documents are never split, so a very large one
    can leave a shard empty. `slot` is the zero-based row number within a shard, ordered by id with nulls
    first; duplicate rows each get their own slot.

    `dimensions` are SQL expressions over the documents. Numeric values are used directly, with null and
    non-finite values mapped to 0; other types are hashed. Extents are normalized by the global range, and
    ties go to the first dimension. Identical texts are placed at the minimum of their points.
    """
    if not dimensions or min(target_bytes, 1 if shards is None else shards) < 1:
        raise ValueError(
            "sharding needs a dimension, and a positive number of shards or bytes"
        )
    coordinates = ", ".join(
        _coordinate(documents, dimension) for dimension in dimensions
    )
    metadata = materialize(
        documents.selectExpr(
            "doc_id",
            f"{TEXT_HASH} AS text_hash",
            f"crc32({TEXT_BYTES}) AS text_crc32",
            f"length({TEXT_BYTES}) + 1L AS size",
            f"array({coordinates}) AS point",
            "monotonically_increasing_id() AS row",
        ),
        total="coalesce(sum(size), 0)",
        ranges=_normalized_extents([1] * len(dimensions)),
    )
    total_bytes = metadata.metrics["total"]
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)

    text_groups = metadata.rows.groupBy("text_hash").agg(
        (F.sum("size") > MAX_GROUP_SHARE * total_bytes / shards).alias("loose")
    )
    members = join_lookup(
        metadata.rows, materialize(text_groups.filter("loose")), ["text_hash"], "left"
    ).withColumn(
        "unit",
        F.expr("array(text_hash, IF(loose, xxhash64(doc_id), 0), IF(loose, row, 0))"),
    )
    units = members.groupBy("unit").agg(
        F.sum("size").alias("weight"), F.min("point").alias("point")
    )
    units = units.selectExpr("*", "0 AS shard", f"{shards} AS shards")
    for _ in range(math.ceil(math.log2(shards))):
        units = _bisect_nodes(
            materialize(units).rows,
            [extent or 1 for extent in metadata.metrics["ranges"]],
        )

    assigned = members.join(units.select("unit", "shard"), "unit").drop(
        "unit", "point", "loose"
    )
    numbered = with_running_aggregates(
        assigned, ["shard"], ["doc_id", "text_hash", "row"], number="1L"
    )
    return numbered.selectExpr(
        "doc_id", "text_hash", "text_crc32", "size", "shard", "number - 1 AS slot"
    )


def write_shards(documents: DataFrame, plan: DataFrame, path: str) -> None:
    """Write documents to a new Parquet directory per `plan`: one file per `shard=<n>` partition, sorted by `slot`.

    Existing `shard` and `slot` columns are replaced. Rows with the same id and text are written as copies of one row.
    """
    key_expr = "array(xxhash64(doc_id), {}) AS key".format
    keyed = documents.drop("shard", "slot").selectExpr(
        "struct(*) AS document", key_expr(TEXT_HASH)
    )
    assigned = keyed.dropDuplicates(["key"]).join(
        plan.selectExpr(key_expr("text_hash"), "shard", "slot"), "key"
    )
    ordered = (
        assigned.select("document.*", "shard", "slot")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)


def _coordinate(documents: DataFrame, dimension: Sql) -> Sql:
    if isinstance(documents.selectExpr(dimension).schema[0].dataType, NumericType):
        return f"IF(abs(double({dimension})) < double('Infinity'), double({dimension}), 0D)"
    return f"double(hash({dimension}))"


def _normalized_extents(ranges: Sequence[float]) -> Sql:
    """Build an aggregate expression for a group's extent (max - min) in each dimension, normalized by `ranges`."""
    extents = (
        f"(max(point[{axis}]) - min(point[{axis}])) / {double(axis_range)}"
        for axis, axis_range in enumerate(ranges)
    )
    return f"array({', '.join(extents)})"


def _bisect_nodes(units: DataFrame, ranges: Sequence[float]) -> DataFrame:
    """Assign each unit to a child node. A node is identified by its first `shard` and covers `shards` shards."""
    nodes = (
        units.groupBy("shard")
        .agg(
            F.sum("weight").alias("total"),
            F.expr(_normalized_extents(ranges)).alias("extents"),
        )
        .selectExpr(
            "shard",
            "total",
            "int(array_position(extents, array_max(extents))) - 1 AS axis",
        )
    )
    projected = join_lookup(units, materialize(nodes), ["shard"]).withColumn(
        "coordinate", F.expr("point[axis]")
    )
    return (
        with_running_aggregates(
            projected, ["shard"], ["coordinate", "unit"], through="weight"
        )
        .selectExpr(
            "*",
            "int(shards DIV 2) AS half",
            "through - weight / 2 < total * (half / shards) AS is_low",
        )
        .selectExpr(
            "unit",
            "weight",
            "point",
            "IF(is_low, shard, shard + half) AS shard",
            "IF(is_low, half, shards - half) AS shards",
        )
    )
