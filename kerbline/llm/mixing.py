"""Weighted source mixing, interleaved so that any contiguous range approximates the target proportions.

Each source's documents are reshuffled every epoch, and their words are split into fixed-size blocks. Slot i
of the mix maps to the point i times the golden ratio, modulo 1. The sources' cumulative weights determine
which source that slot is assigned to, and a source's n-th slot holds its n-th block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.sql import double
from kerbline.llm.running import with_running_aggregates
from kerbline.llm.texts import TEXT_HASH
from kerbline.operators.joins import join_lookup, null_safe_join
from kerbline.operators.materialize import Materialized, materialize

WORD_COUNT = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"

_DOCUMENT_KEY_EXPRS = {
    "origin_hash": "xxhash64(doc_id, source)",
    "text_hash": TEXT_HASH,
}
_POINTS_PER_BIN = 1024
_STRIDE_CANDIDATES = 64


@dataclass(frozen=True)
class MixPlan:
    """A mapping from document word ranges to output positions. It holds no text; `apply_mix` applies it.

    `sizes` has a `row` id for each document, with its doc_id, source, size, source_size and target. Each record
    in `pieces` maps a span of length `words`, starting at `first_word` of a `row` in one `epoch`, to an `offset`
    within the block in a `slot`. Slots are numbered from 0 to `slots` - 1.
    """

    sizes: DataFrame
    pieces: DataFrame
    slots: int


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with null last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", weights[source_idx % len(cycle)])
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    epochs: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of documents (doc_id, source, text) by `weights`, totalling `volume` times their word count.

    Each source is capped at `epochs` passes, and any shortfall is redistributed among the other sources.
    Word targets are met exactly, so a source's last block may be partial and its last document truncated.

    A null source is treated like any other. Sources without a positive weight are excluded, and multiple
    positive weights for a source are summed. Null and blank texts have no words and are never sampled. Duplicate
    rows are separate documents, and other columns are ignored. The mix is deterministic for the same rows and
    seed, regardless of input order.
    """
    key_exprs = (f"{expr} AS {name}" for name, expr in _DOCUMENT_KEY_EXPRS.items())
    doc_sizes = documents.selectExpr(
        "doc_id", "source", *key_exprs, f"{WORD_COUNT} AS size"
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row", F.monotonically_increasing_id())
    ).rows

    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.expr("double(sum(weight)) AS weight"))
    )
    totals = null_safe_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
        "left",
    )
    sources = materialize(
        _with_target(totals.fillna({"weight": 0.0}), volume, epochs)
        .withColumn(
            "quota",
            F.expr(
                f"least(bigint(round(target)), floor({double(epochs)} * source_size))"
            ),
        )
        .withColumn("blocks", F.expr(f"(quota + {block_words - 1}) DIV {block_words}")),
        slots="coalesce(sum(blocks), 0)",
    )
    sizes = join_lookup(doc_sizes, sources, ["source"])
    pieces = null_safe_join(
        _split_into_blocks(sizes, block_words, seed),
        _build_schedule(sources),
        ["source", "block"],
    ).drop("block")
    doc_stats = sizes.select("row", "doc_id", "source", "size", "source_size", "target")
    return MixPlan(doc_stats, pieces, sources.metrics["slots"])


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the sampled documents with all their columns, in mix order, once per epoch that includes them.

    Each document is ordered by the position of its first word and returned in full, even if the plan truncates it.
    """
    keyed = documents.selectExpr(
        "struct(*) AS document",
        *(f"{expr} AS {name}" for name, expr in _DOCUMENT_KEY_EXPRS.items()),
    )
    start_positions = plan.pieces.filter("first_word = 0").select(
        *_DOCUMENT_KEY_EXPRS, "slot", "offset"
    )
    positioned = keyed.dropDuplicates(list(_DOCUMENT_KEY_EXPRS)).join(
        start_positions, list(_DOCUMENT_KEY_EXPRS)
    )
    # Slots are evenly sized, so they can be range-partitioned without sampling the texts first.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = positioned.repartitionById(
        num_partitions, F.expr(f"int(slot * {num_partitions} DIV {max(plan.slots, 1)})")
    )
    return partitioned.sortWithinPartitions("slot", "offset").select("document.*")


def golden_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride coprime to `num_slots` and close to `num_slots` divided by the golden ratio.

    Discrepancy grows with the terms of the continued fraction of stride / num_slots.
    """

    def discrepancy_score(stride: int) -> float:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(num_slots * (5**0.5 - 1) / 2)
    return min(
        range(max(ideal - _STRIDE_CANDIDATES, 1), ideal + _STRIDE_CANDIDATES),
        key=discrepancy_score,
    )


def _with_target(sources: DataFrame, volume: float, epochs: float) -> DataFrame:
    """Add `target` by water-filling: each source's weight times a common level, capped at its capacity.

    Sources saturate in order of cap / weight. Assuming that all preceding sources are saturated gives a
    lower bound on the level, and the true level is the maximum of these bounds.
    """
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(F.try_divide("cap", "weight"), "source")
    total_target = F.sum("source_size").over(global_window) * float(volume)
    allocated = F.coalesce(
        F.sum("cap").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    return (
        sources.withColumn(
            "cap", F.expr(f"IF(weight > 0, {double(epochs)} * source_size, 0)")
        )
        .withColumn("level", F.try_divide(total_target - allocated, remaining_weight))
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("level").over(global_window)),
        )
        .select("source", "source_size", "target")
    )


def _build_schedule(sources: Materialized) -> DataFrame:
    """Assign each `slot` a `source` and a `block`, its zero-based rank among that source's slots.

    The points are a permutation of the slot numbers, so each source gets exactly one slot per block.
    """
    num_slots = sources.metrics["slots"]
    points = sources.rows.sparkSession.range(num_slots).selectExpr(
        "id AS slot",
        f"bigint(CAST(id AS decimal(18)) * {golden_stride(num_slots)} % {max(num_slots, 1)}) AS point",
        f"point DIV {_POINTS_PER_BIN} AS bin",
    )
    source_ranges = (
        sources.rows.filter("blocks > 0")
        .withColumn("high", F.sum("blocks").over(Window.orderBy("source")) - 1)
        .selectExpr("source", "high - blocks + 1 AS low", "high")
        .withColumn(
            "bin",
            F.expr(
                f"explode(sequence(low DIV {_POINTS_PER_BIN}, high DIV {_POINTS_PER_BIN}))"
            ),
        )
    )
    assignments = join_lookup(
        points,
        materialize(source_ranges),
        ["bin"],
        condition="point BETWEEN low AND high",
    )
    ranked = with_running_aggregates(
        assignments.select("source", "slot"), ["source"], ["slot"], rank="1L"
    )
    return ranked.selectExpr("source", "rank - 1 AS block", "slot")


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents per epoch and split them at `block` boundaries, up to the source's quota."""
    shuffled = (
        sizes.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((quota - 1) DIV source_size)))")
        )
        .select(
            "row", "doc_id", "source", *_DOCUMENT_KEY_EXPRS, "size", "quota", "epoch"
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", *_DOCUMENT_KEY_EXPRS))
    )
    return (
        with_running_aggregates(
            shuffled, ["source"], ["epoch", "lot", "row"], through="size"
        )
        .selectExpr("*", "through - size AS start", "least(through, quota) AS stop")
        .filter("start < stop")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
            ),
        )
        .withColumn("begins", F.expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            *("row", "doc_id", "source", *_DOCUMENT_KEY_EXPRS, "epoch", "block"),
            f"begins % {block_words} AS offset",
            "begins - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - begins AS words",
        )
    )
