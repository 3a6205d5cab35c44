"""Estimate quantiles, distinct counts and frequent items using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import street_key
from kerbline.operators.materialize import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2^14 registers: about 8 kB per sketch, for a standard error under 1%.
DISTINCT_PRECISION = 14


def flow_quantiles(counts: DataFrame) -> DataFrame:
    """Return each borough's exact observation count and approximate flow QUANTILES (always observed values)."""
    quantiles = F.percentile_approx(
        "all_motor_vehicles", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        counts.dropna(subset=["borough", "all_motor_vehicles"])
        .groupBy("borough")
        .agg(F.count("*").alias("observations"), quantiles.alias("flows"))
        .selectExpr(
            "borough",
            "observations",
            *(f"flows[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def yearly_point_sketches(raw_counts: DataFrame) -> DataFrame:
    """Return the raw row count and a HyperLogLog sketch of count point IDs per borough and year."""
    return (
        raw_counts.selectExpr(
            "local_authority_name AS borough", "year", "count_point_id"
        )
        .dropna()
        .groupBy("borough", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("count_point_id", DISTINCT_PRECISION).alias("points"),
        )
    )


def estimate_distinct_points(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct count points per borough, plus a grand total (null borough)."""
    return sketches.rollup("borough").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("points")).alias("distinct_points"),
    )


def frequent_names(layer: DataFrame, min_share: float) -> DataFrame:
    """Find street names that account for at least `min_share` of named rows, without shuffling all names.

    A Misra-Gries sketch yields at most 2 / min_share candidates, with no false negatives. A second
    pass counts only those candidates, so the returned counts are exact.
    """
    names = layer.select(street_key("name_1").alias("road_name")).dropna()
    candidates = names.freqItems(["road_name"], min_share / 2).selectExpr(
        "explode(road_name_freqItems) AS candidate"
    )
    matched = names.join(
        F.broadcast(candidates), F.expr("road_name = candidate"), "left"
    )
    name_counts = materialize(
        matched.groupBy("candidate").count(), total="coalesce(sum(count), 0)"
    )
    total = F.lit(name_counts.metrics["total"]).cast("bigint")
    frequent = name_counts.rows.dropna().filter(F.col("count") / total >= min_share)
    return frequent.toDF("road_name", "estimated_rows").withColumn("total_rows", total)
