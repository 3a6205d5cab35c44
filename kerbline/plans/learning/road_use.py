"""Identify road use categories by running k-means on each count point's vehicle mix."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_lookup
from kerbline.operators.latest import latest_rows
from kerbline.operators.materialize import materialize
from kerbline.plans.warehouse.staging import COUNT_KEY

log = logging.getLogger(__name__)

MIX_COLUMNS = (
    "cars_and_taxis",
    "lgvs",
    "all_hgvs",
    "two_wheeled_motor_vehicles",
    "pedal_cycles",
    "buses_and_coaches",
)

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2)


def latest_vehicle_mixes(counts: DataFrame) -> DataFrame:
    """Return each count point's vehicle shares for the latest year in which all six flows are valid."""
    total = " + ".join(MIX_COLUMNS)
    valid_counts = counts.select(*COUNT_KEY, *MIX_COLUMNS).dropna()
    valid_counts = valid_counts.filter(
        f"least({', '.join(MIX_COLUMNS)}) >= 0 AND {total} > 0"
    )
    latest = latest_rows(valid_counts, ["count_point_id"], newest_by="year")
    return latest.selectExpr(
        *COUNT_KEY, *(f"{column} / ({total}) AS {column}" for column in MIX_COLUMNS)
    )


def cluster_vehicle_mixes(counts: DataFrame, clusters: int) -> DataFrame:
    """Return each count point's `cluster` and the Euclidean `distance` from its vehicle mix to the centroid."""
    assigned = _assign_clusters(latest_vehicle_mixes(counts), clusters)
    mean_mix = F.struct(*(F.avg(column).alias(column) for column in MIX_COLUMNS))
    profiles = materialize(
        assigned.groupBy("cluster").agg(
            F.count("*").alias("points"), mean_mix.alias("mean")
        ),
        report="sort_array(collect_list(struct(cluster, points, mean)))",
    )
    for profile in profiles.metrics["report"]:
        log.info("cluster %d has %d points and the mean mix %s", *profile)
    squared_distance = " + ".join(
        f"pow({column} - mean.{column}, 2)" for column in MIX_COLUMNS
    )
    with_mean = join_lookup(assigned, profiles, ["cluster"])
    return with_mean.selectExpr(
        *COUNT_KEY, "cluster", f"sqrt({squared_distance}) AS distance"
    )


def _assign_clusters(mixes: DataFrame, clusters: int) -> DataFrame:
    mix_expr = f"array({', '.join(MIX_COLUMNS)})"
    materialized = materialize(mixes, varied=f"min({mix_expr}) < max({mix_expr})")
    if not materialized.metrics["varied"]:
        return materialized.rows.withColumn("cluster", F.lit(0))
    vectors = materialized.rows.withColumn(
        "features", array_to_vector(F.expr(mix_expr))
    )
    # The block solver fails when there are fewer distinct mixes than clusters.
    kmeans = KMeans(k=clusters, solver="row", predictionCol="cluster")
    models = [kmeans.setSeed(seed).fit(vectors) for seed in SEEDS]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
