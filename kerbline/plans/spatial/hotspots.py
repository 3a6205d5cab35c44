"""Detect traffic hotspots independently of borough boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.proximity import POSITION_COLUMNS, with_cluster
from kerbline.plans.warehouse.staging import COUNT_KEY


def smoothed_cells(counts: DataFrame, cell_m: int) -> DataFrame:
    """Compute the yearly mean flow of each grid cell and of its 3x3 neighbourhood.

    `intensity` is the neighbourhood mean divided by the overall mean for that year.
    """
    cells = (
        counts.dropna(subset=["year", *POSITION_COLUMNS])
        .filter("all_motor_vehicles >= 0")
        .groupBy(
            "year",
            F.expr(f"floor(easting / {cell_m}) AS x"),
            F.expr(f"floor(northing / {cell_m}) AS y"),
        )
        .agg(F.count("*").alias("points"), F.sum("all_motor_vehicles").alias("flow"))
    )
    # Explode each cell's totals into the nine neighbourhoods that contain it.
    neighbourhoods = (
        cells.selectExpr("*", "explode(sequence(x - 1, x + 1)) AS cell_x")
        .selectExpr("*", "explode(sequence(y - 1, y + 1)) AS cell_y")
        .selectExpr("*", "x = cell_x AND y = cell_y AS own")
        .groupBy("year", "cell_x", "cell_y")
        .agg(
            F.expr("sum(IF(own, points, NULL)) AS count_points"),
            F.expr("sum(IF(own, flow / points, NULL)) AS mean_flow"),
            F.expr("sum(points) AS area_points"),
            F.expr("sum(flow) / sum(points) AS area_mean_flow"),
        )
        .filter("count_points IS NOT NULL")
    )
    yearly_means = cells.groupBy("year").agg(
        F.expr("sum(flow) / sum(points) AS year_mean")
    )
    intensity = F.try_divide("area_mean_flow", "year_mean")
    return (
        neighbourhoods.join(yearly_means, "year")
        .withColumn("intensity", intensity)
        .drop("year_mean")
    )


def cluster_hotspots(counts: DataFrame, min_flow: int, radius_m: int) -> DataFrame:
    """Find yearly clusters of two or more counts that each have a flow of at least `min_flow`.

    Uses single-linkage clustering with a distance threshold of `radius_m`.
    """
    points = counts.select(*COUNT_KEY, *POSITION_COLUMNS, "all_motor_vehicles").dropna()
    clustered = with_cluster(
        points.filter(F.col("all_motor_vehicles") >= min_flow), "year", radius_m
    )
    hotspots = clustered.groupBy("year", "cluster").agg(
        F.min("count_point_id").alias("hotspot_id"),
        F.count("*").alias("count_points"),
        F.max("all_motor_vehicles").alias("peak_flow"),
        *(F.avg(axis).alias(axis) for axis in POSITION_COLUMNS),
    )
    return hotspots.filter("count_points > 1").drop("cluster")
