"""Traffic aggregates by borough and road class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.dates import days_in_year
from kerbline.functions.numbers import growth_percent, percent
from kerbline.operators.median import aggregate_with_median
from kerbline.plans.traffic.series import previous_year_value, yearly_series

# Placeholder names the feed uses for unnumbered classified (C) and unclassified (U) roads.
UNNUMBERED_ROADS = ("C", "U")


def year_over_year(mart: DataFrame) -> DataFrame:
    """Compute year-over-year changes in borough totals; changes are null if the previous year is missing."""
    previous_motor, previous_cycles, previous_points = (
        previous_year_value(column, of="borough")
        for column in ("total_motor_vehicles", "total_pedal_cycles", "count_points")
    )
    return mart.filter("year IS NOT NULL").select(
        "borough",
        "year",
        "total_motor_vehicles",
        previous_motor.alias("previous_motor_vehicles"),
        growth_percent(F.col("total_motor_vehicles"), previous_motor).alias(
            "motor_growth_pct"
        ),
        growth_percent(F.col("total_pedal_cycles"), previous_cycles).alias(
            "cycle_growth_pct"
        ),
        (F.col("count_points") - previous_points).alias("count_points_change"),
    )


def like_for_like_growth(counts: DataFrame) -> DataFrame:
    """Compute year-over-year growth per borough using only count points with positive flow in both years."""
    return (
        yearly_series(counts)
        .filter("flow > 0")
        .withColumn("previous_flow", previous_year_value("flow", of="count_point_id"))
        .dropna(subset=["borough", "previous_flow"])
        .groupBy("borough", "year")
        .agg(
            F.expr("count(*) AS matched_points"),
            F.expr("count_if(flow > previous_flow) AS rising_points"),
            F.expr("sum(flow) AS flow"),
            F.expr("sum(previous_flow) AS previous_flow"),
        )
        .withColumn("growth_pct", growth_percent(F.col("flow"), F.col("previous_flow")))
    )


def trends(counts: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each borough's yearly mean flow and extrapolate one year ahead."""
    yearly_means = (
        counts.dropna(subset=["borough", "year", "all_motor_vehicles"])
        .groupBy("borough", "year")
        .agg(F.avg("all_motor_vehicles").alias("flow"))
    )
    fitted = yearly_means.groupBy("borough").agg(
        F.expr("count(*) AS years"),
        F.expr("regr_slope(flow, year) AS slope"),
        F.expr("IF(min(flow) < max(flow), regr_r2(flow, year), NULL) AS r_squared"),
        F.expr("max(year) + 1 AS next_year"),
        F.expr(
            "avg(flow) + regr_slope(flow, year) * (max(year) + 1 - avg(year)) AS projected_flow"
        ),
    )
    return fitted.filter(F.col("years") >= min_years)


def top_roads(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` numbered roads by mean flow per borough and year, breaking ties by road name."""
    roads = (
        counts.dropna(subset=["borough", "year", "all_motor_vehicles"])
        .filter(~F.col("road_name").isin(*UNNUMBERED_ROADS))
        .groupBy("borough", "year", "road_name")
        .agg(
            F.count("*").alias("count_points"),
            F.avg("all_motor_vehicles").alias("mean_flow"),
            F.max("all_motor_vehicles").alias("peak_flow"),
        )
    )
    rank_window = Window.partitionBy("borough", "year").orderBy(
        F.desc("mean_flow"), "road_name"
    )
    position = F.row_number().over(rank_window).alias("position")
    ranked = roads.select(
        "borough",
        "year",
        position,
        "road_name",
        "count_points",
        "mean_flow",
        "peak_flow",
    )
    return ranked.filter(F.col("position") <= top_n)


def road_class_profile(counts: DataFrame) -> DataFrame:
    """Compute mean and median flow, share of yearly traffic and HGV share per year and road class."""
    group_columns = ("year", "road_type", "road_category")
    frequencies = (
        counts.filter("all_motor_vehicles IS NOT NULL")
        .groupBy(*group_columns, F.col("all_motor_vehicles").alias("flow"))
        .agg(
            F.expr("count(*) AS frequency"),
            F.expr("count(all_hgvs) AS with_hgvs"),
            F.expr("sum(all_hgvs) AS hgvs"),
        )
    )
    class_stats = aggregate_with_median(
        frequencies,
        group_columns,
        "flow",
        F.expr("sum(frequency) AS count_points"),
        F.expr("sum(flow * frequency) AS total"),
        percent(F.sum("hgvs"), F.expr("sum(flow * with_hgvs)")).alias("hgv_share_pct"),
    )
    return class_stats.select(
        *group_columns,
        "count_points",
        F.expr("total / count_points AS mean_flow"),
        F.col("median").alias("median_flow"),
        percent(F.col("total"), F.sum("total").over(Window.partitionBy("year"))).alias(
            "year_share_pct"
        ),
        "hgv_share_pct",
    )


def distance_travelled(counts: DataFrame) -> DataFrame:
    """Compute kilometres driven and cycled per borough and year as daily flow * link length * days."""
    flow_columns = {
        "motor_vehicle_km": "all_motor_vehicles",
        "hgv_km": "all_hgvs",
        "cycle_km": "pedal_cycles",
    }
    days = days_in_year(F.col("year"))
    return (
        counts.dropna(subset=["borough", "year"])
        .filter("link_length_km > 0")
        .groupBy("borough", "year")
        .agg(
            F.count("*").alias("count_points"),
            F.sum("link_length_km").alias("monitored_km"),
            *(
                (
                    F.expr(f"sum({flow} * link_length_km) FILTER (WHERE {flow} >= 0)")
                    * days
                ).alias(name)
                for name, flow in flow_columns.items()
            ),
        )
    )


def traffic_per_road_km(counts: DataFrame, roads: DataFrame) -> DataFrame:
    """Normalise traffic and count points by road length, grouping borough names case-insensitively."""
    borough = F.lower("borough").alias("borough")
    traffic = (
        counts.filter("borough IS NOT NULL")
        .groupBy(borough, "year")
        .agg(
            F.count("*").alias("count_points"),
            F.sum("all_motor_vehicles").alias("motor_vehicles"),
        )
    )
    road_lengths = (
        roads.filter("length_m > 0")
        .groupBy(borough)
        .agg(F.expr("sum(length_m) / 1000 AS road_km"))
    )
    return traffic.join(road_lengths, "borough", "left").selectExpr(
        "*",
        "motor_vehicles / road_km AS vehicles_per_road_km",
        "100 * count_points / road_km AS points_per_100_km",
    )
