"""Transformations for the dashboard panels. `mart` is the traffic mart, with one row per borough and year.

Every panel also accepts a subset of the mart's rows, so the borough filter applies to all of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import cycle_share, percent
from kerbline.functions.sql import struct
from kerbline.operators.joins import join_ignoring_case

# The six mutually exclusive vehicle types that together make up all traffic.
VEHICLE_TYPES = (
    "cars_and_taxis",
    "lgvs",
    "hgvs",
    "two_wheeled_motor_vehicles",
    "pedal_cycles",
    "buses_and_coaches",
)
RANKING_MEASURES = (
    "total_motor_vehicles",
    "total_pedal_cycles",
    "total_buses_and_coaches",
    "avg_motor_vehicles_per_point",
    "cycle_share_pct",
)
DENSITY_CLASSES = {"motorway": "Motorway", "a_road": "A Road", "b_road": "B Road"}
PAGE_SIZE = 10


def filter_by_borough(df: DataFrame, borough: str | None) -> DataFrame:
    """Filter to one borough by exact name, or return all rows if `borough` is None."""
    return df if borough is None else df.filter(F.col("borough") == borough)


def kpi_cards(mart: DataFrame) -> DataFrame:
    """Compute the KPIs per year. Cycle share is reported both from the totals and as a mean across boroughs."""
    totals = mart.groupBy("year").agg(
        F.sum("total_motor_vehicles").alias("motor_vehicles"),
        F.sum("total_pedal_cycles").alias("pedal_cycles"),
        F.sum("total_buses_and_coaches").alias("buses_and_coaches"),
        F.sum("count_points").alias("monitoring_points"),
        F.avg("cycle_share_pct").alias("mean_borough_share_pct"),
    )
    *total_columns, mean_share_column = totals.columns
    share = F.round(cycle_share("pedal_cycles", "motor_vehicles"), 2).alias(
        "cycle_share_pct"
    )
    return totals.select(*total_columns, share, mean_share_column)


def _row_number_by(sort_order: Column, *partition_columns: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy(sort_order, "borough")
    )


def top_boroughs(mart: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` boroughs by motor vehicles for each year, breaking ties by name."""
    position = _row_number_by(F.desc_nulls_last("total_motor_vehicles"), "year").alias(
        "position"
    )
    return mart.select("year", position, "borough", "total_motor_vehicles").filter(
        F.col("position") <= top_n
    )


def ranking_page(
    mart: DataFrame, year: int, sort_by: str, direction: str, page: int
) -> DataFrame:
    """Return one page (1-based) of a year's borough ranking, sorted 'asc' or 'desc', with each row's `position`.

    Nulls sort last in both directions, and pages past the end are empty.
    """
    sort_functions = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}
    if sort_by not in RANKING_MEASURES or direction not in sort_functions or page < 1:
        raise ValueError(
            f"expected a page from 1, a direction among {tuple(sort_functions)} and one of {RANKING_MEASURES}"
        )
    position = _row_number_by(sort_functions[direction](sort_by), "year").alias(
        "position"
    )
    ranked = mart.filter(F.col("year") == year).select(
        position, "borough", *RANKING_MEASURES
    )
    return ranked.filter(
        F.col("position").between((page - 1) * PAGE_SIZE + 1, page * PAGE_SIZE)
    )


def all_rankings(mart: DataFrame) -> DataFrame:
    """Compute every `ranking_page` at once: each borough's position and page for every measure and direction."""
    # A decimal represents both integer totals and rounded doubles exactly, so one window can sort every measure.
    sort_specs = (
        struct(
            sort_by=f"'{measure}'",
            direction=f"'{direction}'",
            key=f"{sign}CAST({measure} AS DECIMAL(38, 2))",
        )
        for measure in RANKING_MEASURES
        for direction, sign in (("asc", "+"), ("desc", "-"))
    )
    return (
        mart.selectExpr("*", f"inline(array({', '.join(sort_specs)}))")
        .withColumn(
            "position",
            _row_number_by(F.asc_nulls_last("key"), "year", "sort_by", "direction"),
        )
        .withColumn("page", F.ceil(F.col("position") / PAGE_SIZE).cast("int"))
        .select(
            "year",
            "sort_by",
            "direction",
            "position",
            "page",
            "borough",
            *RANKING_MEASURES,
        )
    )


def _unpivot_vehicle_types(mart: DataFrame, *id_columns: str) -> DataFrame:
    totals = [F.col(f"total_{name}").alias(name) for name in VEHICLE_TYPES]
    return mart.unpivot(list(id_columns), totals, "vehicle_type", "vehicles")


def _share_of_vehicles(*partition_columns: str) -> Column:
    return percent(
        F.col("vehicles"),
        F.sum("vehicles").over(Window.partitionBy(*partition_columns)),
    )


def vehicle_mix(mart: DataFrame) -> DataFrame:
    """Compute each vehicle type's total and share of all traffic per year."""
    totals = mart.groupBy("year").agg(
        *(F.sum(f"total_{name}").alias(f"total_{name}") for name in VEHICLE_TYPES)
    )
    return _unpivot_vehicle_types(totals, "year").withColumn(
        "share_pct", _share_of_vehicles("year")
    )


def borough_overview(mart: DataFrame, borough: str) -> DataFrame:
    """Return one borough's vehicle mix per year, with its KPIs repeated on each row."""
    unpivoted = _unpivot_vehicle_types(
        filter_by_borough(mart, borough),
        "year",
        "total_motor_vehicles",
        "count_points",
        "cycle_share_pct",
    )
    return unpivoted.select(
        "year",
        "vehicle_type",
        "vehicles",
        _share_of_vehicles("year").alias("share_pct"),
        F.col("total_motor_vehicles").alias("motor_vehicles"),
        F.col("count_points").alias("monitoring_points"),
        "cycle_share_pct",
    )


def vehicle_rankings(mart: DataFrame) -> DataFrame:
    """Compute each borough's rank and share of the regional total per year and vehicle type. Ties share a rank."""
    rank_window = Window.partitionBy("year", "vehicle_type").orderBy(F.desc("vehicles"))
    non_null_totals = _unpivot_vehicle_types(mart, "year", "borough").filter(
        "vehicles IS NOT NULL"
    )
    return non_null_totals.select(
        "year",
        "vehicle_type",
        "borough",
        "vehicles",
        F.rank().over(rank_window).alias("borough_rank"),
        _share_of_vehicles("year", "vehicle_type").alias("region_share_pct"),
    )


def density_by_class(roads: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute total and per-class road density for each borough in `areas`, matching names case-insensitively."""
    road_type = F.coalesce("road_type", F.lit(""))
    class_filters = {
        "total": F.lit(True),
        **{name: road_type == value for name, value in DENSITY_CLASSES.items()},
        "other": ~road_type.isin(*DENSITY_CLASSES.values()),
    }
    lengths = roads.groupBy(F.lower("borough").alias("borough")).agg(
        *(
            (F.sum(F.when(condition, F.col("length_m"))) / 1000).alias(f"{name}_km")
            for name, condition in class_filters.items()
        )
    )
    densities = (
        F.try_divide(f"{name}_km", "area_km2").alias(f"{name}_density")
        for name in class_filters
    )
    joined = join_ignoring_case(areas, lengths, "borough").fillna(0.0)
    return joined.select("borough", "area_km2", "total_km", *densities)


def subtotals(counts: DataFrame) -> DataFrame:
    """Aggregate traffic counts for every combination of borough, year and road type, with subtotals over each.

    A plain cube would shuffle every row several times to count distinct points. A point has one row per
    year, so point IDs are needed only for the all-years totals, which in turn do not need the year.
    """
    periods = counts.filter("borough IS NOT NULL").selectExpr(
        "*",
        "stack(2, false, year, NULL, true, NULL, count_point_id) AS (all_years, period, point)",
    )
    pre_aggregated = periods.groupBy(
        "all_years", "period", "point", "borough", "road_type"
    ).agg(
        F.expr("count(*) AS observations"),
        F.expr("count(count_point_id) AS identified"),
        F.expr("count(all_motor_vehicles) AS flows"),
        F.expr("sum(all_motor_vehicles) AS motor_vehicles"),
        F.expr("sum(pedal_cycles) AS pedal_cycles"),
    )
    dimension_sets = ([], ["borough"], ["road_type"], ["borough", "road_type"])
    grouping_sets = [
        ["all_years", "period", *dimensions] for dimensions in dimension_sets
    ]
    measures = {
        "observations": "sum(observations)",
        "count_points": "count(DISTINCT point) + sum(IF(point IS NULL, identified, 0))",
        "motor_vehicles": "sum(motor_vehicles)",
        "pedal_cycles": "sum(pedal_cycles)",
        "mean_motor_vehicles": "try_divide(sum(motor_vehicles), sum(flows))",
    }
    totals = pre_aggregated.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        F.expr("grouping(borough) = 1 AS all_boroughs"),
        F.expr("grouping(road_type) = 1 AS all_road_types"),
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items()),
    )
    return totals.selectExpr(
        "all_boroughs",
        "all_years",
        "all_road_types",
        "borough",
        "period AS year",
        "road_type",
        *measures,
    )
