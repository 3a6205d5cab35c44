"""Road network topology. Links are connected only where their endpoints match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import wkt
from kerbline.functions.sql import Sql, strings
from kerbline.functions.text import street_key
from kerbline.operators import graph
from kerbline.operators.columns import with_computed
from kerbline.operators.joins import join_lookup
from kerbline.operators.latest import latest_rows
from kerbline.operators.materialize import materialize
from kerbline.operators.shapes import with_wgs84_parts
from kerbline.plans.warehouse.staging import ROAD_KEY, roads_with_geometry

MAJOR_ROAD_TYPES = ("Motorway", "A Road")

_CELLS_PER_DEGREE = 10_000


def _junction_id(vertex: Sql) -> Sql:
    """Build a node ID from the Z-order index and exact coordinates. Adding 0 normalizes -0 to 0."""
    z_index = graph.z_order(
        *(f"floor(({vertex}.{axis} + 180) * {_CELLS_PER_DEGREE})" for axis in "xy")
    )
    return f"concat_ws(' ', {z_index}, {vertex}.x + 0D, {vertex}.y + 0D)"


def network_links(raw: DataFrame) -> DataFrame:
    """Convert current LineString roads to edges between junctions. Null lengths default to 0."""
    current = latest_rows(
        roads_with_geometry(raw).dropna(subset=ROAD_KEY).drop("crs_source"), ROAD_KEY
    )
    links = with_computed(
        with_wgs84_parts(current, [wkt.LINE]),
        head="parts[0][0]",
        tail="element_at(parts[0], -1)",
    )
    return links.filter("head IS NOT NULL").selectExpr(
        "road_id",
        "road_name",
        "road_type",
        "borough",
        "coalesce(length_m, 0D) AS length_m",
        f"{_junction_id('head')} AS src",
        f"{_junction_id('tail')} AS dst",
    )


def components(links: DataFrame) -> DataFrame:
    """Return each link with its connected component's ID (lowest road ID), link count and total length."""
    connected = graph.with_component(links.select("road_id", "length_m", "src", "dst"))
    totals = connected.groupBy("component").agg(
        F.min("road_id").alias("component_id"),
        F.count("*").alias("component_links"),
        (F.sum("length_m") / 1000).alias("component_km"),
    )
    return join_lookup(
        connected.select("road_id", "component"), materialize(totals), ["component"]
    ).drop("component")


def assemble_streets(links: DataFrame) -> DataFrame:
    """Group connected links with the same name into streets. Junction IDs are scoped by street name."""
    named_links = links.withColumn("street_name", street_key("road_name")).filter(
        "street_name IS NOT NULL"
    )
    edges = named_links.selectExpr(
        "road_id",
        "street_name",
        "lower(borough) AS borough",
        "length_m",
        *(
            f"concat({endpoint}, ' ', street_name) AS {endpoint}"
            for endpoint in ("src", "dst")
        ),
    )
    return (
        graph.with_component(edges)
        .groupBy("component", "street_name")
        .agg(
            F.min("road_id").alias("street_id"),
            F.count("*").alias("links"),
            F.sum("length_m").alias("length_m"),
            F.count_distinct("borough").alias("boroughs"),
        )
        .select("street_id", "street_name", "links", "length_m", "boroughs")
    )


def major_road_distances(links: DataFrame) -> DataFrame:
    """Return each link's shortest-path distance to the nearest major road, or null if none is reachable."""
    edges = links.selectExpr(
        "road_id",
        "borough",
        "src",
        "dst",
        "greatest(length_m, 0D) AS cost",
        f"coalesce(road_type IN {strings(MAJOR_ROAD_TYPES)}, false) AS is_source",
    )
    return graph.with_distance(edges).selectExpr(
        "road_id", "borough", "distance AS distance_m"
    )


def dead_end_totals(links: DataFrame) -> DataFrame:
    """Aggregate total and dead-end link counts and kilometres per borough.

    A link is a dead end if it is neither on a cycle nor on a path between two cycles.
    """
    flagged = graph.with_dead_end(
        links.select("road_id", "borough", "length_m", "src", "dst"), key="road_id"
    )
    return flagged.groupBy("borough").agg(
        F.expr("count(*) AS links"),
        F.expr("count_if(dead_end) AS dead_end_links"),
        F.expr("sum(length_m) / 1000 AS total_km"),
        F.expr("sum(IF(dead_end, length_m, 0D)) / 1000 AS dead_end_km"),
    )
