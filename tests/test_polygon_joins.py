"""Tests for tiled spatial joins against an exact brute-force reference.

Coordinates are whole metres and the tiles are very small, so the geometries cover all cases of
touching, overlapping and crossing polygon boundaries and tile edges.
"""

import random

import pytest
from pyspark.sql import functions as F

from kerbline.functions.patches import relate
from kerbline.operators.polygon_joins import (
    join_within,
    overlay_lengths,
    with_covering_polygons,
)
from kerbline.operators.tiles import TileGrid
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_shapes_df,
    make_square_ring,
)

POLYGON_WITH_HOLE = (
    f"POLYGON ({make_square_ring(-16, -16, 32)}, {make_square_ring(-4, -4, 8)})"
)
POLYGONS = [
    POLYGON_WITH_HOLE,
    "POLYGON ((16 -16, 40 -16, 40 16, 32 16, 28 -8, 24 16, 16 16, 16 0, 16 0, 16 -16))",
    f"MULTIPOLYGON (((8 8, 24 24, 8 40, -8 24, 8 8)), ({make_square_ring(-2, -2, 3)}))",
]
REFERENCE_POLYGONS = {wkt: brute.Polygon(brute.parse_wkt(wkt)) for wkt in POLYGONS}


@pytest.fixture(params=[TileGrid(4, 2), TileGrid(3, 5)], ids=["aligned", "unaligned"])
def grid(request):
    return request.param


def make_random_lines(num_lines):
    rng = random.Random(7)

    def make_part(x, y, max_offset):
        offsets = [
            [rng.randint(-max_offset, max_offset) for _ in "xy"]
            for _ in range(rng.randint(2, 4))
        ]
        return f"({', '.join(f'{x + dx} {y + dy}' for dx, dy in offsets)})"

    def make_line():
        part_args = (
            rng.randint(-20, 42),
            rng.randint(-20, 42),
            rng.choice([0, 1, 1, 3, 12]),
        )
        if rng.random() < 0.2:
            return f"MULTILINESTRING ({make_part(*part_args)}, {make_part(*part_args)})"
        return f"LINESTRING {make_part(*part_args)}"

    return {make_line() for _ in range(num_lines)} | {
        "LINESTRING (-16 -16, 40 -16)",
        "LINESTRING (-8 -8, 24 24)",
    }


def test_join_within_matches_lines_to_containing_polygons(spark, grid, either_scale):
    wkts = make_random_lines(1500)
    expected = [
        (wkt, matched_id)
        for wkt in wkts
        for matched_id in [
            polygon_id
            for polygon_id, polygon in REFERENCE_POLYGONS.items()
            if polygon.contains(brute.parse_wkt(wkt))
        ]
        or [None]
    ]
    polygons_df = create_shapes_df(spark, POLYGONS).withColumnRenamed("id", "polygon")
    joined_df = join_within(
        create_shapes_df(spark, [*wkts, None, "LINESTRING (0"]),
        polygons_df,
        ["polygon"],
        grid,
    )
    assert_same_rows(
        joined_df.select("id", "polygon"),
        [*expected, (None, None), ("LINESTRING (0", None)],
    )


def test_join_within_does_not_match_polygons_covering_a_hole(spark, grid):
    cases = {
        f"POLYGON ({make_square_ring(-14, -14, 4)})": True,
        f"POLYGON ({make_square_ring(-12, -4, 8)})": True,
        f"POLYGON ({make_square_ring(-9, -9, 18)}, {make_square_ring(-5, -5, 10)})": True,
        POLYGON_WITH_HOLE: True,
        f"POLYGON ({make_square_ring(-9, -9, 18)})": False,
        f"POLYGON ({make_square_ring(-4, -4, 8)})": False,
        f"POLYGON ({make_square_ring(-16, -16, 32)})": False,
        f"MULTIPOLYGON (({make_square_ring(-14, -14, 4)}), ({make_square_ring(-4, -4, 8)}))": False,
        "POLYGON ((16 0, 16 1, 16 2, 16 0))": False,
        "POINT (10 10)": True,
        "POINT (16 10)": False,
    }
    polygons_df = create_shapes_df(spark, [POLYGON_WITH_HOLE]).withColumnRenamed(
        "id", "polygon"
    )
    joined_df = join_within(
        create_shapes_df(spark, cases), polygons_df, ["polygon"], grid
    )
    assert dict(joined_df.selectExpr("id", "polygon IS NOT NULL").collect()) == cases


def test_polygons_cover_interior_and_boundary_points(spark, either_scale):
    points = [(x, y) for x in range(-18, 43) for y in range(-18, 43)]
    expected = [
        (
            x,
            y,
            sorted(
                polygon_id
                for polygon_id, polygon in REFERENCE_POLYGONS.items()
                if polygon.holds(x, y)
            ),
        )
        for x, y in points
    ]
    points_df = spark.createDataFrame([*points, (None, 1)], "x bigint, y bigint")
    result_df = with_covering_polygons(
        points_df, "x", "y", create_shapes_df(spark, POLYGONS), ["id"], TileGrid(4, 0)
    )
    assert_same_rows(
        result_df.select("x", "y", "holders.id"), [*expected, (None, 1, [])]
    )


def test_overlay_clips_lines_at_polygon_boundaries(spark, grid):
    wkts = make_random_lines(600)
    expected = [
        (wkt, polygon_id, clipped_length)
        for wkt in wkts
        for polygon_id, polygon in REFERENCE_POLYGONS.items()
        if (clipped_length := polygon.length_held(brute.parse_wkt(wkt))) > 0
    ]
    polygons_df = create_shapes_df(spark, POLYGONS).withColumnRenamed("id", "polygon")
    overlay_df = overlay_lengths(
        create_shapes_df(spark, wkts), polygons_df, ["polygon"], grid
    )
    lengths_df = (
        overlay_df.groupBy("id", "polygon")
        .agg(F.sum("held_m").alias("held_m"))
        .filter("held_m > 1e-9")
    )
    assert_same_rows(lengths_df, expected)


def test_overlay_handles_outlier_vertex_without_row_explosion(spark):
    polygons_df = create_shapes_df(spark, [POLYGON_WITH_HOLE]).withColumnRenamed(
        "id", "polygon"
    )
    overlay_df = overlay_lengths(
        create_shapes_df(spark, ["LINESTRING (0 10, 1e13 10)"]),
        polygons_df,
        ["polygon"],
    )
    assert overlay_df.agg(F.sum("held_m")).first()[0] == pytest.approx(16)


def test_small_tile_table_is_broadcast_without_shuffling_geometries(spark):
    polygons_df = create_shapes_df(spark, POLYGONS).withColumnRenamed("id", "polygon")
    plan = get_physical_plan(
        join_within(create_shapes_df(spark, ["POINT (0 0)"]), polygons_df, ["polygon"])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_exact_predicate_runs_only_for_lines_near_a_boundary(spark, monkeypatch):
    def failing_relate(parts, *args):
        return relate(
            F.when(
                parts.isNotNull(), F.raise_error("reached the exact test")
            ).otherwise(parts),
            *args,
        )

    def check_containment(*wkts):
        polygon_df = create_shapes_df(
            spark, [f"POLYGON ({make_square_ring(0, 0, 9000)})"]
        ).withColumnRenamed("id", "polygon")
        return join_within(
            create_shapes_df(spark, wkts), polygon_df, ["polygon"]
        ).selectExpr("id", "polygon IS NOT NULL")

    monkeypatch.setattr("kerbline.operators.polygon_joins.relate", failing_relate)
    inside_wkt = "LINESTRING (4000 4000, 4100 4100)"
    outside_wkt = "LINESTRING (20000 0, 20001 1)"
    assert_same_rows(
        check_containment(inside_wkt, outside_wkt),
        [(inside_wkt, True), (outside_wkt, False)],
    )
    with pytest.raises(Exception, match="reached the exact test"):
        check_containment("LINESTRING (1 1, 2 2)").collect()
