"""Tests for distance joins and clustering against all-pairs brute force, covering dense areas and exact thresholds."""

import math
import random
from itertools import combinations
from unittest import mock

import numpy as np

from kerbline.operators import proximity
from kerbline.operators.joins import BROADCAST_BYTES_SETTING, join_lookup
from kerbline.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    candidates_for_any,
    candidates_for_nearest,
    lines_near_points,
    with_cluster,
    with_nearest_line,
)
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    group_by_key,
    settings,
    create_shapes_df,
    to_tuples,
)

RADIUS = 100


def make_links_and_points():
    rng = random.Random(3)
    wkts = {"LINESTRING (5000 5000, 5000 5000)", "LINESTRING (-1e11 -2000, 1e11 -2000)"}
    for _ in range(80):
        x = rng.randint(-1500, 1500)
        y = rng.randint(-1500, 1500)
        max_offset = rng.choice([20, 700])
        wkts.add(
            f"LINESTRING ({x} {y}, {x + rng.randint(-max_offset, max_offset)} {y + rng.randint(0, max_offset)})"
        )
    wkts |= {f"LINESTRING (3000 3000, {3000 + dx} 3100)" for dx in range(40)}
    wkts |= {
        "LINESTRING (7000 12.5005, 7001 12.5005)",
        "LINESTRING (7001 -12.5, 7000 -12.5)",
    }
    points = [(rng.randint(-1600, 1600), rng.randint(-1600, 1600)) for _ in range(150)]
    points += [(3000, 2990)] * 70 + [(5060, 5080), (5060, 5081), (0, -2030), (7000, 0)]
    points += [(rng.randint(2880, 3060), rng.randint(2980, 3040)) for _ in range(700)]
    wkts = sorted(wkts)
    return (
        np.array(wkts),
        np.array([brute.parse_wkt(wkt).segments[0] for wkt in wkts]),
        points,
    )


def create_points_df(spark, points):
    return spark.createDataFrame(points, "easting bigint, northing bigint")


def test_nearest_line_breaks_ties_by_lowest_label(spark, either_scale):
    wkts, segments, points = make_links_and_points()
    expected = [(None, 5, None, None)]
    for point in points:
        distances = brute.distances(point, segments)
        nearest = (
            min(wkts[distances <= distances.min() + 0.001].tolist()),
            float(distances.min()),
        )
        expected.append(
            (*point, *(nearest if distances.min() <= RADIUS else (None, None)))
        )
    points_df = create_points_df(spark, [*points, (None, 5)])
    assert_same_rows(
        with_nearest_line(
            points_df, create_shapes_df(spark, wkts.tolist()), ["id"], RADIUS, 0.001
        ),
        expected,
    )


def test_label_lookup_is_pruned_to_cells_of_nearest_lines(spark):
    wkts = [f"LINESTRING ({500 * i} 10, {500 * i + 20} 10)" for i in range(400)]
    points = [(500 * i, 0) for i in range(0, 400, 4)]
    low_broadcast_threshold = settings(spark, {BROADCAST_BYTES_SETTING: "4096"})
    with low_broadcast_threshold, mock.patch.object(
        proximity, "join_lookup", wraps=join_lookup
    ) as join_spy:
        result_df = with_nearest_line(
            create_points_df(spark, points),
            create_shapes_df(spark, wkts),
            ["id"],
            RADIUS,
            0.001,
        )
    assert_same_rows(
        result_df,
        [(*point, wkt, 10.0) for point, wkt in zip(points, wkts[::4], strict=True)],
    )
    segments_df, point_lookup = [
        call.args[:2]
        for call in join_spy.call_args_list
        if "_segment" in call.args[0].columns
    ][-1]
    assert point_lookup.count == len(points)
    assert segments_df.count() < len(wkts) / 3


def test_ties_include_lines_beyond_radius_and_null_or_duplicate_labels(spark):
    links = [
        ("b", "LINESTRING (-5 100, 5 100)"),
        ("a", "LINESTRING (-5 -100.0005, 5 -100.0005)"),
        ("c", "LINESTRING (995 100.0005, 1005 100.0005)"),
        *[("d", "LINESTRING (1995 7, 2005 7)"), (None, "LINESTRING (1995 -7, 2005 -7)")]
        * 2,
    ]
    links_df = spark.createDataFrame(links, "label string, id string").join(
        create_shapes_df(spark, dict(links).values()), "id"
    )
    points_df = create_points_df(
        spark, [(0, 0), (1000, 0), (2000, 0), (2000, 0), (None, None)]
    )
    assert_same_rows(
        with_nearest_line(points_df, links_df, ["label"], RADIUS, 0.001),
        [
            (0, 0, "a", 100.0),
            (1000, 0, None, None),
            *[(2000, 0, None, 7.0)] * 2,
            (None, None, None, None),
        ],
    )


def test_lines_near_points_returns_each_line_once(spark, either_scale):
    wkts, segments, points = make_links_and_points()
    expected = {
        wkt
        for point in points
        for wkt in wkts[brute.distances(point, segments) <= RADIUS].tolist()
    }
    nearby_df = lines_near_points(
        create_shapes_df(spark, wkts.tolist()).select("id", "parts"),
        create_points_df(spark, points),
        RADIUS,
    )
    assert_same_rows(nearby_df, zip(expected))


def make_dense_cluster(size, min_distance, max_distance):
    """Generate `size` points in a 60 m square and `size` short links in the given distance range east of it."""
    rng = random.Random(size)
    points = [divmod(index, 60) for index in rng.sample(range(3600), size)]
    start_points = [
        (59 + rng.uniform(min_distance, max_distance), rng.uniform(-10, 60))
        for _ in range(size)
    ]
    wkts = sorted(
        f"LINESTRING ({x} {y}, {x + rng.random()} {y + 10})" for x, y in start_points
    )
    return (
        np.array(wkts),
        np.array([brute.parse_wkt(wkt).segments[0] for wkt in wkts]),
        points,
    )


def test_radius_search_limits_candidate_pairs_for_dense_cluster(spark):
    wkts, segments, points = make_dense_cluster(2000, RADIUS - 0.5, RADIUS + 5)
    links_df = create_shapes_df(spark, wkts.tolist()).select("id", "parts")
    points_df = create_points_df(spark, points)
    expected = {
        wkt
        for point in points
        for wkt in wkts[brute.distances(point, segments) <= RADIUS].tolist()
    }
    assert_same_rows(lines_near_points(links_df, points_df, RADIUS), zip(expected))
    assert candidates_for_any(links_df, points_df, RADIUS).pairs(
        "1e9"
    ).count() < 2 * DENSE_CELL_THRESHOLD * len(wkts)


def test_nearest_line_search_limits_candidate_pairs_for_dense_cluster(spark):
    wkts, segments, points = make_dense_cluster(2000, 15, 35)
    links_df = create_shapes_df(spark, wkts.tolist()).select("id", "parts")
    points_df = create_points_df(spark, points)
    expected = []
    for point in points:
        distances = brute.distances(point, segments)
        expected.append(
            (
                *point,
                min(wkts[distances <= distances.min() + 0.001].tolist()),
                float(distances.min()),
            )
        )
    assert_same_rows(
        with_nearest_line(points_df, links_df, ["id"], RADIUS, 0.001), expected
    )
    assert candidates_for_nearest(links_df, points_df, RADIUS, 0.001).pairs(
        "1e9"
    ).count() < 2 * DENSE_CELL_THRESHOLD * len(wkts)


def make_network_with_outliers():
    """Generate a dense square of points and two-segment links, plus distant outliers and long approach links."""
    rng = random.Random(8)
    points = [divmod(index, 400) for index in rng.sample(range(400**2), 600)] + [
        (900, 260),
        (2000, 2000),
    ]
    start_points = [(rng.uniform(0, 400), rng.uniform(0, 400)) for _ in range(400)]
    start_points += [(490 + i, 10 * i) for i in range(20)]
    wkts = [
        f"LINESTRING ({x} {y}, {x + 9} {y + 4}, {x + 12} {y + 15})"
        for x, y in start_points
    ]
    wkts = sorted(
        [
            *wkts,
            "LINESTRING (1500 200, 1200 200, 800 200)",
            "LINESTRING (-900 50, -600 50, -20 50)",
        ]
    )
    return (
        np.repeat(wkts, 2),
        np.concatenate([brute.parse_wkt(wkt).segments for wkt in wkts]),
        points,
    )


def test_most_links_in_dense_areas_skip_segment_level_search(spark, either_scale):
    wkts, segments, points = make_network_with_outliers()
    links_df = create_shapes_df(spark, [*wkts.tolist(), None]).select("id", "parts")
    expected = {
        wkt
        for point in points
        for wkt in wkts[brute.distances(point, segments) <= RADIUS].tolist()
    }
    with mock.patch.object(
        proximity, "candidates_for_any", wraps=candidates_for_any
    ) as search_spy:
        assert_same_rows(
            lines_near_points(links_df, create_points_df(spark, points), RADIUS),
            zip(expected),
        )
    assert search_spy.call_args.args[0].count() < len(wkts) / 10


def test_most_points_in_dense_areas_skip_full_radius_search(spark):
    wkts, segments, points = make_network_with_outliers()
    expected = []
    for point in points:
        distances = brute.distances(point, segments)
        nearest = (
            min(wkts[distances <= distances.min() + 0.001].tolist()),
            float(distances.min()),
        )
        expected.append(
            (*point, *(nearest if distances.min() <= RADIUS else (None, None)))
        )
    with mock.patch.object(
        proximity, "candidates_for_nearest", wraps=candidates_for_nearest
    ) as search_spy:
        result_df = with_nearest_line(
            create_points_df(spark, points),
            create_shapes_df(spark, wkts.tolist()),
            ["id"],
            RADIUS,
            0.001,
        )
    assert_same_rows(result_df, expected)
    _, remaining_points_df, radius, _ = search_spy.call_args.args
    assert radius == RADIUS and remaining_points_df.count() < len(points) / 10


def test_clusters_are_connected_components_of_points_within_radius(spark, either_scale):
    rng = random.Random(5)
    points = [
        (rng.randint(1, 2), rng.randint(-70, 70), rng.randint(-70, 70))
        for _ in range(400)
    ]
    points += [(1, rng.randint(0, 12), rng.randint(0, 12)) for _ in range(200)]
    points += [
        (3, 0, 0),
        (3, 6, 8),
        (3, 13, 16),
        (4, 6, 6),
        (4, 14, 12),
        (4, 14, 12),
        (5, 0, 0),
        (5, 7, 7),
    ]
    edges = [
        (a, b)
        for a, b in combinations(set(points), 2)
        if a[0] == b[0] and math.dist(a, b) <= 10
    ]
    component_by_point = brute.components([*edges, *zip(points, points, strict=True)])
    points_df = spark.createDataFrame(
        points, "year bigint, easting bigint, northing bigint"
    )
    rows_by_cluster = group_by_key(
        to_tuples(with_cluster(points_df, "year", radius_m=10)), lambda row: row[-1]
    )
    clusters = sorted(
        sorted(row[:-1] for row in members) for members in rows_by_cluster.values()
    )
    assert clusters == sorted(
        map(sorted, group_by_key(points, component_by_point.get).values())
    )
