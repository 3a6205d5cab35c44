"""Compare spatial join reports with brute-force reference results on full datasets."""

import math
from collections import defaultdict
from functools import cache
from itertools import combinations, pairwise
from statistics import mean

import numpy as np

from kerbline.plans.quality import queries as quality
from kerbline.plans.spatial import queries as spatial
from tests import brute_force as brute
from tests.support import assert_same_rows, group_by_key, read_rows, staged_counts

METRES, KILOMETRES = 1e-3, 1e-6


def position(count):
    return count["easting"], count["northing"]


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


@cache
def all_segments(data_dir):
    """Return parallel arrays of all road segments and their parent links."""
    pairs = [
        (segment, link)
        for link in brute.distinct_lines(data_dir)
        for segment in link["shape"].segments
    ]
    return np.array([segment for segment, _ in pairs]), np.array(
        [link for _, link in pairs]
    )


def test_position_check_reports_inconsistent_coordinates(spark, data_dir):
    def find_position_issue(count):
        if not (49 <= count["latitude"] <= 61 and -9 <= count["longitude"] <= 2):
            return "off_grid", None
        if None in position(count):
            return "no_grid_position", None
        offset = math.dist(
            brute.to_grid(count["longitude"], count["latitude"]), position(count)
        )
        return ("apart", offset) if offset > 10 else None

    expected = [
        (c["count_point_id"], c["year"], *issue)
        for c in staged_counts(data_dir)
        if (issue := find_position_issue(c))
    ]
    assert_same_rows(
        quality.count_point_position_check(spark, data_dir), expected, METRES
    )


def test_borough_check_reports_counts_outside_their_borough(spark, data_dir):
    find_boroughs = cache(
        lambda point: [
            name
            for _, name, polygon in brute.boroughs(data_dir)
            if polygon.holds(*point)
        ]
    )
    expected = [
        (
            count["count_point_id"],
            count["year"],
            count["borough"],
            next(iter(find_boroughs(position(count))), None),
        )
        for count in staged_counts(data_dir, "easting", "northing")
        if (count["borough"] or "").lower()
        not in map(str.lower, find_boroughs(position(count)))
    ]
    assert_same_rows(quality.count_point_borough_check(spark, data_dir), expected)


def test_ward_summary_assigns_each_count_to_exactly_one_ward(spark, data_dir):
    @cache
    def find_ward(point):
        wards = brute.polygons(data_dir, "ward") if None not in point else []
        return next(
            ((key, name) for key, name, polygon in wards if polygon.holds(*point)),
            (None, None),
        )

    expected = []
    for key, counts in group_by_key(
        staged_counts(data_dir),
        lambda count: (*find_ward(position(count)), count["year"]),
    ).items():
        motor, cycles = (
            total(count[column] for count in counts)
            for column in ("all_motor_vehicles", "pedal_cycles")
        )
        cycle_share = (
            100 * cycles / (cycles + motor)
            if None not in (motor, cycles) and cycles + motor
            else None
        )
        expected.append((*key, len(counts), motor, cycles, cycle_share))
    assert_same_rows(spatial.ward_traffic_summary(spark, data_dir), expected)


def test_ward_road_density_clips_roads_to_ward_boundaries(spark, data_dir):
    shapes = [link["shape"] for link in brute.distinct_lines(data_dir)]
    envelopes = [shape.envelope for shape in shapes]
    boundaries = {row["boundary_id"]: row for row in read_rows(data_dir, "boundaries")}
    expected = []
    for boundary_id, name, ward in brute.polygons(data_dir, "ward"):
        rings = brute.parse_grid_shape(boundaries[boundary_id]).parts
        ring_polygons = [
            brute.Polygon(brute.Shape("POLYGON", [ring])) for ring in rings
        ]
        area_km2 = 0
        for ring in rings:
            is_hole = any(
                polygon.side(*brute.to_fractions(ring[0])) == 1
                for polygon in ring_polygons
            )
            area_km2 += (
                (-1 if is_hole else 1)
                * abs(sum(a[0] * b[1] - a[1] * b[0] for a, b in pairwise(ring)))
                / 2e6
            )
        candidates = (
            shape
            for shape, bbox in zip(shapes, envelopes, strict=True)
            if brute.boxes_overlap(bbox, ward.envelope)
        )
        road_km = sum(map(ward.length_held, candidates)) / 1000
        expected.append((boundary_id, name, area_km2, road_km, road_km / area_km2))
    assert_same_rows(spatial.ward_road_density(spark, data_dir), expected, KILOMETRES)


def test_border_links_are_split_across_boroughs(spark, data_dir):
    expected = [
        (
            link["id"],
            boundary_id,
            name,
            clipped_length,
            clipped_length / link["shape"].length,
        )
        for link in brute.distinct_lines(data_dir)
        if brute.assignments(data_dir)[link["id"]] == [(None, None)]
        for boundary_id, name, polygon in brute.boroughs(data_dir)
        if (clipped_length := polygon.length_held(link["shape"])) >= 1
    ]
    assert_same_rows(spatial.border_road_split(spark, data_dir), expected, METRES)


def test_count_points_are_matched_to_nearest_link(spark, data_dir):
    segments, links = all_segments(data_dir)
    located_counts = staged_counts(
        data_dir, "count_point_id", "year", "easting", "northing"
    )
    expected = []
    for point_id, counts in group_by_key(
        located_counts, lambda count: count["count_point_id"]
    ).items():
        latest = max(counts, key=lambda count: count["year"])
        distances = brute.distances(position(latest), segments)
        link = min(
            links[distances <= distances.min() + 0.001], key=lambda link: link["id"]
        )
        candidate = (
            link["id"],
            link["name_1"],
            link["road_classification"],
            float(distances.min()),
        )
        nearest = candidate if distances.min() <= 100 else (None,) * 4
        expected.append(
            (point_id, latest["year"], latest["all_motor_vehicles"], *nearest)
        )
    assert_same_rows(
        spatial.count_point_nearest_road(spark, data_dir), expected, METRES
    )


def test_monitoring_coverage_includes_links_near_count_points(spark, data_dir):
    segments, links = all_segments(data_dir)
    positions = {
        position(count)
        for count in staged_counts(data_dir, "easting", "northing")
        if count["year"] == 2025
    }
    covered_ids = {
        link["id"]
        for point in positions
        for link in links[brute.distances(point, segments) <= 250]
    }
    links_by_class = group_by_key(
        brute.distinct_lines(data_dir), lambda link: link["road_classification"]
    )
    expected = []
    for road_class, class_links in links_by_class.items():
        covered_links = [link for link in class_links if link["id"] in covered_ids]
        total_km, covered_km = (
            sum(link["shape"].length for link in group) / 1000
            for group in (class_links, covered_links)
        )
        expected.append(
            (
                road_class,
                len(class_links),
                len(covered_links),
                total_km,
                covered_km,
                100 * covered_km / total_km,
            )
        )
    assert_same_rows(
        spatial.road_monitoring_coverage(spark, data_dir), expected, KILOMETRES
    )


def test_nearby_high_traffic_points_are_clustered_into_hotspots(spark, data_dir):
    located_counts = staged_counts(
        data_dir, "count_point_id", "year", "easting", "northing", "all_motor_vehicles"
    )
    high_traffic_counts = [
        count for count in located_counts if count["all_motor_vehicles"] >= 20000
    ]
    hotspots = defaultdict(list)
    for year, counts in group_by_key(
        high_traffic_counts, lambda count: count["year"]
    ).items():
        pairs = combinations(enumerate(map(position, counts)), 2)
        for index, component_id in brute.components(
            (i, j) for (i, a), (j, b) in pairs if math.dist(a, b) <= 500
        ).items():
            hotspots[year, component_id].append(counts[index])
    expected = [
        (
            year,
            min(count["count_point_id"] for count in members),
            len(members),
            max(count["all_motor_vehicles"] for count in members),
            *(
                float(mean(count[axis] for count in members))
                for axis in ("easting", "northing")
            ),
        )
        for (year, _), members in hotspots.items()
    ]
    assert_same_rows(spatial.traffic_hotspot_clusters(spark, data_dir), expected)
