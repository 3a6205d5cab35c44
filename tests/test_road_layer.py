"""Tests for road layer and boundary queries against a brute-force reference on full datasets."""

from collections import Counter

import pytest

from kerbline.plans.ingest import queries as ingest
from kerbline.plans.quality import queries as quality
from kerbline.region import LOAD_TIME
from kerbline.streaming.queries import stream_road_borough_assignment
from tests import brute_force as brute
from tests.support import assert_same_rows, read_rows, to_tuples

DEGREES, METRES = 1e-8, 1e-3


def get_link_attributes(link):
    return link["id"], link["name_1"], link["road_classification"], link["length"]


def test_extract_returns_links_whose_envelope_intersects_bbox(spark, data_dir):
    expected = [
        (
            *get_link_attributes(link),
            link["geometry"],
            link["srid"],
            "os_open_roads",
            *link["shape"].envelope,
        )
        for link in brute.links_in_box(data_dir)
    ]
    assert_same_rows(ingest.road_box_extract(spark, data_dir), expected, METRES)


def test_preview_returns_lowest_ids_and_total_row_count(spark, data_dir):
    links = brute.links_in_box(data_dir)
    expected = [
        (*row, len(links))
        for row in sorted({get_link_attributes(link) for link in links})[:5]
    ]
    assert_same_rows(ingest.preview_road_links(spark, data_dir), expected)


def test_geometry_cleaning_returns_one_line_per_repairable_link(spark, data_dir):
    cleaned_links = [
        (link, brute.single_line(link["shape"])) for link in brute.links(data_dir)
    ]
    expected = [
        (
            link["id"],
            cleaned[0],
            link["length"],
            brute.length(cleaned[1]),
            brute.length(cleaned[1]),
            len(cleaned[1]),
        )
        for link, cleaned in cleaned_links
        if cleaned
    ]
    actual = [
        (*row, brute.parse_wkt(wkt).length, len(brute.parse_wkt(wkt).parts[0]))
        for *row, wkt in to_tuples(ingest.road_geometry_qa(spark, data_dir))
    ]
    assert_same_rows(actual, expected, METRES)


def test_rejects_match_links_dropped_by_cleaning(spark, data_dir):
    def get_reject_reason(link):
        if link["shape"] is None:
            return "null" if link["geometry"] is None else "unreadable"
        return "no_length" if link["shape"].is_line else "not_a_line"

    dropped_links = (
        link for link in brute.links(data_dir) if not brute.single_line(link["shape"])
    )
    reject_counts = Counter(
        (link["id"], get_reject_reason(link), link["geometry"])
        for link in dropped_links
    )
    assert_same_rows(
        quality.road_geometry_rejects(spark, data_dir),
        [(*row, n) for row, n in reject_counts.items()],
    )


def test_vertices_are_reprojected_to_wgs84(spark, data_dir):
    expected = [
        (
            link["id"],
            line_no,
            vertex_no,
            *(vertex if link["srid"] == 4326 else brute.to_degrees(*vertex)),
        )
        for link in brute.distinct_lines(data_dir)
        for line_no, line in enumerate(brute.parse_wkt(link["geometry"]).parts, 1)
        for vertex_no, vertex in enumerate(line, 1)
    ]
    assert_same_rows(ingest.road_vertices_to_wgs84(spark, data_dir), expected, DEGREES)


def test_source_lengths_are_validated_against_computed_lengths(spark, data_dir):
    def classify_length(source_length, computed_length):
        if not source_length:
            return "missing" if source_length is None else "zero"
        return "off" if abs(source_length - computed_length) > 1 else "ok"

    lengths = [
        (link["id"], link["length"], link["shape"].length)
        for link in brute.distinct_lines(data_dir)
    ]
    expected = [(*row, classify_length(*row[1:])) for row in lengths]
    assert_same_rows(quality.road_length_check(spark, data_dir), expected, METRES)


def test_boundaries_are_selected_by_polygon_intersection_with_bbox(spark, data_dir):
    west, south, east, north = brute.BOX
    bbox_outline = brute.Shape(
        "POLYGON",
        [[(west, south), (east, south), (east, north), (west, north), (west, south)]],
    )
    expected = []
    for row in read_rows(data_dir, "boundaries"):
        if shape := brute.parse_grid_shape(row):
            in_bbox = [
                brute.boxes_overlap(vertex * 2, brute.BOX)
                for part in shape.parts
                for vertex in part
            ]
            if any(in_bbox) or brute.Polygon(shape).length_held(bbox_outline) > 0:
                expected.append(
                    (row["boundary_id"], row["layer"], row["name"], all(in_bbox))
                )
    assert_same_rows(ingest.boundaries_meeting_box(spark, data_dir), expected)


def test_borough_selection_returns_districts_in_reference_list(spark, data_dir):
    expected = [
        (boundary_id, "district_borough_unitary", name)
        for boundary_id, name, _ in brute.boroughs(data_dir)
    ]
    assert_same_rows(ingest.borough_boundary_selection(spark, data_dir), expected)


def test_links_are_assigned_to_containing_boroughs(spark, data_dir, reported):
    expected = [
        (link_id, *borough)
        for link_id, boroughs in brute.assignments(data_dir).items()
        for borough in boroughs
    ]
    assert_same_rows(ingest.road_borough_assignment(spark, data_dir), expected)
    assert reported("found a borough") == [
        (sum(row[1] is not None for row in expected), len(expected))
    ]


def test_streaming_borough_assignment_matches_reference(spark, data_dir):
    expected = [
        (link["id"], *borough, link["road_classification"], link["length"])
        for link in brute.distinct_links(data_dir)
        for borough in brute.assignments(data_dir)[link["id"]]
    ]
    assert_same_rows(stream_road_borough_assignment(spark, data_dir), expected)


def test_ingest_writes_cleaned_wgs84_lines_with_borough(spark, data_dir):
    expected = []
    for link, borough, cleaned in brute.ingested_roads(data_dir):
        if cleaned:
            line = brute.Shape(
                "LINESTRING", [[brute.to_degrees(*vertex) for vertex in cleaned[1]]]
            )
            *attributes, length_m = get_link_attributes(link)
            geometry_stats = (len(cleaned[1]), line.length, *line.envelope)
            expected.append(
                (
                    *attributes,
                    borough,
                    length_m,
                    *geometry_stats,
                    "os_open_roads",
                    LOAD_TIME,
                    line.envelope[3],
                )
            )
    actual = []
    for row in to_tuples(ingest.ingest_roads(spark, data_dir)):
        line = brute.parse_wkt(row[5], degrees=True)
        assert line.kind == "LINESTRING"
        actual.append(
            (*row[:5], len(line.parts[0]), line.length, *line.envelope, *row[6:])
        )
    assert_same_rows(actual, expected, DEGREES)


def test_ingest_counters_report_row_counts_per_stage(spark, data_dir):
    joined_rows = brute.ingested_roads(data_dir)
    matched_count = sum(borough is not None for _, borough, _ in joined_rows)
    outcome_counts = Counter(
        cleaned[0] if cleaned else "dropped" for _, _, cleaned in joined_rows
    )
    assert quality.road_ingest_counters(spark, data_dir).first().asDict() == {
        "layer_rows": len(brute.links(data_dir)),
        "box_rows": len(brute.links_in_box(data_dir)),
        "joined_rows": len(joined_rows),
        "matched_rows": matched_count,
        "matched_pct": pytest.approx(100 * matched_count / len(joined_rows)),
        **{
            f"{outcome}_rows": outcome_counts[outcome]
            for outcome in ("kept", "merged", "longest", "dropped")
        },
    }
