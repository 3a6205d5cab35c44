"""Unit tests for the road ingestion steps, using hand-written layers."""

import pytest

from kerbline.functions.boxes import Box
from kerbline.plans.ingest import roads
from kerbline.plans.ingest.boundaries import (
    COUNTY_LAYER,
    DISTRICT_LAYERS,
    NoBoroughsError,
    select_boroughs,
)
from kerbline.plans.quality.queries import road_geometry_rejects
from kerbline.schemas import RAW_ROADS, ROAD_LAYER
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_input_df,
    make_square_ring,
    to_tuples,
    write_tables,
)

BOX = Box(0, 0, 100, 100)


def create_boundaries_df(spark, *polygons):
    rows = [
        {
            "boundary_id": boundary_id,
            "name": name,
            "geometry": ring and f"POLYGON ({ring})",
        }
        for boundary_id, (name, ring) in enumerate(polygons)
    ]
    return create_input_df(spark, "boundaries", rows).drop("layer")


def select(spark, layers):
    borough_areas_df = create_input_df(
        spark, "borough_areas", [{"borough": "Monk'S Lea"}, {"borough": "EASTON"}]
    )
    return select_boroughs(layers, borough_areas_df, BOX)


def make_road_link(link_id, geometry, length=None):
    return {
        "id": link_id,
        "name_1": "Mill Lane",
        "road_classification": "B Road",
        "length": length,
        "geometry": geometry,
    }


def test_counties_intersecting_bbox_take_priority_and_use_first_column_as_name(spark):
    counties_df = create_boundaries_df(
        spark,
        ("NEAR-SHIRE", make_square_ring(100, 100, 9)),
        ("far", make_square_ring(200, 0, 9)),
    )
    layers = {
        COUNTY_LAYER: counties_df.selectExpr(
            "name AS county", "boundary_id", "srid", "geometry"
        ),
        DISTRICT_LAYERS[0]: create_boundaries_df(
            spark, ("Easton", make_square_ring(0, 0, 9))
        ),
    }
    assert_same_rows(
        select(spark, layers).select("layer", "borough"), [(COUNTY_LAYER, "Near-Shire")]
    )


def test_skips_missing_layers_and_layers_without_valid_boroughs(spark):
    ring = make_square_ring(0, 0, 9)
    invalid_df = create_boundaries_df(
        spark, ("Easton", None), (" Easton", ring), (None, ring)
    )
    valid_df = create_boundaries_df(
        spark, ("monk's lea", ring), ("MONK'S LEA", ring), ("Weston", ring)
    )
    for layers in (
        {DISTRICT_LAYERS[1]: valid_df},
        dict(zip(DISTRICT_LAYERS, [invalid_df, valid_df], strict=True)),
    ):
        selected_df = select(spark, layers).select("layer", "borough")
        assert_same_rows(selected_df, [(DISTRICT_LAYERS[1], "Monk'S Lea")] * 2)
    for layers in ({}, {DISTRICT_LAYERS[0]: invalid_df}):
        with pytest.raises(NoBoroughsError):
            select(spark, layers)


def test_extract_is_reused_only_if_committed_with_same_bbox_and_edition(
    spark, target, tmp_path
):
    first_dir = write_tables(
        tmp_path / "first",
        road_link=[
            make_road_link("a", "POINT (100 100)"),
            make_road_link("b", "POINT (101 0)"),
        ],
    )
    second_dir = write_tables(
        tmp_path / "second", road_link=[make_road_link("c", "POINT (1 1)")]
    )
    target.table("road_extract").draft(spark.range(1), label=f"{BOX.label} ")

    def extract_road_ids(data_dir, bbox, edition=""):
        return sorted(
            row.road_id
            for row in roads.read_extract(data_dir, target, bbox, edition).collect()
        )

    assert extract_road_ids(first_dir, BOX) == ["a"]
    assert extract_road_ids(str(tmp_path / "nowhere"), BOX) == ["a"]
    assert extract_road_ids(first_dir, BOX.grown(1)) == ["a", "b"]
    assert extract_road_ids(second_dir, BOX.grown(1), "spring") == ["c"]


def test_load_assigns_boroughs_before_cleaning_and_reports_stage_counts(spark, target):
    overlapping_df = create_boundaries_df(
        spark,
        ("Easton", make_square_ring(0, 0, 50)),
        ("Monk's Lea", make_square_ring(40, 0, 50)),
    )
    link_rows = [
        make_road_link("both", "LINESTRING (42 5, 48 5)", 6.0),
        make_road_link("part outside", "MULTILINESTRING ((1 1, 30 1), (5 60, 6 60))"),
        make_road_link("no length", "LINESTRING (5 5, 5 5)"),
        make_road_link("beyond the box", "LINESTRING (500 5, 510 5)"),
    ]
    table = target.table("roads")
    links_df = roads.links_in_box(create_input_df(spark, "road_link", link_rows), BOX)
    for _ in range(2):
        stats = roads.load_roads(
            links_df,
            select(spark, {DISTRICT_LAYERS[0]: overlapping_df}),
            table,
            make_timestamp(1),
        )
    assert stats == roads.RoadLoadStats(3, roads.GeometryReport(4, 0, 1, 1, 3), 3)
    assert_same_rows(
        table.read().select("road_id", "borough", "length_m"),
        [
            ("both", "Easton", 6.0),
            ("both", "Monk'S Lea", 6.0),
            ("part outside", None, None),
        ],
    )


def test_load_writes_full_schema_when_optional_columns_are_missing(spark, target):
    layer_df = create_input_df(
        spark,
        "road_link",
        [make_road_link("a", "MULTILINESTRING ((1 1, 4 5), (9 9, 9 8))")],
    )
    boroughs_df = select(
        spark,
        {
            DISTRICT_LAYERS[0]: create_boundaries_df(
                spark, ("Easton", make_square_ring(0, 0, 50))
            )
        },
    )
    table = target.table("roads")
    roads.load_roads(
        roads.links_in_box(layer_df.drop("name_1", "length", "srid"), BOX),
        boroughs_df,
        table,
        make_timestamp(1),
    )
    assert table.read().dtypes == list(RAW_ROADS.items())
    assert_same_rows(
        table.read().select("road_name", "borough", "length_m"), [(None, "Easton", 5.0)]
    )


def test_lengths_are_computed_when_only_dropped_links_have_source_lengths(
    spark, target
):
    link_rows = [
        make_road_link("a", "LINESTRING (0 0, 3 4)"),
        make_road_link("b", "POINT (0 0)", 9.0),
        make_road_link("c", None, 9.0),
    ]
    table = target.table("lines")
    assert roads.clean_layer(
        create_input_df(spark, "road_link", link_rows), table
    ) == roads.GeometryReport(3, 1, 0, 2, 1)
    assert_same_rows(
        table.read(), [("a", "kept", 5.0, 5.0, "LINESTRING (0.0 0.0, 3.0 4.0)")]
    )


def test_reprojected_layer_is_deduplicated_and_stored_as_wkt(spark, target):
    input_wkt = "MULTILINESTRING ((530000 180000, 530010 180000))"
    reprojected_df = roads.convert_layer(
        create_input_df(spark, "road_link", [make_road_link("a", input_wkt)] * 2),
        target.table("degrees"),
    )
    [(output_wkt,)] = to_tuples(reprojected_df.select("geometry"))
    assert brute.parse_wkt(output_wkt).kind == "MULTILINESTRING"
    assert brute.parse_wkt(output_wkt).parts[0][0] == pytest.approx(
        brute.to_degrees(530000, 180000), abs=1e-8
    )


def test_rejects_are_quarantined_with_all_source_columns(spark, target, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", road_link=[make_road_link("a", "POINT (1 1)")] * 2
    )
    road_geometry_rejects(spark, data_dir, target.path)
    quarantine_df = target.table("rejected_links").read()
    assert quarantine_df.columns == [*ROAD_LAYER, "reason", "copies"]
    assert_same_rows(
        quarantine_df,
        [("a", "Mill Lane", "B Road", None, "POINT (1 1)", None, "not_a_line", 2)],
    )
