"""Tests for invariants shared by all catalog queries, and for the CLI that runs them."""

import pytest

from kerbline import cli
from kerbline.catalog import QUERIES
from kerbline.functions.boxes import Box
from kerbline.plans.ingest.boundaries import DISTRICT_LAYERS
from kerbline.plans.ingest.traffic import EmptyFeedError
from tests.support import (
    assert_same_rows,
    make_timestamp,
    page,
    make_feed_record,
    make_square_ring,
    write_tables,
)

QUERIES_REQUIRING_FEED_RECORDS = {
    "ingest_traffic_counts",
    "traffic_counts_upsert",
    "full_refresh",
}
EMPTY_INPUT_ROW_COUNTS = {
    "boundaries_meeting_box": 1,
    "borough_boundary_selection": 1,
    "dashboard_road_density": 1,
    "road_ingest_counters": 1,
    "data_test_report": 20,
}


@pytest.fixture(scope="module")
def one_empty_borough(tmp_path_factory):
    polygon = f"POLYGON ({make_square_ring(520_000, 170_000, 900)})"
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        boundaries=[
            {
                "boundary_id": 1,
                "layer": DISTRICT_LAYERS[0],
                "name": "Easton",
                "geometry": polygon,
            }
        ],
        borough_areas=[{"borough": "Easton", "area_km2": 0.81}],
    )


@pytest.mark.parametrize("name", QUERIES)
def test_every_query_handles_empty_pages_counts_and_roads(
    spark, one_empty_borough, name
):
    if name in QUERIES_REQUIRING_FEED_RECORDS:
        with pytest.RaisesGroup(EmptyFeedError, allow_unwrapped=True):
            QUERIES[name](spark, one_empty_borough)
    else:
        assert len(
            QUERIES[name](spark, one_empty_borough).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_options_map_to_query_parameters(spark, tmp_path, target):
    pages = [
        page(
            1, 1, [make_feed_record(7, region_name="Eastfold")], year=2023, last_page=1
        )
    ]
    data_dir = write_tables(tmp_path / "data", traffic_pages=pages)
    output_dir = str(tmp_path / "output")
    options = [
        "--year",
        "2023",
        "--region",
        "eastfold",
        "--loaded-at",
        "2025-01-04",
        "--target",
        target.path,
    ]
    assert (
        cli.main(["ingest_traffic_counts", data_dir, *options, "--output", output_dir])
        == 0
    )
    for stored_df in (
        target.table("traffic_counts_clean").read(),
        spark.read.parquet(output_dir),
    ):
        assert_same_rows(
            stored_df.select("count_point_id", "loaded_at"), [(7, make_timestamp(4))]
        )
    assert cli.build_parser().parse_args(
        ["ingest_roads", data_dir, "--box", "1,2,3,4"]
    ).box == Box(1, 2, 3, 4)


def test_reports_read_tables_ingested_into_data_dir(spark, tmp_path):
    pages = [
        page(
            1,
            1,
            [make_feed_record(local_authority_name="Easton", all_motor_vehicles="42")],
            last_page=1,
        )
    ]
    data_dir = write_tables(tmp_path, traffic_pages=pages)
    QUERIES["ingest_traffic_counts"](spark, data_dir, target=data_dir)
    assert_same_rows(
        QUERIES["dashboard_kpis"](spark, data_dir).select("year", "motor_vehicles"),
        [(2025, 42)],
    )


def test_exit_code_reflects_data_test_failures(spark, small_data, one_empty_borough):
    assert cli.main(["data_test_report", small_data]) == 1
    assert cli.main(["data_test_report", one_empty_borough]) == 0
