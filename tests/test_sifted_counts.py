"""Tests for jobs that prefilter raw rows before shuffling, covering reloads, ties, nulls and duplicates."""

import math
from unittest import mock

import pytest

from kerbline.operators.joins import prefilter_by_keys
from kerbline.operators.latest import latest_rows
from kerbline.plans.quality.queries import vehicle_total_check
from kerbline.plans.spatial import monitoring
from kerbline.plans.spatial.queries import count_point_nearest_road
from kerbline.plans.warehouse.queries import build_models, stg_roads, stg_traffic_counts
from kerbline.schemas import VEHICLE_COLUMNS
from kerbline.statements import build_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count,
    make_timestamp,
    get_physical_plan,
    make_raw_road,
    settings,
    write_tables,
)

LINK = {
    "id": "r",
    "name_1": "Mill Lane",
    "road_classification": "A Road",
    "geometry": "LINESTRING (0 0, 0 50)",
}


def count_staging_shuffle_rows(df):
    """Execute the DataFrame and return the number of records written by the `latest_rows` shuffle."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    shuffle_row_count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and "_row" in node.schema().fieldNames():
            shuffle_row_count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_row_count


def make_located_count(point_id, year, flow, easting=5.0, **fields):
    return count(point_id, year, flow=flow, easting=easting, northing=10.0, **fields)


def test_prefilter_handles_null_and_duplicate_keys_and_runs_before_shuffle(spark):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS key", "id AS loaded_at")
    keys_df = spark.createDataFrame([(None,), (7,), (7,), (-1,)], "key int")
    filtered_df = prefilter_by_keys(latest_rows(df, ["key"]), keys_df)
    assert_same_rows(
        filtered_df.filter("key IS NULL OR key = 7"), [(None, 2000), (7, 2007)]
    )
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
    assert 2 <= count_staging_shuffle_rows(filtered_df) < 30


def test_nearest_road_stages_only_latest_years_per_point(spark, tmp_path):
    raw_counts = [
        make_located_count(point_id, year, flow=year)
        for point_id in range(50)
        for year in range(2000, 2020)
    ]
    data_dir = write_tables(tmp_path, traffic_counts_clean=raw_counts, road_link=[LINK])
    with mock.patch.object(
        monitoring, "nearest_links", wraps=monitoring.nearest_links
    ) as nearest_links_spy:
        result_df = count_point_nearest_road(spark, data_dir)
    assert_same_rows(
        result_df,
        [
            (str(point_id), 2019, 2019, "r", "Mill Lane", "A Road", 5.0)
            for point_id in range(50)
        ],
    )
    assert (
        50
        <= count_staging_shuffle_rows(nearest_links_spy.call_args.args[0])
        < len(raw_counts) / 10
    )


def test_nearest_road_falls_back_to_earlier_year_when_staged_row_has_no_position(
    spark, tmp_path, either_scale
):
    raw_counts = [
        *(
            make_located_count(point_id, year, flow=1)
            for point_id in range(1, 8)
            for year in (2020, 2021, 2021, None)
        ),
        *(make_located_count(point_id, 2022, flow=2) for point_id in range(1, 5)),
        make_located_count(1, 2022, flow=3, easting=None, loaded_at=make_timestamp(2)),
        make_located_count(2, 2022, flow=3, easting=None, road_name="wins the tie"),
        make_located_count(3, 2022, flow=3, easting=None),
        make_located_count(4, 2023, flow=3, latitude=None),
        *(
            make_located_count(point_id, 2022, flow=3, easting=invalid)
            for point_id, invalid in [(5, math.nan), (6, math.inf), (7, 1e30)]
        ),
        make_located_count(8, 2022, flow=4, easting=None),
        make_located_count(8, 2022, flow=5, loaded_at=make_timestamp(2)),
        make_located_count(9, 2022, flow=6, easting=None),
        make_located_count(None, 2022, flow=7),
    ]
    result_df = count_point_nearest_road(
        spark,
        write_tables(tmp_path, traffic_counts_clean=raw_counts, road_link=[LINK] * 2),
    )
    assert_same_rows(
        result_df.select("count_point_id", "year", "all_motor_vehicles"),
        [
            *((point_id, 2021, 1) for point_id in "12567"),
            ("3", 2022, 2),
            ("4", 2022, 2),
            ("8", 2022, 5),
        ],
    )


def test_nearest_road_is_empty_without_counts(spark, tmp_path):
    assert count_point_nearest_road(
        spark, write_tables(tmp_path, road_link=[LINK])
    ).isEmpty()


def test_build_shuffles_only_rows_with_duplicate_keys(spark, tmp_path):
    keys = [*range(1000), *range(10)]
    counts = [count(key) for key in keys]
    roads = [make_raw_road(str(key)) for key in keys]
    build_models(
        spark, write_tables(tmp_path, traffic_counts_clean=counts, roads_clean=roads)
    )
    for view_df in map(spark.table, ["stg_traffic_counts", "stg_roads"]):
        assert view_df.count() == 1000
        assert 10 <= count_staging_shuffle_rows(view_df) < 50


def test_fully_reloaded_table_is_staged_with_single_scan(spark, tmp_path):
    counts = [
        count(key, loaded_at=make_timestamp(day)) for key in range(20) for day in (1, 2)
    ]
    build_models(spark, write_tables(tmp_path, traffic_counts_clean=counts))
    view_df = spark.table("stg_traffic_counts")
    assert get_physical_plan(view_df).count("FileScan") == 1
    assert_same_rows(view_df.select("loaded_at"), [(make_timestamp(2),)] * 20)


@pytest.mark.parametrize("copies", [0, 1])
def test_build_handles_reloads_ties_null_keys_and_empty_tables(
    spark, tmp_path, either_scale, copies
):
    counts = [
        *(
            count(point_id, year, flow=1)
            for point_id in (1, 2, 3, 4, 2024, None)
            for year in (2024, None)
        ),
        count(1, flow=1),
        count(
            2,
            flow=2,
            borough="Fenwhistle",
            loaded_at=make_timestamp(2),
            geometry="POINT (0 51)",
        ),
        count(3, flow=0, road_name="wins the tie"),
        count(4, flow=4, latitude=None, loaded_at=make_timestamp(2)),
        count(None, None, flow=5, loaded_at=None),
    ]
    roads = [
        *(make_raw_road(road_id) for road_id in ("a", "a", "b", "c", "d", "", None)),
        make_raw_road("b", geometry="LINESTRING (1 51, 1 52)"),
        make_raw_road("c", geometry=None, loaded_at=make_timestamp(2)),
        make_raw_road(None, borough=None, geometry="", loaded_at=make_timestamp(2)),
    ]
    data_dir = write_tables(
        tmp_path, traffic_counts_clean=counts * copies, roads_clean=roads * copies
    )
    assert_matches_sql(
        build_models(spark, data_dir), data_dir, build_statement("build_models")
    )
    for staging_query in (stg_traffic_counts, stg_roads):
        assert_same_rows(
            spark.table(staging_query.__name__), staging_query(spark, data_dir)
        )


def make_raw_vehicle_count(point_id, year=2024, **fields):
    """Build a raw count record with vehicle columns defaulting to zero."""
    return count(point_id, year, **dict.fromkeys(VEHICLE_COLUMNS, 0) | fields)


def test_vehicle_total_check_stages_only_candidate_mismatches(spark, tmp_path):
    raw_counts = [
        make_raw_vehicle_count(
            point_id, lgvs=4 if point_id < 5 else None if point_id % 2 else 3
        )
        for point_id in range(1000)
    ]
    result_df = vehicle_total_check(
        spark, write_tables(tmp_path, traffic_counts_clean=raw_counts)
    )
    assert_same_rows(
        result_df,
        [
            (str(point_id), 2024, "all_motor_vehicles", 0, 4, -4)
            for point_id in range(5)
        ],
    )
    assert 5 <= count_staging_shuffle_rows(result_df) < 30


def test_vehicle_total_check_validates_only_staged_rows(spark, tmp_path, either_scale):
    raw_counts = [
        *(
            make_raw_vehicle_count(point_id, loaded_at=make_timestamp(2))
            for point_id in range(1, 7)
        ),
        make_raw_vehicle_count(1, lgvs=9),
        make_raw_vehicle_count(2, lgvs=9, loaded_at=make_timestamp(3)),
        make_raw_vehicle_count(3, lgvs=9, loaded_at=make_timestamp(3), latitude=None),
        make_raw_vehicle_count(4, lgvs=9, loaded_at=make_timestamp(2)),
        make_raw_vehicle_count(5, lgvs=-9, loaded_at=make_timestamp(2)),
        make_raw_vehicle_count(6, lgvs=2**63 - 1, cars_and_taxis=1),
        *[make_raw_vehicle_count(None, None, all_hgvs=4)] * 2,
        make_raw_vehicle_count(7, None, hgvs_2_rigid_axle=-4, lgvs=None),
    ]
    result_df = vehicle_total_check(
        spark, write_tables(tmp_path, traffic_counts_clean=raw_counts)
    )
    assert_same_rows(
        result_df.select("count_point_id", "year", "total_column", "difference"),
        [
            ("2", 2024, "all_motor_vehicles", -9),
            ("4", 2024, "all_motor_vehicles", -9),
            (None, None, "all_hgvs", 4),
            (None, None, "all_motor_vehicles", -4),
            ("7", None, "all_hgvs", 4),
        ],
    )


@pytest.mark.parametrize("raw", [[], [make_raw_vehicle_count(1)]])
def test_vehicle_total_check_is_empty_without_mismatches(spark, tmp_path, raw):
    assert vehicle_total_check(
        spark, write_tables(tmp_path, traffic_counts_clean=raw)
    ).isEmpty()
