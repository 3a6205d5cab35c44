"""Tests for staging models, marts, and the build and full refresh jobs."""

from functools import partial

import pytest

from kerbline.plans.dashboard import panels
from kerbline.plans.dashboard import queries as dashboard
from kerbline.plans.warehouse import marts, models, queries, refresh, staging
from kerbline.sources.tables import read_table
from kerbline.statements import build_statement
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    count,
    make_timestamp,
    create_input_df,
    page,
    read_rows,
    make_feed_record,
    make_raw_road,
    run_sql,
    to_tuples,
    write_tables,
)

AREAS = [
    {"borough": "Ébrancourt", "area_km2": 3.0},
    {"borough": "Nowhere", "area_km2": 0.0},
]
CENTROIDS = [{"borough": "Ébrancourt", "latitude": 51.0, "longitude": 1.0}]


def test_staging_falls_back_to_older_count_when_reload_lacks_coordinates(spark):
    raw_counts = [
        count(1, flow=10, easting=2.5, geometry="point(0 51)"),
        count(1, flow=20, latitude=None, loaded_at=make_timestamp(2)),
        count(None, None, flow=30, geometry="POINT (0 91)"),
        count(2, flow=40, geometry="LINESTRING (0 0, 1 1)"),
    ]
    staged_df = staging.stage_counts(
        create_input_df(spark, "traffic_counts_clean", raw_counts)
    )
    assert_same_rows(
        staged_df.select("count_point_id", "all_motor_vehicles", "easting", "geog"),
        [("1", 10, 3, "point(0 51)"), (None, 30, None, None), ("2", 40, None, None)],
    )


def test_traffic_mart_groups_by_exact_borough_name_and_preserves_nulls(spark):
    raw_counts = [
        *(
            count(point_id, borough="ÉBRANCOURT", flow=flow, pedal_cycles=1)
            for point_id, flow in enumerate([1, 0, 0, 0])
        ),
        count(5, borough="ébrancourt", flow=7),
        count(6, borough=" Ébrancourt", flow=-1, pedal_cycles=1),
        count(7, borough=None),
    ]
    staged_df = staging.stage_counts(
        create_input_df(spark, "traffic_counts_clean", raw_counts)
    )
    mart_df = marts.traffic_summary(
        staged_df, create_input_df(spark, "borough_centroids", CENTROIDS)
    )
    assert_same_rows(
        mart_df.select(
            "borough",
            "total_pedal_cycles",
            "avg_motor_vehicles_per_point",
            "cycle_share_pct",
            "latitude",
        ),
        [
            ("ÉBRANCOURT", 4, 0.3, 80.0, 51.0),
            ("ébrancourt", None, 7.0, None, 51.0),
            (" Ébrancourt", 1, -1.0, None, None),
        ],
    )


def test_density_uses_rounded_length_and_excludes_unknown_unlike_network_summary(spark):
    raw_roads = [
        make_raw_road("a", "ébrancourt", 0.5),
        make_raw_road("b", "Nowhere"),
        make_raw_road("c", "Unknown"),
        make_raw_road("d", "Nowhere", 0.0),
    ]
    staged_df = staging.stage_roads(create_input_df(spark, "roads_clean", raw_roads))
    density_df = marts.density_totals(
        staged_df, create_input_df(spark, "borough_areas", AREAS)
    )
    assert_same_rows(
        density_df.select(
            "borough", "road_count", "total_length_km", "road_density_km_per_km2"
        ),
        [("ébrancourt", 1, 0.001, 0.0003), ("Nowhere", 1, 0.1, None)],
    )
    assert_same_rows(
        marts.network_summary(staged_df).select("borough"),
        zip(["ébrancourt", "Nowhere", "Unknown"]),
    )


def test_ranking_page_matches_slice_of_all_rankings(spark, data_root):
    mart_df = marts.read_traffic_totals(spark, str(data_root / "sf0.01"))
    page_df = panels.ranking_page(mart_df, 2020, "cycle_share_pct", "asc", page=2)
    predicate = (
        "year = 2020 AND sort_by = 'cycle_share_pct' AND direction = 'asc' AND page = 2"
    )
    assert page_df.count() == panels.PAGE_SIZE
    assert to_tuples(page_df) == to_tuples(
        panels.all_rankings(mart_df)
        .filter(predicate)
        .orderBy("position")
        .select(page_df.columns)
    )


@pytest.mark.parametrize(
    "option", [{"page": 0}, {"sort_by": "year"}, {"direction": "up"}]
)
def test_ranking_page_rejects_invalid_options(spark, small_data, option):
    with pytest.raises(ValueError, match="expected a page"):
        dashboard.dashboard_ranking_page(spark, small_data, **option)


def test_panels_read_materialized_mart_and_filter_by_borough(spark, target, tmp_path):
    raw_counts = [count(1, 2025, "A", 5), count(2, 2025, "B", 7)]
    data_dir = write_tables(tmp_path / "data", traffic_counts_clean=raw_counts)
    missing_dir = str(tmp_path / "nowhere")
    queries.mart_borough_traffic_summary(spark, data_dir, target.path)
    ranking_panels = [
        dashboard.dashboard_top_boroughs,
        dashboard.dashboard_ranking_table,
        dashboard.dashboard_ranking_page,
    ]
    for panel in (
        *ranking_panels,
        dashboard.dashboard_kpis,
        dashboard.dashboard_vehicle_mix,
    ):
        assert_same_rows(
            panel(spark, missing_dir, target=target.path), panel(spark, data_dir)
        )
    for panel in ranking_panels:
        assert {
            row.borough
            for row in panel(
                spark, missing_dir, borough="A", target=target.path
            ).collect()
        } == {"A"}
    assert_same_rows(
        dashboard.dashboard_kpis(spark, data_dir, borough="B").select("motor_vehicles"),
        [(7,)],
    )


def test_materialized_mart_with_duplicates_fails_uniqueness_check(
    spark, target, tmp_path
):
    data_dir = write_tables(tmp_path / "data", roads_clean=[make_raw_road()])
    queries.build_models(spark, data_dir, target.path)
    assert (
        queries.data_test_report(spark, data_dir, target.path)
        .filter("NOT passed")
        .isEmpty()
    )
    mart = models.NETWORK_MART.table(target)
    mart.replace(mart.read().union(mart.read()))
    assert_same_rows(
        queries.data_test_report(spark, data_dir, target.path).filter("NOT passed"),
        [(models.NETWORK_MART.name, "borough", "unique", 1, False)],
    )


def get_table_versions(target):
    table_names = [
        "traffic_counts_clean",
        "roads_clean",
        *(mart.name for mart in models.MARTS),
    ]
    return {
        name: version.name
        for name in table_names
        if (version := target.table(name).current())
    }


def get_rewritten_tables(target, previous_versions):
    return {
        name
        for name, version in get_table_versions(target).items()
        if previous_versions.get(name) != version
    }


@pytest.mark.parametrize(
    ("missing", "failed", "rebuilt"),
    [
        ("roads_clean", "stg_roads", {models.TRAFFIC_MART.name}),
        (
            "borough_areas",
            models.DENSITY_MART.name,
            {models.TRAFFIC_MART.name, models.NETWORK_MART.name},
        ),
    ],
)
def test_model_failure_preserves_table_and_skips_only_downstream_models(
    spark, small_data, target, missing, failed, rebuilt
):
    models.build(partial(read_table, spark, small_data), target)
    assert all(spark.catalog.tableExists(view.name) for view in models.VIEWS)
    previous_versions = get_table_versions(target)
    with pytest.raises(ExceptionGroup, match=f"failed: {failed}"):
        models.build(
            lambda name: read_table(
                spark, target.path if name == missing else small_data, name
            ),
            target,
        )
    assert get_rewritten_tables(target, previous_versions) == rebuilt


def test_full_refresh_builds_models_from_newly_ingested_data(
    spark, small_data, target, tmp_path
):
    counts = run_sql(small_data, build_statement("ingest_traffic_counts")).to_pylist()
    roads = [
        make_raw_road(
            link["id"],
            borough,
            link["length"],
            road_name=link["name_1"],
            road_type=link["road_classification"],
        )
        for link, borough, line in brute.ingested_roads(small_data)
        if line
    ]
    lookups = {
        name: read_rows(small_data, name)
        for name in ("borough_areas", "borough_centroids")
    }
    loaded_dir = write_tables(
        tmp_path / "loaded", traffic_counts_clean=counts, roads_clean=roads, **lookups
    )
    expected_sql = f"""{build_statement("build_models")}
        UNION ALL SELECT 'roads_clean', borough, count(*), sum(length_m) FROM roads_clean GROUP BY ALL
        UNION ALL SELECT 'traffic_counts_clean', local_authority_name, count(*), sum(all_motor_vehicles)
            FROM traffic_counts_clean GROUP BY ALL"""
    assert_same_rows(
        queries.full_refresh(spark, small_data, target.path),
        run_sql(loaded_dir, expected_sql),
    )


def test_full_refresh_retries_once_and_resumes_unfinished_steps(
    spark, small_data, target, monkeypatch
):
    original_load_roads = refresh.load_roads
    attempts = []

    def fail_first_three_loads(*args):
        attempts.append(args)
        if len(attempts) <= 3:
            raise OSError("lost the layer")
        return original_load_roads(*args)

    monkeypatch.setattr(refresh, "load_roads", fail_first_three_loads)
    with pytest.raises(ExceptionGroup, match="failed: roads_clean"):
        queries.full_refresh(spark, small_data, target.path)
    versions_after_failure = get_table_versions(target)
    assert (len(attempts), set(versions_after_failure)) == (2, {"traffic_counts_clean"})

    totals = to_tuples(queries.full_refresh(spark, small_data, target.path))
    assert get_rewritten_tables(target, versions_after_failure) == {
        "roads_clean",
        *(mart.name for mart in models.MARTS),
    }

    versions_after_resume = get_table_versions(target)
    assert_same_rows(
        queries.full_refresh(
            spark, small_data, target.path, loaded_at=make_timestamp(9)
        ),
        totals,
    )
    assert get_rewritten_tables(target, versions_after_resume) == set(
        versions_after_resume
    )
    assert models.DENSITY_MART.table(target).partitions() == ["2025-01-09"]


def test_full_refresh_loads_new_pages_after_completed_run(
    spark, small_data, target, tmp_path, reported
):
    layers = {
        name: read_rows(small_data, name)
        for name in ("road_link", "boundaries", "borough_areas")
    }
    for num_pulls in (1, 3):
        pages = [
            page(pull_id, 1, [make_feed_record(pull_id)], last_page=1)
            for pull_id in range(num_pulls)
        ]
        data_dir = write_tables(tmp_path / "data", traffic_pages=pages, **layers)
        totals_df = queries.full_refresh(spark, data_dir, target.path)
        assert_same_rows(
            totals_df.filter("relation LIKE '%traffic_counts%'").select("row_count"),
            [(num_pulls,)] * 2,
        )
    assert [stats.rows_written for _, stats in reported("traffic_counts_clean:")] == [
        1,
        3,
    ]
    road_count = target.table("roads_clean").read().count()
    assert [stats.rows_written for _, stats in reported("roads_clean:")] == [
        road_count,
        road_count,
    ]
