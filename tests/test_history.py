"""Tests for merges and incremental refreshes, including recovery from interrupted runs."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.operators.upsert import KeyedTable
from kerbline.plans.dashboard.queries import dashboard_kpis
from kerbline.plans.history import backfill, current, queries, versions
from kerbline.plans.warehouse.models import TRAFFIC_MART
from kerbline.plans.warehouse.staging import stage_counts
from tests.support import (
    assert_same_rows,
    count,
    make_timestamp,
    create_input_df,
    page,
    make_feed_record,
    make_raw_road,
    stop_before_publishing,
    write_tables,
)


def count_rows_on_disk(target):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(target.path).rglob("*.parquet")
    )


def test_road_merge_handles_late_duplicate_and_interrupted_batches(
    spark, target, either_scale
):
    later_df = create_input_df(
        spark,
        "roads_clean",
        [
            make_raw_road("a", "New", loaded_at=make_timestamp(5)),
            make_raw_road(None),
            make_raw_road("c", geometry=None),
        ],
    )
    earlier_df = create_input_df(
        spark,
        "roads_clean",
        [
            make_raw_road("a", "Old", loaded_at=make_timestamp(2)),
            make_raw_road("b", "Old"),
            make_raw_road("b", "Other"),
        ],
    )
    current.merge_roads(target, later_df)
    with stop_before_publishing("current_roads"):
        current.merge_roads(target, earlier_df)
    for batch_df in (earlier_df, later_df, earlier_df.limit(0)):
        merged_df = current.merge_roads(target, batch_df)
        assert_same_rows(
            merged_df.select("road_id", "borough", "loaded_at", "first_loaded_at"),
            [
                ("a", "New", make_timestamp(5), make_timestamp(2)),
                ("b", "Other", make_timestamp(1), make_timestamp(1)),
            ],
        )


def test_upsert_replaces_entire_rows_only_from_newer_loads(spark, target):
    existing_rows = [
        count(point_id, flow=10, loaded_at=make_timestamp(3)) for point_id in (1, 2, 3)
    ] + [count(1, 2023, flow=10), count(None)]
    incoming_rows = [
        count(1, flow=None, loaded_at=make_timestamp(4)),
        count(2, flow=99, loaded_at=make_timestamp(3)),
        count(3, flow=99, loaded_at=make_timestamp(2)),
        count(4, flow=99),
    ]
    table = current.current_counts_table(
        target, create_input_df(spark, "traffic_counts_clean", existing_rows)
    )
    initial_df = table.read()
    with stop_before_publishing("current_counts"):
        current.upsert_counts(
            table, create_input_df(spark, "traffic_counts_clean", incoming_rows)
        )
    for expected_outcomes in (
        ["updated", "kept", "kept", "inserted", "kept"],
        ["kept"] * 5,
    ):
        merged_df = current.upsert_counts(
            table, create_input_df(spark, "traffic_counts_clean", incoming_rows)
        )
        expected_rows = [
            ("1", 2024, None),
            ("2", 2024, 10),
            ("3", 2024, 10),
            ("4", 2024, 99),
            ("1", 2023, 10),
        ]
        assert_same_rows(
            merged_df.select("count_point_id", "year", "all_motor_vehicles", "outcome"),
            [
                (*row, outcome)
                for row, outcome in zip(expected_rows, expected_outcomes, strict=True)
            ],
        )
    assert set(initial_df.inputFiles()) < set(table.read().inputFiles())


def test_merge_writes_only_the_incoming_batch(spark, target):
    current.merge_roads(
        target,
        create_input_df(
            spark, "roads_clean", [make_raw_road(str(i)) for i in range(20_000)]
        ),
    )
    updates = [
        make_raw_road(str(i), "Moved", loaded_at=make_timestamp(2))
        for i in range(0, 20_000, 500)
    ]
    merged_df = current.merge_roads(
        target, create_input_df(spark, "roads_clean", updates * 2)
    )
    assert count_rows_on_disk(target) == 20_040
    assert_same_rows(
        merged_df.groupBy("borough").count(), [("Aldermoth", 19_960), ("Moved", 40)]
    )


def test_compaction_bounds_storage_across_repeated_merges(spark, target):
    current.merge_roads(
        target,
        create_input_df(
            spark, "roads_clean", [make_raw_road(str(i)) for i in range(40)]
        ),
    )
    disk_row_counts = []
    for batch_id in range(2, 14):
        batch = [
            make_raw_road(str(i), str(batch_id), loaded_at=make_timestamp(batch_id))
            for i in range(batch_id % 4, 40, 4)
        ]
        merged_df = current.merge_roads(
            target, create_input_df(spark, "roads_clean", batch)
        )
        assert len(target.table("current_roads").partitions()) <= 1 + math.log2(40 / 10)
        disk_row_counts.append(count_rows_on_disk(target))
    # Each four-batch cycle replaces all roads, so storage should not grow between cycles.
    assert disk_row_counts[-4:] == disk_row_counts[-8:-4]
    assert_same_rows(
        merged_df.groupBy("borough").count(),
        [(str(batch_id), 10) for batch_id in range(10, 14)],
    )


def test_upsert_into_data_dir_keeps_raw_history_visible(spark, tmp_path):
    raw_rows = [count(1, 2023), count(1, 2024)]
    pages = [page(1, 1, [make_feed_record()], last_page=1)]
    data_dir = write_tables(
        tmp_path, traffic_counts_clean=raw_rows, traffic_pages=pages
    )
    for outcome in ("inserted", "kept"):
        merged_df = queries.traffic_counts_upsert(spark, data_dir, target=data_dir)
        assert_same_rows(
            merged_df.select("year", "outcome"),
            [(2023, "kept"), (2024, "kept"), (2025, outcome)],
        )
    assert_same_rows(dashboard_kpis(spark, data_dir).select("year"), [(2023,), (2024,)])


def test_incremental_refresh_supports_rerun_resume_and_rewind(
    spark, target, tmp_path, monkeypatch
):
    loads = [
        count(1, borough="A"),
        count(1, borough="B", loaded_at=make_timestamp(2)),
        count(2, borough="B", loaded_at=make_timestamp(3)),
    ]
    original_fill, fill_calls = KeyedTable.fill, []
    monkeypatch.setattr(
        KeyedTable, "fill", lambda *args: fill_calls.append(original_fill(*args))
    )

    def run_refresh(num_loads, since):
        data_dir = write_tables(
            tmp_path / "data", traffic_counts_clean=loads[:num_loads]
        )
        changes_df = queries.traffic_mart_incremental_refresh(
            spark, data_dir, target.path, since
        )
        return changes_df.select("borough", "outcome")

    for _ in range(2):
        assert_same_rows(
            run_refresh(2, make_timestamp(2)), [("A", "removed"), ("B", "added")]
        )
    assert_same_rows(run_refresh(3, make_timestamp(3)), [("B", "changed")])
    assert len(fill_calls) == 1
    assert_same_rows(
        run_refresh(3, make_timestamp(2)), [("A", "removed"), ("B", "added")]
    )
    assert_same_rows(
        TRAFFIC_MART.table(target).read().select("borough", "count_points"), [("B", 2)]
    )
    assert_same_rows(run_refresh(1, make_timestamp(2)), [("A", "same")])


@pytest.mark.parametrize("stopped_at", ["mart_borough_traffic_summary", "mart_counts"])
def test_reassigned_count_is_removed_from_old_group_after_interrupted_run(
    spark, target, stopped_at
):
    centroids_df = create_input_df(spark, "borough_centroids", [])
    first_batch = [
        count(1, borough="Left"),
        count(2, None, "Stays"),
        count(3, None, "Revised", pedal_cycles=1),
    ]
    second_batch = [
        count(1, borough="Entered", loaded_at=make_timestamp(2)),
        count(3, None, "Revised", pedal_cycles=None, loaded_at=make_timestamp(2)),
    ]
    old_mart_df = current.apply_to_traffic_mart(
        target,
        create_input_df(spark, "traffic_counts_clean", first_batch),
        centroids_df,
    )
    with stop_before_publishing(stopped_at):
        current.apply_to_traffic_mart(
            target,
            create_input_df(spark, "traffic_counts_clean", second_batch),
            centroids_df,
        )
    new_mart_df = current.apply_to_traffic_mart(
        target,
        create_input_df(spark, "traffic_counts_clean", second_batch),
        centroids_df,
    )
    assert_same_rows(
        current.compare_versions(old_mart_df, new_mart_df, ["borough", "year"]).select(
            "borough", "outcome"
        ),
        [
            ("Left", "removed"),
            ("Entered", "added"),
            ("Stays", "same"),
            ("Revised", "changed"),
        ],
    )


def test_first_batch_overwrites_mart_not_built_incrementally(spark, target):
    centroids_df = create_input_df(spark, "borough_centroids", [])
    stale_df = stage_counts(
        create_input_df(spark, "traffic_counts_clean", [count(borough="Stale")])
    )
    TRAFFIC_MART.table(target).replace(TRAFFIC_MART.summarise(stale_df, centroids_df))
    mart_df = current.apply_to_traffic_mart(
        target,
        create_input_df(spark, "traffic_counts_clean", [count(borough="A")]),
        centroids_df,
    )
    assert_same_rows(mart_df.select("borough"), [("A",)])


def test_backfill_resumes_and_reload_overwrites_only_requested_year(spark, target):
    pages_df = create_input_df(
        spark,
        "traffic_pages",
        [
            page(year, 1, [make_feed_record()], year=year, last_page=1)
            for year in (2023, 2024)
        ],
    )
    table = backfill.yearly_table(target)
    with stop_before_publishing("traffic_counts_by_year", after=1):
        backfill.backfill(
            pages_df, table, "capital", make_timestamp(1), years_per_commit=1
        )
    backfill.backfill(pages_df, table, "capital", make_timestamp(2))
    assert_same_rows(
        table.read().select("feed_year", "loaded_at"),
        [(2023, make_timestamp(1)), (2024, make_timestamp(2))],
    )
    backfill.reload_years(pages_df, table, [2023], "capital", make_timestamp(3))
    assert_same_rows(
        table.read().select("feed_year", "loaded_at"),
        [(2023, make_timestamp(3)), (2024, make_timestamp(2))],
    )


def test_empty_reload_preserves_existing_year(spark, target, tmp_path, reported):
    def run_backfill(pages, **options):
        data_dir = write_tables(tmp_path / "data", traffic_pages=pages)
        return queries.traffic_backfill_years(
            spark, data_dir, target.path, **options
        ).select("feed_year", "records")

    run_backfill(
        [
            page(year, 1, [make_feed_record()], year=year, last_page=1)
            for year in (2024, 2025)
        ]
    )
    new_pages = [
        page(1, 1, [make_feed_record(1), make_feed_record(2)], year=2024, last_page=1),
        page(2, 1, status=503),
    ]
    assert_same_rows(run_backfill(new_pages), [(2024, 1), (2025, 1)])
    assert [years for _, years, _ in reported("has no records")] == [[2025]]
    assert_same_rows(run_backfill(new_pages, reload_year=2024), [(2024, 2), (2025, 1)])


def test_reverting_to_previous_values_creates_new_version(spark):
    boroughs = ["A", "A", None, None, "A"]
    raw_df = create_input_df(
        spark,
        "roads_clean",
        [
            make_raw_road("r", borough, loaded_at=make_timestamp(day))
            for day, borough in enumerate(boroughs, 1)
        ]
        * 2,
    )
    assert_same_rows(
        versions.road_versions(raw_df).select(
            "version", "borough", "valid_from", "valid_to"
        ),
        [
            (1, "A", make_timestamp(1), make_timestamp(3)),
            (2, None, make_timestamp(3), make_timestamp(5)),
            (3, "A", make_timestamp(5), None),
        ],
    )


def test_snapshots_forward_fill_unchanged_days_and_drop_empty_groups(spark):
    raw_rows = [
        make_raw_road("small", "A", 0.001),
        make_raw_road("large", "A", 1e12),
        make_raw_road("large", "B", 5.0, loaded_at=make_timestamp(2, hour=1)),
        make_raw_road("large", "Unknown", 5.0, loaded_at=make_timestamp(2, hour=23)),
        make_raw_road("small", geometry=None, loaded_at=make_timestamp(3)),
        make_raw_road("small", "A", 0.0, loaded_at=make_timestamp(4)),
    ]
    snapshots_df = versions.density_snapshots(
        create_input_df(spark, "roads_clean", raw_rows),
        create_input_df(spark, "borough_areas", []),
    )
    assert_same_rows(
        snapshots_df.selectExpr(
            "day(snapshot_date)", "borough", "road_count", "length_km"
        ),
        [(1, "A", 2, 1e9), (2, "A", 1, 1e-6), (3, "A", 1, 1e-6)],
        tolerance=0,
    )
