"""Tests for streaming jobs with incremental file arrival, restarts and replayed micro-batches."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.streaming import current, ingest, monitors
from kerbline.streaming.job import ROCKSDB_STATE_SETTINGS
from kerbline.streaming.landing import read_landing, replay
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    count,
    make_timestamp,
    create_input_df,
    page,
    read_rows,
    make_feed_record,
    make_raw_road,
    create_shapes_df,
    make_square_ring,
    stop_before_publishing,
)


class LandingDirectory:
    """A landing directory where each delivery is written as one file and read as one micro-batch."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir / name
        self.name = name
        self.folder.mkdir()

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(create_arrow_table(self.name, list(rows)), path)
        os.utime(path, (make_timestamp(1).timestamp() + file_index,) * 2)

    def stream(self):
        return read_landing(self.spark, str(self.folder), self.name, files_per_batch=1)


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    [commits_dir] = Path(target.path).glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_records_are_emitted_exactly_once_when_pull_completes(spark, tmp_path, target):
    landing = LandingDirectory(spark, tmp_path, "traffic_pages")

    def run_ingest():
        job = ingest.feed_records(landing.stream(), "capital", target)
        return job.catch_up().select("pull_id", "page", "record_no", "count_point_id")

    last_page = page(
        1,
        2,
        [make_feed_record(region_name="Eastfold"), make_feed_record(12)],
        last_page=2,
    )
    landing.deliver(
        last_page,
        page(1, 3, [make_feed_record(13)]),
        page(2, 1, [make_feed_record(21)]),
    )
    assert_same_rows(run_ingest(), [])

    landing.deliver(
        page(1, 1, [make_feed_record(11)]), last_page, page(2, 2, status=502)
    )
    with stop_before_publishing("released_records"):
        run_ingest()
    assert_same_rows(run_ingest(), [(1, 1, 1, 11), (1, 2, 2, 12)])

    delete_last_commit(target)
    landing.deliver(
        page(1, 1, [make_feed_record(11)]),
        page(3, 1, [make_feed_record(31)], total_pages=1),
    )
    assert_same_rows(run_ingest(), [(1, 1, 1, 11), (1, 2, 2, 12), (3, 1, 1, 31)])


@pytest.mark.parametrize(
    ("stopped_at", "after"), [("settled_pulls", 0), ("held_pages", 1)]
)
def test_finished_pulls_evict_buffered_pages_and_drop_late_pages(
    spark, tmp_path, target, stopped_at, after
):
    landing = LandingDirectory(spark, tmp_path, "traffic_pages")

    def run_ingest_and_check_buffer():
        released_df = ingest.feed_records(
            landing.stream(), "capital", target
        ).catch_up()
        assert_same_rows(
            target.table("held_pages").read().select("pull_id", "page"),
            expected_buffered,
        )
        return released_df.select("count_point_id")

    first_page = page(1, 1, [make_feed_record(11)])
    failed_page = page(2, 1, status=503)
    landing.deliver(first_page, failed_page, page(3, 2, [make_feed_record(32)]))
    expected_buffered = [(1, 1), (3, 2)]
    assert_same_rows(run_ingest_and_check_buffer(), [])

    last_page, expected_buffered = page(1, 2, [make_feed_record(12)], last_page=2), [
        (3, 2)
    ]
    landing.deliver(last_page)
    with stop_before_publishing(stopped_at, after):
        run_ingest_and_check_buffer()
    landing.deliver(first_page, last_page, failed_page)
    assert_same_rows(run_ingest_and_check_buffer(), [(11,), (12,)])


def test_long_running_stream_keeps_directory_count_bounded(spark, tmp_path, target):
    landing = LandingDirectory(spark, tmp_path, "traffic_pages")
    for pull_id in range(9):
        landing.deliver(page(pull_id, 1, [make_feed_record(pull_id)], last_page=1))
    released_df = ingest.feed_records(landing.stream(), "capital", target).catch_up()
    assert_same_rows(released_df.select("count_point_id"), zip(range(9)))
    for name in ("held_pages", "released_records", "settled_pulls"):
        assert len(target.table(name).folders()) <= 2
        assert len(target.table(name).unused_folders()) <= 6


def test_streams_with_unbounded_state_use_rocksdb_state_store(spark, tmp_path, target):
    boroughs_df = create_shapes_df(
        spark, [f"POLYGON ({make_square_ring(0, 0, 9)})"]
    ).selectExpr("1L AS boundary_id", "'A' AS borough", "*")
    pages = LandingDirectory(spark, tmp_path, "traffic_pages")
    links = LandingDirectory(spark, tmp_path, "road_link")
    for _ in range(2):
        pages.deliver(page(1, 1))
        links.deliver({"id": "a"})
        jobs = monitors.feed_health(pages.stream(), target), ingest.borough_assignment(
            links.stream(), boroughs_df, target
        )
        for query in [job.start(availableNow=True) for job in jobs]:
            query.awaitTermination()
            assert all(
                "rocksdbGetCount" in state.customMetrics
                for state in query.lastProgress.stateOperators
            )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def test_latest_counts_ignores_late_arriving_older_record(spark, tmp_path, target):
    landing = LandingDirectory(spark, tmp_path, "traffic_counts_clean")
    landing.deliver(
        count(1, flow=20, loaded_at=make_timestamp(2)), count(None, None, flow=1)
    )
    landing.deliver(
        count(1, flow=99), count(None, None, flow=2), count(2, latitude=None)
    )
    with stop_before_publishing("latest_counts", after=2):
        current.latest_counts(landing.stream(), target).catch_up()
    latest_df = current.latest_counts(landing.stream(), target).catch_up()
    assert_same_rows(
        latest_df.select("count_point_id", "all_motor_vehicles"), [(1, 20), (None, 2)]
    )


@pytest.mark.parametrize(
    "stopped_at", ["live_traffic_summary", "live_traffic_summary_counts"]
)
def test_updated_count_is_retracted_from_previous_borough(
    spark, tmp_path, target, stopped_at
):
    landing = LandingDirectory(spark, tmp_path, "traffic_counts_clean")

    def run_summary():
        job = current.traffic_summary(landing.stream(), target)
        return job.catch_up().select("borough", "count_points", "total_motor_vehicles")

    landing.deliver(count(1, borough="A", flow=10), count(2, borough="B", flow=5))
    assert_same_rows(run_summary(), [("A", 1, 10), ("B", 1, 5)])
    landing.deliver(count(1, borough="B", flow=7, loaded_at=make_timestamp(2)))
    with stop_before_publishing(stopped_at):
        run_summary()
    assert_same_rows(run_summary(), [("B", 2, 12)])
    delete_last_commit(target)
    assert_same_rows(run_summary(), [("B", 2, 12)])


def test_road_density_excludes_road_whose_latest_borough_is_unknown(
    spark, tmp_path, target
):
    landing = LandingDirectory(spark, tmp_path, "roads_clean")
    areas_df = create_input_df(
        spark, "borough_areas", [{"borough": "B", "area_km2": 2.0}]
    )
    landing.deliver(make_raw_road("r", "A"), make_raw_road("s", "b"))
    current.road_density(landing.stream(), areas_df, target).catch_up()
    delete_last_commit(target)
    landing.deliver(make_raw_road("r", "Unknown", loaded_at=make_timestamp(3)))
    landing.deliver(make_raw_road("r", "A", loaded_at=make_timestamp(2)))
    density_df = current.road_density(landing.stream(), areas_df, target).catch_up()
    assert_same_rows(
        density_df.select("borough", "road_count", "road_density_km_per_km2"),
        [("b", 1, 0.05)],
    )


def test_redelivered_link_is_deduplicated_after_restart(spark, tmp_path, target):
    landing = LandingDirectory(spark, tmp_path, "road_link")
    boroughs_df = create_shapes_df(
        spark, [f"POLYGON ({make_square_ring(0, 0, 9)})"]
    ).selectExpr("1L AS boundary_id", "'A' AS borough", "*")
    inside_link = {"id": "inside", "geometry": "LINESTRING (1 1, 2 2)"}
    landing.deliver(inside_link, inside_link)
    ingest.borough_assignment(landing.stream(), boroughs_df, target).catch_up()
    delete_last_commit(target)
    landing.deliver(inside_link, {"id": "blank"})
    assigned_df = ingest.borough_assignment(
        landing.stream(), boroughs_df, target
    ).catch_up()
    assert_same_rows(
        assigned_df.select("road_id", "borough"), [("inside", "A"), ("blank", None)]
    )


def test_load_quality_groups_late_and_duplicate_counts_by_load_date(
    spark, tmp_path, target
):
    landing = LandingDirectory(spark, tmp_path, "traffic_counts_clean")
    landing.deliver(count(loaded_at=make_timestamp(30)), count(None, None))
    monitors.load_quality(landing.stream(), target).catch_up()
    delete_last_commit(target)
    landing.deliver(count(None, None), count(borough=""))
    daily_metrics_df = monitors.load_quality(landing.stream(), target).catch_up()
    assert_same_rows(
        daily_metrics_df,
        [
            (make_timestamp(1).date(), 3, 2, 2, 0, 0, 2),
            (make_timestamp(30).date(), 1, 0, 0, 0, 0, 0),
        ],
    )


def test_feed_health_counts_page_once_per_sliding_window(spark, tmp_path, target):
    landing = LandingDirectory(spark, tmp_path, "traffic_pages")
    for _ in range(2):
        landing.deliver(page(1, 1, status=429, attempts=5))
        windows_df = monitors.feed_health(landing.stream(), target).catch_up()
    assert_same_rows(
        windows_df.selectExpr(
            "date_format(window_start, 'HH:mm')", *windows_df.columns[1:]
        ),
        [(start, 1, 5, 1, 1) for start in ("23:15", "23:30", "23:45", "00:00")],
    )


def test_replay_delivers_all_rows_across_multiple_batches(small_data, target):
    job = monitors.load_quality(
        replay(small_data, "traffic_counts_clean", target, batches=4), target
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (
        4,
        len(read_rows(small_data, "traffic_counts_clean")),
    )
