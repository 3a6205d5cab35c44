"""Tests for traffic feed pagination and loading. The malformed bodies and invalid values are synthetic."""

import pytest

from kerbline.plans.ingest.traffic import (
    EmptyFeedError,
    TrafficLoadStats,
    load_traffic_counts,
)
from kerbline.plans.quality.feed_checks import (
    reconcile_records,
    audit_pulls,
    profile_fields,
)
from kerbline.schemas import RAW_COUNTS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_input_df,
    page,
    make_feed_record,
)

SINGLE_RECORD = [make_feed_record()]


def create_pages_df(spark, *pages):
    return create_input_df(spark, "traffic_pages", list(pages))


def test_pagination_ends_at_first_page_with_stop_reason(spark, either_scale):
    cases = {
        1: (
            [
                page(1, 2, SINGLE_RECORD, last_page=2),
                page(1, 1, SINGLE_RECORD, attempts=3),
            ]
            * 2,
            (2, "last_page", True, 2, 0, 2),
        ),
        2: (
            [
                page(2, 1, SINGLE_RECORD, last_page=0, total_pages="1"),
                page(2, 2, SINGLE_RECORD),
            ],
            (1, "last_page", True, 1, 1, 0),
        ),
        3: (
            [page(3, 1, SINGLE_RECORD, last_page=2, total_pages=1)],
            (2, "missing_page", False, 1, 0, 0),
        ),
        4: (
            [page(4, 1, SINGLE_RECORD), page(4, 2, body='{"data": null}')],
            (2, "empty_page", True, 1, 0, 0),
        ),
        5: (
            [page(5, 1, body=" {} "), page(5, 9, status=502)],
            (1, "empty_page", True, 0, 1, 0),
        ),
        6: (
            [page(6, 1, SINGLE_RECORD), page(6, 3, SINGLE_RECORD, last_page=3)],
            (2, "missing_page", False, 1, 1, 0),
        ),
        7: ([page(7, 2**31 - 1, SINGLE_RECORD)], (1, "missing_page", False, 0, 1, 0)),
        8: (
            [page(8, 1, SINGLE_RECORD, status=429, last_page=1)],
            (1, "http_error", False, 0, 0, 0),
        ),
    }
    audit_df = audit_pulls(
        create_pages_df(spark, *(page for pages, _ in cases.values() for page in pages))
    )
    assert_same_rows(
        audit_df,
        [(pull_id, 2025, *expected) for pull_id, (_, expected) in cases.items()],
    )


def test_body_must_be_single_valid_json_object(spark):
    bodies = [
        "",
        "null",
        "3",
        "[]",
        '[{"data": []}]',
        '{"data": [{"a": 1}',
        '{"data": []} x',
        "{}}",
        "{'data': []}",
    ]
    bodies += [
        '{"data": [{"year": 1}], "last_page": 1},"x":1',
        '{"data": [{"year": NaN}]}',
        "{},{}",
        '{}],"x":[1',
    ]
    pages = [page(pull_id, 1, body=body) for pull_id, body in enumerate(bodies)] + [
        page(99, 1) | {"body": None}
    ]
    assert_same_rows(
        audit_pulls(create_pages_df(spark, *pages)).select("stop_reason"),
        [("bad_body",)] * len(pages),
    )


def test_load_casts_and_filters_records_and_reports_stats(spark, target):
    dirty_record = make_feed_record(
        "7",
        year=" 2024 ",
        region_name="\tCAPITAL\n",
        lgvs=2.5,
        all_hgvs="1,204",
        road_name=" A1",
        new=1,
    )
    records = [
        dirty_record,
        dirty_record,
        make_feed_record(latitude="NaN"),
        make_feed_record(region_name="Eastfold"),
        {},
    ]
    pages_df = create_pages_df(
        spark,
        page(1, 1, records, last_page=1),
        page(2, 1, SINGLE_RECORD),
        page(3, 1, SINGLE_RECORD, year=2024, last_page=1),
    )
    table = target.table("counts")
    for _ in range(2):
        stats = load_traffic_counts(pages_df, table, 2025, "Capital", make_timestamp(5))
        assert stats == TrafficLoadStats(
            other_region=2, missing_coordinates=1, rows_written=2
        )
    assert table.read().dtypes == list(RAW_COUNTS.items())
    assert_same_rows(
        table.read().select(
            "count_point_id",
            "year",
            "lgvs",
            "all_hgvs",
            "road_name",
            "geometry",
            "loaded_at",
        ),
        [(7, 2024, 3, None, " A1", "POINT (0.0 51.5)", make_timestamp(5))] * 2,
    )


@pytest.mark.parametrize(
    "pages", [[], [page(1, 1, [make_feed_record(region_name="Eastfold")], last_page=1)]]
)
def test_load_raises_and_preserves_table_when_region_has_no_records(
    spark, target, pages
):
    table = target.table("counts")
    load_traffic_counts(
        create_pages_df(spark, page(1, 1, SINGLE_RECORD, last_page=1)),
        table,
        2025,
        "capital",
        make_timestamp(1),
    )
    with pytest.raises(EmptyFeedError):
        load_traffic_counts(
            create_pages_df(spark, *pages), table, 2025, "capital", make_timestamp(2)
        )
    assert_same_rows(table.read().select("loaded_at"), [(make_timestamp(1),)])


def test_records_without_coordinates_are_quarantined_with_raw_values(spark, target):
    records = [
        make_feed_record(),
        make_feed_record(2, latitude="n/a"),
        make_feed_record(3, latitude=None, region_name=None),
    ]
    pages_df = create_pages_df(
        spark,
        page(4, 1, records, last_page=1),
        page(5, 1, SINGLE_RECORD, year=2023, status=500),
    )
    quarantine = target.table("quarantine")
    reconciliation_df = reconcile_records(pages_df, "capital", quarantine)
    assert_same_rows(
        reconciliation_df, [(2025, 1, 0, 3, 1, 1, 1), (2023, 1, 1, 0, 0, 0, 0)]
    )
    assert_same_rows(
        quarantine.read().select("pull_id", "page", "record_no", "latitude"),
        [(4, 1, 2, "n/a")],
    )


def test_profile_distinguishes_missing_null_invalid_and_unexpected_fields(spark):
    records = [
        {"lgvs": 1},
        {"lgvs": " 2e1 "},
        {"lgvs": "12d"},
        {"lgvs": True},
        {"lgvs": None, "LGVS": "x"},
        {},
    ]
    profile_df = profile_fields(
        create_pages_df(spark, page(1, 4, records), page(2, 1, year=2024))
    )
    assert profile_df.count() == 32
    assert_same_rows(
        profile_df.filter("field IN ('lgvs', 'LGVS', 'year', 'road_name')"),
        [
            (2025, "lgvs", True, 5, 1, 1, 2),
            (2025, "LGVS", False, 1, 5, 0, None),
            (2025, "year", True, 0, 6, 0, 0),
            (2025, "road_name", True, 0, 6, 0, None),
        ],
    )
