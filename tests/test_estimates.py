"""Tests for sketch error bounds and model accuracy on held-out data."""

import math
import random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.plans.ingest.roads import road_lines
from kerbline.plans.learning import queries as learning
from kerbline.plans.learning.forecast import forecast_flows
from kerbline.plans.learning.imputation import impute_cycles
from kerbline.plans.learning.link_flows import estimate_link_flows
from kerbline.plans.learning.road_types import classify_road_types
from kerbline.plans.learning.road_use import MIX_COLUMNS, cluster_vehicle_mixes
from kerbline.plans.sketches import queries as sketches
from kerbline.plans.warehouse.staging import read_counts, stage_counts
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    count,
    create_input_df,
    group_by_key,
    run_sql,
    staged_counts,
    to_tuples,
)


def create_staged_counts_df(spark, rows):
    return stage_counts(create_input_df(spark, "traffic_counts_clean", rows))


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    rows_by_borough = group_by_key(
        staged_counts(data_dir, "borough", "all_motor_vehicles"),
        lambda row: row["borough"],
    )
    result = to_tuples(sketches.approx_flow_percentiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(name, len(rows)) for name, rows in rows_by_borough.items()],
    )
    for borough, row_count, *estimates in result:
        flows = sorted(row["all_motor_vehicles"] for row in rows_by_borough[borough])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                estimate
                in flows[
                    max(math.floor((q - 0.01) * row_count) - 1, 0) : math.ceil(
                        (q + 0.01) * row_count
                    )
                ]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT local_authority_name, count(*), count(DISTINCT count_point_id) FROM traffic_counts_clean
        WHERE count_point_id IS NOT NULL AND year IS NOT NULL AND local_authority_name IS NOT NULL
        GROUP BY ROLLUP (local_authority_name)"""
    expected = [
        (name, row_count, pytest.approx(n, rel=0.05, abs=2))
        for name, row_count, n in to_tuples(run_sql(data_dir, exact_sql))
    ]
    assert_same_rows(sketches.approx_distinct_count_points(spark, data_dir), expected)


def test_forecast_beats_last_value_baseline(spark, data_dir, reported):
    counts = staged_counts(data_dir, "count_point_id", "year", "all_motor_vehicles")
    expected = []
    for point_id, rows in group_by_key(
        counts, lambda row: row["count_point_id"]
    ).items():
        flows = {
            row["year"]: row["all_motor_vehicles"]
            for row in rows
            if row["all_motor_vehicles"] > 0
        }
        if prior_years := [year for year in flows if year < 2025]:
            expected.append((point_id, flows[max(prior_years)], flows.get(2025)))
    result = to_tuples(learning.count_point_flow_forecast(spark, data_dir))
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 < forecast < math.inf for *_, forecast in result)
    errors = [
        (abs(forecast / actual - 1), abs(last / actual - 1))
        for _, last, actual, forecast in result
        if actual
    ]
    assert median(model_error for model_error, _ in errors) < median(
        baseline_error for _, baseline_error in errors
    )
    [(_, logged_errors)] = reported("held out")
    assert list(logged_errors.values()) == pytest.approx(
        np.median(errors, axis=0), rel=0.1
    )


def test_cycle_imputation_halves_median_baseline_error(spark, data_dir, reported):
    def is_training(row):
        return (
            row["year"] != 2019
            and row["pedal_cycles"] is not None
            and row["pedal_cycles"] >= 0
        )

    split = group_by_key(staged_counts(data_dir, "count_point_id", "year"), is_training)
    result = to_tuples(learning.cycle_count_imputation(spark, data_dir))
    expected = [
        (row["count_point_id"], row["year"], row["pedal_cycles"])
        for row in split[False]
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= estimate < math.inf for *_, estimate in result)
    baseline = median(row["pedal_cycles"] for row in split[True])
    held_out = [
        (actual, estimate)
        for *_, actual, estimate in result
        if actual is not None and actual >= 0
    ]
    assert (
        median(abs(a - estimate) for a, estimate in held_out)
        <= median(abs(a - baseline) for a, _ in held_out) / 2
    )
    assert reported("held out") == [
        (2019, pytest.approx(median(abs(a - b) for a, b in held_out), rel=0.1))
    ]


def test_road_type_classifier_meets_balanced_accuracy_threshold(
    spark, data_dir, reported
):
    result = to_tuples(learning.road_type_classifier(spark, data_dir))
    keys = [
        (c["count_point_id"], c["year"], c["road_type"])
        for c in staged_counts(data_dir, "count_point_id", "year")
    ]
    assert_same_rows(
        [row[:3] for row in result],
        [key for key in keys if key[1] == 2025 or key[2] is None],
    )
    assert all(
        0 <= p <= 1 and (predicted == "Major") == (p >= 0.5)
        for *_, predicted, p in result
    )
    recalls = [
        mean(row[3] == label for row in result if row[2] == label)
        for label in ("Major", "Minor")
    ]
    assert mean(recalls) >= 0.75
    assert reported("held out") == [
        (2025, pytest.approx({"Major": recalls[0], "Minor": recalls[1]}))
    ]
    assert reported("did not converge") == []


def test_non_convergence_is_logged(spark, small_data, monkeypatch, reported):
    monkeypatch.setattr("kerbline.plans.learning.fitting.RUNAWAY_PASSES", 2)
    learning.road_type_classifier(spark, small_data)
    assert reported("did not converge") == [(2,)]


def test_clusters_are_compact_and_report_centroid_distances(spark, data_dir, reported):
    latest_mixes = {}
    for row in sorted(
        staged_counts(data_dir, "count_point_id", "year", *MIX_COLUMNS),
        key=lambda row: row["year"],
    ):
        flows = np.array([row[column] for column in MIX_COLUMNS])
        if flows.min() >= 0 < flows.sum():
            latest_mixes[row["count_point_id"]] = (row["year"], flows / flows.sum())
    point_ids, years, clusters, distances = zip(
        *to_tuples(learning.count_point_mix_clusters(spark, data_dir)), strict=True
    )
    assert_same_rows(
        zip(point_ids, years, strict=True),
        [(point_id, year) for point_id, (year, _) in latest_mixes.items()],
    )
    vectors, clusters = np.array(
        [latest_mixes[point_id][1] for point_id in point_ids]
    ), np.array(clusters)
    centroid_distances = np.array(
        [
            np.linalg.norm(vectors - vectors[clusters == k].mean(axis=0), axis=1)
            for k in range(4)
        ]
    )
    assert distances == pytest.approx(
        centroid_distances[clusters, np.arange(len(point_ids))]
    )
    assert (centroid_distances.argmin(axis=0) == clusters).mean() >= 0.95
    assert (
        np.square(distances).sum()
        <= np.square(vectors - vectors.mean(axis=0)).sum() / 2
    )
    assert sorted(profile[:2] for profile in reported("mean mix")) == list(
        enumerate(np.bincount(clusters))
    )


@pytest.mark.parametrize(
    ("model", "year", "column", "altered"),
    [
        (forecast_flows, 2025, "all_motor_vehicles", "all_motor_vehicles * 5"),
        (impute_cycles, 2019, "pedal_cycles", "12345L"),
        (classify_road_types, 2025, "road_type", "'Minor'"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_data, model, year, column, altered
):
    counts_df = read_counts(spark, small_data)
    altered_df = counts_df.withColumn(
        column, F.expr(f"IF(year = {year}, {altered}, {column})")
    )
    assert_same_rows(
        *(
            model(df, year).drop(column, "actual_flow")
            for df in (counts_df, altered_df)
        ),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("points", [1, 2])
def test_models_handle_minimal_training_data(spark, points):
    mix = dict.fromkeys(MIX_COLUMNS, 1)
    rows = [
        count(
            point_id,
            year,
            flow=100 + year % 7,
            road_type=["Major", "Minor"][point_id],
            **mix | {"lgvs": point_id},
        )
        for point_id in range(points)
        for year in range(2024 - points, 2025)
    ]
    counts_df = create_staged_counts_df(spark, [*rows, count(9, 2025, flow=None)])
    assert [
        50 < row.forecast_flow < 200
        for row in forecast_flows(counts_df, 2025).collect()
    ] == [True] * points
    assert [
        row.estimated_cycles for row in impute_cycles(counts_df, 2019).collect()
    ] == pytest.approx([1])
    assert [
        0 <= row.major_probability <= 1
        for row in classify_road_types(counts_df, 2025).collect()
    ] == [True]
    assert [
        row.distance for row in cluster_vehicle_mixes(counts_df, 4).collect()
    ] == pytest.approx([0] * points)


def test_unmonitored_link_flows_are_estimated_from_class_and_district(spark, reported):
    rng = random.Random(4)
    links = []
    counts = []
    unmonitored_flows = {}
    for link_id in range(900):
        x, y = 400 * (link_id % 30), 400 * (link_id // 30)
        road_class, base_flow = rng.choice(
            [("A Road", 20_000), ("B Road", 6_000), (None, 800)]
        )
        flow = round(base_flow * (3 if x < 6000 else 1) * rng.uniform(0.9, 1.1))
        geometry = f"LINESTRING ({x} {y}, {x + 400} {y})"
        links.append(
            {
                "id": str(link_id),
                "road_classification": road_class,
                "geometry": geometry,
            }
        )
        if rng.random() < 0.5:
            counts.append(
                count(link_id, flow=flow, easting=x + 200.0, northing=y + 5.0)
            )
        else:
            unmonitored_flows[str(link_id)] = flow
    result = estimate_link_flows(
        create_staged_counts_df(spark, counts),
        road_lines(create_input_df(spark, "road_link", links)),
        100,
    ).collect()
    assert {row.road_id for row in result if row.count_points == 0} == set(
        unmonitored_flows
    )
    assert (
        median(
            abs(row.estimated_flow / unmonitored_flows[row.road_id] - 1)
            for row in result
            if row.road_id in unmonitored_flows
        )
        < 0.15
    )
    [(held_out_count, model_error, baseline_error)] = reported("held-out links")
    assert (
        held_out_count == pytest.approx(len(counts) / 5, rel=0.25)
        and model_error < 0.15 < baseline_error / 2
    )


def test_stale_count_is_scaled_by_growth_at_other_points(spark):
    links = [
        {"id": name, "geometry": f"LINESTRING ({x} 0, {x} 9)"}
        for name, x in (("old", 0), ("yearly", 5000))
    ]
    counts = [count(1, 2022, flow=10, easting=0.0, northing=0.0)]
    counts += [
        count(2, 2022 + offset, flow=100 * 2**offset, easting=5000.0, northing=0.0)
        for offset in range(3)
    ]
    result_df = estimate_link_flows(
        create_staged_counts_df(spark, counts),
        road_lines(create_input_df(spark, "road_link", links)),
        100,
    )
    assert_same_rows(
        result_df.select("road_id", "observed_flow"), [("old", 40.0), ("yearly", 400.0)]
    )


def test_every_road_link_has_a_flow_estimate(spark, data_dir):
    result = learning.unmonitored_road_flow_estimate(spark, data_dir).collect()
    assert sorted(row.road_id for row in result) == sorted(
        link["id"] for link in brute.distinct_links(data_dir)
    )
    assert all(0 < row.estimated_flow < math.inf for row in result)
