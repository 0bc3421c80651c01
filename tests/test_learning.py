"""Tests comparing the ML jobs with single-node NumPy references and held-out values."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pytest import approx

from metric_windows import PLACEHOLDER
from metric_windows.columns import AVG, GROUP, LAYOUT, METRIC, SERIES_KEY, START
from metric_windows.learning.families import Z, build_complete_vectors
from metric_windows.learning.imputation import impute_missing_values
from metric_windows.learning.incidents import LABEL, label_windows
from metric_windows.learning.states import fit_states
from metric_windows.plans import models
from metric_windows.plans.common import load_active_cells
from metric_windows.plans.common_sql import ACTIVE_CELLS, CUTOFF, build_query, z_score
from metric_windows.sources.archive import SCHEMAS, Archive
from tests.builders import (
    timestamp_at,
    make_cells,
    registry,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.odd_archive import write_archive

Z_VECTORS_SQL = build_query(
    ACTIVE_CELLS,
    f"""
SELECT to_json(layout)::VARCHAR AS family, g, w, list(z ORDER BY m) AS z
FROM (SELECT *, {z_score("mean", "(PARTITION BY g, m)")} AS z FROM cells)
GROUP BY layout, g, w HAVING count(*) = len(layout) QUALIFY count(*) OVER (PARTITION BY layout) >= 30""",
)
FUTURE_LABELS_SQL = build_query(
    ACTIVE_CELLS,
    f"""
SELECT DISTINCT g AS metric_group_uid, make_timestamp(w) AS window_start, EXISTS (
    FROM incident_labels
    WHERE metric_group_uid = g AND epoch_us(started_at) < e AND coalesce(epoch_us(ended_at) > w, true)
) AS is_incident FROM cells WHERE w >= {CUTOFF}""",
)


def families(result_df, data_dir):
    """Group the result by family and return each family's rows with its z-score matrix."""
    actual_pdf = (
        result_df.withColumns({"g": F.col(GROUP), "w": F.unix_micros(START)})
        .toArrow()
        .to_pandas()
    )
    expected_pdf = run_sql(data_dir, Z_VECTORS_SQL).to_pandas()
    merged_pdf = expected_pdf.merge(actual_pdf, on=["g", "w"])
    assert len(merged_pdf) == len(expected_pdf) == len(actual_pdf) > 0
    return [(rows, np.stack(rows["z"])) for _, rows in merged_pdf.groupby("family")]


def test_reconstruction_scores_are_squared_distances_from_first_principal_axis(
    spark, any_archive
):
    for rows, z in families(
        models.reconstruction_anomaly_scores(spark, any_archive), any_archive
    ):
        centered = z - z.mean(axis=0)
        principal_axis = np.linalg.svd(centered, full_matrices=False)[2][0]
        residuals = centered - np.outer(centered @ principal_axis, principal_axis)
        assert (rows["n_family"] == len(rows)).all()
        np.testing.assert_allclose(rows["score"], (residuals**2).sum(axis=1), atol=1e-7)


def test_operating_state_clusters_converge_and_explain_variance(
    unusual_spark, any_archive
):
    n_rows = n_nearest = within_cluster_ss = total_ss = 0
    for rows, z in families(
        models.operating_state_clusters(unusual_spark, any_archive), any_archive
    ):
        states, assignments = np.unique(rows["state_no"], return_inverse=True)
        distances = np.stack(
            [
                np.linalg.norm(z - z[assignments == i].mean(axis=0), axis=1)
                for i in range(len(states))
            ],
            axis=1,
        )
        assigned_distances = distances[np.arange(len(z)), assignments]
        assert set(states) <= {0, 1, 2}
        np.testing.assert_allclose(rows["distance"], assigned_distances, atol=1e-7)
        n_rows += len(z)
        n_nearest += (assigned_distances <= distances.min(axis=1) + 1e-9).sum()
        within_cluster_ss += (assigned_distances**2).sum()
        total_ss += ((z - z.mean(axis=0)) ** 2).sum()
    assert n_nearest >= 0.95 * n_rows
    assert within_cluster_ss <= 0.7 * total_ss


def test_fit_states_iterates_until_assignments_converge(spark):
    groups = registry(spark, g=["m"])
    vectors_df = build_complete_vectors(
        make_cells(spark, [("g", "m", 5 * i, 1.1**i) for i in range(60)]), groups
    )
    assigned_df = vectors_df.join(
        fit_states(vectors_df, tolerance=0.0).assign(vectors_df), [GROUP, START]
    )
    z, assignments = map(
        np.array, zip(*collect_sorted_rows(assigned_df, F.col(Z)[0], "state_no"))
    )
    centroids = np.array([z[assignments == state_no].mean() for state_no in range(3)])
    assert np.array_equal(np.abs(z[:, None] - centroids).argmin(axis=1), assignments)


def test_empty_cluster_does_not_shift_other_centroids(spark):
    binary_rows = [("g", "m", 5 * i, float(i % 2)) for i in range(40)]
    groups = registry(spark, g=["m"])
    vectors_df = build_complete_vectors(make_cells(spark, binary_rows), groups)
    model = fit_states(vectors_df, n_states=3, tolerance=1.0)
    assert (
        collect_sorted_rows(model.assign(vectors_df), "distance")
        == [approx((0.0,))] * 40
    )
    assert collect_sorted_rows(model.means(groups), "state_no", "n_windows") == [
        (0, 20),
        (2, 20),
    ]


def test_classifier_meets_auc_threshold_on_holdout_windows(spark, archives):
    data_dir = str(archives / "sf0.01")
    scored_df = models.incident_classifier(spark, data_dir)
    assert_matches_sql(scored_df.drop("score"), data_dir, FUTURE_LABELS_SQL)
    scored_pdf = scored_df.toArrow().to_pandas()
    positive_scores, negative_scores = (
        scored_pdf.loc[scored_pdf[LABEL] == label, "score"].to_numpy()
        for label in (True, False)
    )
    assert scored_pdf["score"].between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.75


def test_tickets_after_the_cutoff_change_labels_but_not_scores(spark, tmp_path_factory):
    readings = [
        (t, "g", "m", timestamp_at(t), 50.0 if t % 100 < 20 else t % 3, timestamp_at(t))
        for t in range(-300, 300, 5)
    ]
    training_tickets = [(1, "g", timestamp_at(-100), timestamp_at(-80))]

    def run_classifier(tickets):
        tables = {
            "metric_readings": readings,
            "group_registry": [("g", ["m"], None)],
            "incident_labels": tickets,
        }
        result_df = models.incident_classifier(
            spark, write_archive(tmp_path_factory.mktemp("tickets"), tables)
        )
        return pd.DataFrame(collect_sorted_rows(result_df), columns=result_df.columns)

    baseline_pdf = run_classifier(training_tickets)
    with_later_ticket_pdf = run_classifier(
        [*training_tickets, (2, "g", timestamp_at(50), None)]
    )
    assert not baseline_pdf[LABEL].any() and with_later_ticket_pdf[LABEL].any()
    np.testing.assert_allclose(
        baseline_pdf["score"], with_later_ticket_pdf["score"], atol=1e-9
    )


def test_window_is_labeled_if_any_ticket_overlaps(spark):
    intervals = [(-9000, 5), (-8, -7), (14.5, 14.6), (25, 25), (30, None)]
    tickets_df = table(
        spark,
        [
            (i, "g", timestamp_at(start), timestamp_at(end))
            for i, (start, end) in enumerate(intervals)
        ],
        SCHEMAS["incident_labels"],
    )
    windows_df = make_cells(
        spark,
        [
            (group, "m", start, 1.0)
            for group in "gh"
            for start in (*range(0, 35, 5), 9000)
        ],
    )
    labeled_df = label_windows(windows_df, tickets_df)
    assert labeled_df.count() == 16
    assert collect_sorted_rows(labeled_df.where(LABEL), GROUP, START) == [
        ("g", 0),
        ("g", 10),
        ("g", 30),
        ("g", 9000),
    ]


def test_imputation_outperforms_series_median_on_holdout(spark, archives):
    archive = Archive(spark, str(archives / "sf0.01"))
    is_holdout = F.pmod(F.xxhash64(*SERIES_KEY, START), F.lit(10)) == 0
    train_df, holdout_df = (
        load_active_cells(archive).where(condition)
        for condition in (~is_holdout, is_holdout)
    )
    exploded_values = F.inline(F.arrays_zip(F.col(LAYOUT).alias(METRIC), "avg_values"))
    imputed_df = impute_missing_values(train_df, archive.registry).select(
        GROUP, START, exploded_values
    )
    spread = F.percentile(AVG, 0.84) - F.percentile(AVG, 0.16)
    baseline_df = (
        train_df.groupBy(*SERIES_KEY)
        .agg(F.median(AVG).alias("median"), spread.alias("spread"))
        .where("spread > 1e-9")
    )
    error_exprs = (
        F.median(F.abs(F.col(prediction_col) - F.col(AVG)) / F.col("spread"))
        for prediction_col in ("avg_values", "median")
    )
    comparison_df = holdout_df.join(imputed_df, [*SERIES_KEY, START]).join(
        baseline_df, list(SERIES_KEY)
    )
    model_error, baseline_error = comparison_df.agg(*error_exprs).first()
    assert model_error < 0.7 * baseline_error


def test_imputation_records_origin_of_each_value(spark):
    rng = random.Random(8)
    levels = {start: rng.gauss(0, 1) for start in range(0, 1000, 5)}
    rows = [("g", "a", start, level) for start, level in levels.items()]
    rows += [
        ("g", "b", start, 100 - 10 * level)
        for start, level in levels.items()
        if start != 500
    ]
    rows += [("g", "b", 500, math.nan), ("g", "a", 90_000, 1.0), ("nulls", "x", 0, 1.0)]
    imputed_df = impute_missing_values(
        make_cells(spark, rows), registry(spark, g=["a", "b", "mute"], nulls=[None])
    )
    actual = {
        (g, start): rest
        for g, start, *rest in collect_sorted_rows(
            imputed_df, GROUP, START, "avg_values", "value_origins"
        )
    }
    assert actual["g", 0] == [
        [levels[0], 100 - 10 * levels[0], PLACEHOLDER],
        ["measured", "measured", "placeholder"],
    ]
    assert (
        actual["g", 500][1][1] == "learned"
        and abs(actual["g", 500][0][1] - (100 - 10 * levels[500])) < 1
    )
    assert (
        actual["g", 90_000][1][1] == "typical"
        and abs(actual["g", 90_000][0][1] - 100) < 3
    )
    assert actual["nulls", 0] == [[], []]
