"""Test that the models beat a constant baseline on held-out installments without data leakage."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, when

from duebook.layout import INSTALLMENT_KEY
from duebook.models import behaviour, lateness
from duebook.models.queries import CUTOFF, customer_payment_clusters
from duebook.sources.inputs import policy_records
from tests.support.rows import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    records,
    collect_sorted_tuples,
)

PREDICTORS = [lateness.predict_late_payments, lateness.predict_late_days]


def get_upcoming_installments(data_dir):
    keys = {
        tuple(map(row.get, INSTALLMENT_KEY))
        for row in read_rows(data_dir, "policy_records")
    }
    return sorted(key for key in keys if None not in key and key[-1] >= CUTOFF)


def test_late_payment_classifier_meets_auc_threshold(spark, sample_dir, tmp_path):
    master_df = policy_records(spark, sample_dir)

    predictions_df = lateness.predict_late_payments(master_df, CUTOFF, str(tmp_path))

    paid_pdf = predictions_df.dropna().toArrow().to_pandas()
    late_count = paid_pdf["was_late"].sum()
    on_time_count = (~paid_pdf["was_late"]).sum()
    rank_sum = paid_pdf["late_probability"].rank()[paid_pdf["was_late"]].sum()
    auc = (rank_sum - late_count * (late_count + 1) / 2) / (late_count * on_time_count)
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert collect_sorted_tuples(
        predictions_df, *INSTALLMENT_KEY
    ) == get_upcoming_installments(sample_dir)
    assert auc >= 0.75
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert (
        np.mean((paid_pdf["late_probability"] - paid_pdf["was_late"]) ** 2)
        < paid_pdf["was_late"].var()
    )
    assert (tmp_path / "model").is_dir()


def test_late_days_regressor_beats_mean_baseline(spark, sample_dir, tmp_path):
    predictions_df = lateness.predict_late_days(
        policy_records(spark, sample_dir), CUTOFF, str(tmp_path)
    )

    log_days_pdf = np.log1p(
        predictions_df.dropna()
        .toArrow()
        .to_pandas()[["late_days", "predicted_late_days"]]
    )
    rmse = np.sqrt(
        np.mean((log_days_pdf["late_days"] - log_days_pdf["predicted_late_days"]) ** 2)
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["root_mean_squared_error"] == pytest.approx(rmse)
    assert rmse <= 0.92 * min(
        metrics["baseline_error"], log_days_pdf["late_days"].std()
    )


def test_post_cutoff_payments_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    master_df = policy_records(spark, sample_dir)
    paid_date = col("actual_premium_paid_dt")
    is_held_out = greatest("next_premium_dt", paid_date) >= CUTOFF
    shifted_master_df = master_df.withColumn(
        "actual_premium_paid_dt", when(is_held_out, paid_date + 90).otherwise(paid_date)
    )

    predictions_df = lateness.predict_late_days(master_df, CUTOFF, f"{tmp_path}/one")
    shifted_predictions_df = lateness.predict_late_days(
        shifted_master_df, CUTOFF, f"{tmp_path}/other"
    )

    assert_same_rows(
        predictions_df.drop("late_days"),
        collect_dicts(shifted_predictions_df.drop("late_days")),
    )


@pytest.mark.parametrize("predict", PREDICTORS)
def test_every_edge_case_installment_gets_a_prediction(
    spark, awkward_dir, tmp_path, predict
):
    predictions = collect_sorted_tuples(
        predict(policy_records(spark, awkward_dir), CUTOFF, str(tmp_path))
    )

    assert [row[:3] for row in predictions] == get_upcoming_installments(awkward_dir)
    assert all(0 <= row[-1] < float("inf") for row in predictions)


@pytest.mark.parametrize("predict", PREDICTORS)
@pytest.mark.parametrize("history", [[], [{"actual_premium_paid_dt": "2024-01-01"}]])
def test_predicts_with_empty_or_single_row_training_set(
    spark, tmp_path, predict, history
):
    input_df = records(spark, *history, {"next_premium_dt": "2024-08-01"})

    [prediction] = collect_sorted_tuples(predict(input_df, CUTOFF, str(tmp_path)))

    assert 0 <= prediction[-1] <= 1


def test_payment_clusters_have_low_within_cluster_variance(spark, sample_dir):
    customers_pdf = customer_payment_clusters(spark, sample_dir).toArrow().to_pandas()

    log_days = np.log1p(customers_pdf["avg_late_days"])
    log_payments = np.log(customers_pdf["payments"])
    features = np.column_stack([customers_pdf["late_share"], log_days, log_payments])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers_pdf["cluster"].to_numpy()
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == {0, 1, 2, 3}
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("paid_days", [[], [1, 1], [1] * 300 + [2, 3, 31]])
def test_cluster_count_matches_distinct_point_count(spark, paid_days):
    payments = (
        {"customer_id": str(i), "actual_premium_paid_dt": f"2024-01-{day:02}"}
        for i, day in enumerate(paid_days)
    )

    clustered_df = behaviour.cluster_customers(
        records(spark, *payments, {"customer_id": "unpaid"})
    )

    assert collect_sorted_tuples(clustered_df, "payments", "avg_late_days") == [
        (1, day - 1) for day in paid_days
    ]
    assert len(set(collect_sorted_tuples(clustered_df, "cluster"))) == len(
        set(paid_days)
    )
    assert len(
        set(collect_sorted_tuples(clustered_df, "cluster", "avg_late_days"))
    ) == len(set(paid_days))
