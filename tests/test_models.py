"""Tests that evaluate the models on held-out deposits."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerflow import Ledger
from ledgerflow.plans.models import queries
from ledgerflow.plans.models.classifiers import CLAIM_LIKELIHOOD, DELIVERY_FAILURE
from ledgerflow.plans.models.forecast import forecast_deposits
from ledgerflow.plans.models.payer_suggestion import suggest_payers, train_payer_model
from ledgerflow.plans.sql_terms import IS_CLAIMED, DEPOSIT_CALLS, non_blank_sql
from tests.support import assert_same_rows, index_by_key, deposit, run_sql

HOLDOUT_START = date(2026, 10, 1)
FORECAST_START = date(2026, 12, 4)
HOLDOUT_DEPOSITS_SQL = (
    "SELECT * FROM bank_txn WHERE credit_amount > 0 AND txn_ts >= '2026-10-01'"
)
HOLDOUT_LABELS_SQL = {
    CLAIM_LIKELIHOOD: f"SELECT txn_id, {IS_CLAIMED} AS label FROM ({HOLDOUT_DEPOSITS_SQL}) t WHERE {non_blank_sql('bank_seq_no')}",
    DELIVERY_FAILURE: f"""
        SELECT txn_id, first(NOT accepted ORDER BY created_ts, log_id) AS label
        FROM ({HOLDOUT_DEPOSITS_SQL}) JOIN ({DEPOSIT_CALLS}) ON log_key = bill_no GROUP BY txn_id
    """,
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def exact_auc(scores_and_labels):
    """Return the ROC AUC: the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        sorted(score for score, label in scores_and_labels if label is target)
        for target in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


@pytest.mark.parametrize(
    ("model", "floor"),
    [(CLAIM_LIKELIHOOD, 0.58), (DELIVERY_FAILURE, 0.56)],
    ids=["claim", "call"],
)
def test_classifier_holdout_auc_meets_threshold_and_is_reported(
    spark, large_dir, model, floor
):
    ledger = Ledger.trial(spark, large_dir)
    predictions = index_by_key(
        model.train(ledger, HOLDOUT_START), "txn_id", "probability", model.label
    )
    auc = exact_auc(predictions.values())
    assert auc >= floor
    assert ledger[f"{model.name}_quality"].first().auc == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize("model", HOLDOUT_LABELS_SQL, ids=["claim", "call"])
def test_saved_classifier_reproduces_scores_on_unlabelled_edge_cases(
    spark, odd_dir, model
):
    ledger = Ledger.trial(spark, odd_dir)
    predictions_df = model.train(ledger, HOLDOUT_START)
    assert index_by_key(predictions_df, "txn_id", model.label) == index_by_key(
        run_sql(odd_dir, HOLDOUT_LABELS_SQL[model]), "txn_id", "label"
    )
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())
    unlabelled_df = (
        ledger["bank_txn"]
        .drop("sync_status", "legacy_status")
        .join(predictions_df, "txn_id", "left_semi")
    )
    assert_same_rows(
        model.score(ledger, unlabelled_df).select("txn_id", "probability"),
        predictions_df.drop(model.label),
    )


@pytest.mark.parametrize("past", [[], [deposit(1)]])
def test_classifier_handles_empty_or_single_class_training_data(ledger_of, past):
    ledger = ledger_of(bank_txn=[*past, deposit(2, txn_ts=datetime(2026, 11, 1))])
    assert (
        0
        <= index_by_key(
            CLAIM_LIKELIHOOD.train(ledger, HOLDOUT_START), "txn_id", "probability"
        )[2]
        <= 0.5
    )


def test_known_payers_are_predicted_without_label_leakage(spark, sample_dir):
    ledger = Ledger.trial(spark, sample_dir)
    suggestions_df = train_payer_model(ledger, HOLDOUT_START)
    txns = run_sql(
        sample_dir,
        """SELECT txn_id, payer_id, txn_ts < '2026-10-01' AND payer_id IN (SELECT payer_id FROM payer) AS teaches
           FROM bank_txn WHERE credit_amount > 0""",
    )
    holdout_labels = index_by_key(
        [txn for txn in txns if not txn["teaches"]], "txn_id", "payer_id"
    )
    assert index_by_key(suggestions_df, "txn_id", "recorded_payer_id") == holdout_labels
    rows = suggestions_df.collect()
    training_payers = {txn["payer_id"] for txn in txns if txn["teaches"]}
    hits = [
        row.suggested_payer_id == row.recorded_payer_id
        for row in rows
        if row.recorded_payer_id in training_payers
    ]
    assert sum(hits) / len(hits) >= 0.93
    assert all(
        (
            row.confidence is None
            if row.suggested_payer_id is None
            else 0 < row.confidence < 1
        )
        for row in rows
    )
    unlabelled_df = (
        ledger["bank_txn"].drop("payer_id").join(suggestions_df, "txn_id", "left_semi")
    )
    rescored_df = suggest_payers(unlabelled_df, ledger["payer_clue"]).select(
        "txn_id", "suggested_payer_id", "confidence"
    )
    assert_same_rows(rescored_df, suggestions_df.drop("recorded_payer_id"))


def test_forecast_beats_trailing_average_baseline(spark, sample_dir):
    days_sql = "SELECT org_id, txn_ts::DATE AS day FROM bank_txn WHERE credit_amount > 0 AND org_id > 0 AND day IS NOT NULL"
    counts = Counter(
        (row["org_id"], row["day"]) for row in run_sql(sample_dir, days_sql)
    )
    rows = queries.daily_deposit_forecast(spark, sample_dir).collect()
    orgs = {org_id for org_id, day in counts if day < FORECAST_START}
    org_days = [
        (org_id, FORECAST_START + timedelta(offset))
        for org_id in orgs
        for offset in range(28)
    ]
    assert sorted((row.org_id, row.day, row.actual) for row in rows) == sorted(
        (*key, counts[key]) for key in org_days
    )
    baseline = {
        org: sum(counts[org, FORECAST_START - timedelta(lag)] for lag in range(1, 29))
        / 28
        for org in orgs
    }
    squared_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert squared_error <= 0.8 * sum(
        (baseline[row.org_id] - row.actual) ** 2 for row in rows
    )


def test_forecast_is_robust_to_heavily_duplicated_transaction(spark, sample_dir):
    txns_df = Ledger.trial(spark, sample_dir)["bank_txn"]
    single_txn_df = (
        txns_df.filter("credit_amount > 0 AND org_id > 0 AND txn_ts > '2026-11-20'")
        .orderBy("txn_ts")
        .limit(1)
    )
    duplicated_df = txns_df.union(
        single_txn_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(3_000)))
        ).drop("copy")
    )
    baseline_total, total_with_duplicates = (
        forecast_deposits({"bank_txn": df}, FORECAST_START)
        .agg(F.sum("forecast"))
        .first()[0]
        for df in (txns_df, duplicated_df)
    )
    assert total_with_duplicates == pytest.approx(baseline_total, rel=0.05)


@pytest.mark.parametrize(("before", "after"), [(1, 51), (40, 5)])
def test_forecast_adapts_to_level_shift(ledger_of, before, after):
    days = [datetime(2026, 3, 1) + timedelta(offset) for offset in range(306)]
    timestamps = [
        day
        for day in days
        for _ in range(after if day >= datetime(2026, 11, 13) else before)
    ]
    forecast_df = forecast_deposits(
        ledger_of(bank_txn=[deposit(n, txn_ts=ts) for n, ts in enumerate(timestamps)]),
        FORECAST_START,
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        [after] * 28, rel=0.1
    )


def test_forecast_uses_history_of_any_age(ledger_of):
    ledger = ledger_of(bank_txn=[deposit(1, txn_ts=datetime(2023, 5, 5))])
    assert all(
        0 < row.forecast < 0.01
        for row in forecast_deposits(ledger, FORECAST_START).collect()
    )


def test_forecast_ignores_future_data_and_stays_bounded_on_edge_cases(spark, odd_dir):
    txns_df = Ledger.trial(spark, odd_dir)["bank_txn"]
    forecast_df = forecast_deposits({"bank_txn": txns_df}, date(2026, 11, 20)).drop(
        "actual"
    )
    history_only_forecast_df = forecast_deposits(
        {"bank_txn": txns_df.filter(F.col("txn_ts") < "2026-11-20")}, date(2026, 11, 20)
    )
    assert_same_rows(forecast_df, history_only_forecast_df.drop("actual"))
    assert all(0 <= row.forecast < 10**6 for row in forecast_df.collect())
