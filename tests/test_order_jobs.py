"""Tests for rebuilding installment plans."""

import pytest
from pyspark.sql import functions as F

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.plans.events import get_order_submissions
from ledgerflow.plans.orders import installments, previews, queries, sql
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    money,
    reopen_ledger,
    run_sql,
    session_conf,
    crash_before_commit,
)


def mask_new_ids(plans_df):
    return plans_df.withColumn(
        "installment_id", F.when(~F.col("is_new"), F.col("installment_id"))
    )


def test_rebuild_applies_staged_plans_and_rerun_changes_only_ids(spark, data_dir):
    ledger = Ledger.trial(spark, data_dir)
    expected = run_sql(data_dir, sql.INSTALLMENTS_AFTER_REBUILD)
    for _ in range(2):
        max_id = (
            installments.current_installments(ledger)
            .agg(F.max("installment_id"))
            .first()[0]
        )
        plans_df = installments.rebuild_plans(
            ledger, get_order_submissions(ledger["doc_event"]), SAMPLE_SETTINGS
        )
        assert_same_rows(mask_new_ids(plans_df), expected)
        assert (
            min(index_by_key(plans_df.filter("is_new"), "installment_id", "po_id"))
            > max_id
        )
    flattened_df = ledger["purchase_order"].select("po_id", F.inline("installments"))
    assert_same_rows(flattened_df, plans_df.select(flattened_df.columns))
    assert_same_rows(
        *(
            tables["purchase_order"].drop("installments")
            for tables in (ledger, ledger.sources)
        )
    )


def test_installment_ids_are_deterministic(spark, odd_dir):
    baseline_df = queries.installment_plan_rebuild(spark, odd_dir)
    with session_conf(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert_same_rows(queries.installment_plan_rebuild(spark, odd_dir), baseline_df)


@pytest.fixture
def two_orders(ledger_of):
    old_plan = [{"installment_id": 1, "seq": 1}]
    return ledger_of(
        purchase_order=[{"po_id": po_id, "installments": old_plan} for po_id in (1, 2)],
        plan_staging=[
            {"po_id": po_id, "seq": seq, "ratio": money(10)}
            for po_id in (1, 2)
            for seq in range(po_id * 2)
        ],
    )


def test_crash_before_commit_preserves_existing_plans(two_orders):
    failing_ledger = crash_before_commit(two_orders, "purchase_order_edits")
    with pytest.raises(Stopped):
        installments.rebuild_plans(
            failing_ledger, two_orders["purchase_order"], SAMPLE_SETTINGS
        )
    assert index_by_key(
        installments.current_installments(reopen_ledger(two_orders)),
        "po_id",
        "installment_id",
    ) == {1: 1, 2: 1}


def test_large_plan_is_written_to_order_without_truncation(ledger_of):
    ledger = ledger_of(
        purchase_order=[{"po_id": 1}],
        plan_staging=[{"po_id": 1, "seq": seq} for seq in range(100_001)],
    )
    installments.rebuild_plans(ledger, ledger["purchase_order"], SAMPLE_SETTINGS)
    nested_df = ledger["purchase_order"].select("po_id", "installments.seq")
    assert index_by_key(nested_df, "po_id", "seq") == {1: list(range(100_001))}
    assert previews.diff_plans(ledger).isEmpty()
