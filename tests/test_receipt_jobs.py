"""Tests for converting claims to receipts and populating their bank fields."""

import pytest
from pyspark.sql import functions as F

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.plans.claims.subsets import find_covering_groups
from ledgerflow.plans.events import latest_refusals
from ledgerflow.plans.receipts import bank_fields, conversion, lineage, sql
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    claim,
    claim_line,
    reopen_ledger,
    run_sql,
    crash_before_commit,
)


def max_stored_receipt_id(ledger):
    return ledger.sources["receipt_line"].agg(F.max("receipt_id")).first()[0]


def test_saved_claims_are_converted_to_receipts_exactly_once(spark, data_dir):
    ledger = Ledger.trial(spark, data_dir)
    saved_df = latest_refusals(ledger["doc_event"])
    receipts_df = conversion.process_saved_claims(ledger, saved_df, SAMPLE_SETTINGS)
    assert_same_rows(
        receipts_df.drop("receipt_id"), run_sql(data_dir, sql.RECEIPTS_OF_SAVED_CLAIMS)
    )
    assert min(
        index_by_key(receipts_df, "receipt_id", "amount")
    ) > max_stored_receipt_id(ledger)
    assert conversion.process_saved_claims(ledger, saved_df, SAMPLE_SETTINGS).isEmpty()


def test_backlog_is_converted_to_valid_receipts_exactly_once(spark, data_dir):
    ledger = Ledger.trial(spark, data_dir)
    converted_df = conversion.convert_backlog(ledger, SAMPLE_SETTINGS)
    assert_same_rows(
        converted_df.drop("receipt_id"), run_sql(data_dir, sql.CONVERTED_BACKLOG)
    )
    receipt_ids = index_by_key(
        converted_df.select("lead_claim_id", "receipt_id").distinct(),
        "lead_claim_id",
        "receipt_id",
    ).values()
    assert len(set(receipt_ids)) == len(receipt_ids) and min(
        receipt_ids
    ) > max_stored_receipt_id(ledger)
    findings = index_by_key(
        lineage.reconcile_receipt_amounts(ledger, SAMPLE_SETTINGS),
        "receipt_id",
        "finding",
    )
    assert {findings[receipt_id] for receipt_id in receipt_ids} == {"ok"}
    assert index_by_key(ledger["receipt_line"], "line_id", "section")
    assert ledger["claim"].inputFiles() == ledger.sources["claim"].inputFiles()
    assert conversion.convert_backlog(ledger, SAMPLE_SETTINGS).isEmpty()


def test_only_saved_claims_are_approved_and_refreshed(spark, ledger_of):
    stale_details = [{"detail_id": 1, "cp_name": "stale"}]
    claims = [
        claim(claim_id, 100, payer_id=claim_id, doc_status="A", details=stale_details)
        for claim_id in (1, 2, 3, 4)
    ]
    ledger = ledger_of(
        claim=[*claims, claim(5, 100, payer_id=5, details=stale_details)],
        claim_line=[claim_line(claim_id, cp_name="Acme") for claim_id in range(1, 6)],
    )
    saved_df = spark.createDataFrame(
        [(1, None), (2, "approve"), (3, "submit")],
        "claim_id bigint, refused_step string",
    )
    receipts_df = conversion.process_saved_claims(ledger, saved_df, SAMPLE_SETTINGS)
    assert index_by_key(receipts_df, "payer_id", "claim_ids") == {1: [1], 2: [2]}
    claims_df = ledger["claim"].withColumn("name", F.col("details")[0]["cp_name"])
    assert index_by_key(claims_df, "claim_id", "doc_status", "name") == {
        1: ("C", "Acme"),
        2: ("B", "Acme"),
        3: ("A", "Acme"),
        4: ("A", "stale"),
        5: ("C", "stale"),
    }


def test_rejected_submit_does_not_block_claim_with_lowercase_submitted_status(
    spark, ledger_of
):
    ledger = ledger_of(
        claim=[claim(1, 100, doc_status="b")], claim_line=[claim_line(1)]
    )
    saved_df = spark.sql("SELECT 1L AS claim_id, 'submit' AS refused_step")
    assert (
        conversion.process_saved_claims(ledger, saved_df, SAMPLE_SETTINGS).count() == 1
    )
    assert index_by_key(ledger["claim"], "claim_id", "doc_status") == {1: "C"}


def test_restart_converts_exactly_once_and_populates_all_new_lines(spark, ledger_of):
    ledger = ledger_of(
        claim=[claim(1, 60, doc_status="A"), claim(2, 40)],
        claim_line=[
            claim_line(1, cp_name="Acme"),
            claim_line(2, cp_name="Acme Sister"),
        ],
    )
    saved_df = spark.range(1, 2).toDF("claim_id")
    with pytest.raises(Stopped):
        conversion.process_saved_claims(
            crash_before_commit(ledger, "receipt"), saved_df, SAMPLE_SETTINGS
        )
    ledger = reopen_ledger(ledger)
    assert ledger["receipt_line"].isEmpty()
    for _ in range(2):
        conversion.process_saved_claims(ledger, saved_df, SAMPLE_SETTINGS)
    assert index_by_key(ledger["receipt"], "lead_claim_id", "amount", "doc_status") == {
        1: (100, "C")
    }
    lines = (
        ledger["receipt_line"]
        .select("section", "amount", "account_id", "cp_name")
        .collect()
    )
    assert sorted(map(tuple, lines)) == [
        ("entry", 40, 5, "Acme Sister"),
        ("entry", 60, 5, "Acme"),
        ("rec", 100, 5, "Acme"),
        ("source", 40, 5, "Acme Sister"),
        ("source", 60, 5, "Acme"),
    ]


def test_each_group_in_split_batch_is_converted_exactly_once(ledger_of):
    claims = [
        claim(claim_id, amount)
        for claim_id, amount in enumerate([60, 40, 70, 30, 5], 1)
    ]
    ledger = ledger_of(
        claim=claims, claim_line=[claim_line(claim_id) for claim_id in range(1, 6)]
    )
    groups_df = find_covering_groups(ledger, SAMPLE_SETTINGS)
    receipts_df = conversion.convert_groups(ledger, groups_df, SAMPLE_SETTINGS)
    assert (
        index_by_key(receipts_df, "claim_id", "lead_claim_id")
        == {1: 1, 2: 1, 3: 3, 4: 3}
        and ledger["receipt"].count() == 2
    )
    assert conversion.convert_groups(ledger, groups_df, SAMPLE_SETTINGS).isEmpty()


def test_fill_bank_fields_writes_reported_values_and_is_idempotent(spark, odd_dir):
    ledger = Ledger.trial(spark, odd_dir)
    reported_df = bank_fields.fill_bank_fields(ledger).drop("matched_by", "claim_id")
    written_df = ledger["receipt_line"]
    filled_columns = reported_df.columns[2:]
    assert_same_rows(written_df.select(reported_df.columns), reported_df)
    assert_same_rows(
        written_df.drop(*filled_columns),
        ledger.sources["receipt_line"].drop(*filled_columns),
    )
    bank_fields.fill_bank_fields(ledger)
    assert_same_rows(ledger["receipt_line"], written_df)
