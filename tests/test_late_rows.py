"""Tests for rows that arrive via the source directory or an incremental load after jobs have modified their tables."""

import re

import pytest

from ledgerflow import SAMPLE_SETTINGS, TableFolder
from ledgerflow.plans import intake
from ledgerflow.plans.claims.bank_info import sync_details
from ledgerflow.plans.orders.installments import current_installments, rebuild_plans
from ledgerflow.plans.receipts.bank_fields import fill_bank_fields
from ledgerflow.plans.receipts.conversion import convert_backlog
from ledgerflow.sources.schemas import SchemaMismatch
from tests.support import (
    add_file,
    as_dicts,
    assert_same_rows,
    make_lineage_row,
    index_by_key,
    claim,
    claim_line,
    reopen_ledger,
    write_tables,
    written_plans,
)


def test_order_arriving_after_rebuild_gets_installment_plan(spark, ledger_of):
    ledger = ledger_of(
        purchase_order=[{"po_id": 1}],
        plan_staging=[{"po_id": 1, "seq": 10}, {"po_id": 2, "seq": 20}],
    )
    rebuild_plans(ledger, spark.sql("SELECT 1L AS po_id"), SAMPLE_SETTINGS)
    add_file(ledger.sources.data_dir, "purchase_order", [{"po_id": 2}])
    rebuild_plans(ledger, spark.sql("SELECT 2L AS po_id"), SAMPLE_SETTINGS)
    assert index_by_key(
        current_installments(reopen_ledger(ledger)), "po_id", "seq"
    ) == {1: 10, 2: 20}


def test_claims_and_receipts_arriving_after_refresh_are_picked_up(ledger_of):
    ledger = ledger_of(
        claim=[claim(1, 100, details=[{"detail_id": 1}])],
        claim_line=[claim_line(1), claim_line(2)],
    )
    fill_bank_fields(ledger)
    sync_details(ledger)
    add_file(
        ledger.sources.data_dir, "receipt_line", [make_lineage_row(1, 1, claim_id=1)]
    )
    add_file(ledger.sources.data_dir, "claim", [claim(2, 100, payer_id=2)])
    assert index_by_key(
        convert_backlog(reopen_ledger(ledger), SAMPLE_SETTINGS), "claim_id", "amount"
    ) == {2: 100}


def test_load_with_id_collisions_keeps_all_rows_reports_conflict_and_is_idempotent(
    spark, ledger_of, tmp_path
):
    ledger = ledger_of(claim_line=[claim_line(1)])
    first_load = TableFolder(
        spark, write_tables(tmp_path / "first", claim=[claim(1, 100)])
    )
    intake.take_in(ledger, first_load, 1, SAMPLE_SETTINGS)
    generated_line = ledger["receipt_line"].first()
    conflicting_line = make_lineage_row(
        generated_line.line_id, generated_line.receipt_id, claim_id=1, amount=7
    )
    second_load = TableFolder(
        spark, write_tables(tmp_path / "second", receipt_line=[conflicting_line])
    )
    intake.take_in(ledger, second_load, 2, SAMPLE_SETTINGS)

    lines, (generated_receipt_id,) = as_dicts(ledger["receipt_line"]), index_by_key(
        ledger["receipt"], "receipt_id", "amount"
    )
    lines_by_id = index_by_key(lines, "line_id", "receipt_id", "amount")
    assert sorted(lines_by_id.values()) == [
        (generated_line.receipt_id, 7),
        *[(generated_receipt_id, 100)] * 3,
    ]
    intake.take_in(ledger, second_load, 3, SAMPLE_SETTINGS)
    assert_same_rows(ledger["receipt_line"], lines)
    assert [tuple(row) for row in intake.build_intake_report(ledger).collect()] == [
        ("claim", 1, 1, 1, 2, 107, True)
    ]


def test_large_table_keys_are_not_broadcast(spark, ledger_of, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "ledgerflow.operators.sizing.SMALL_SIDE_BYTES", 0, raising=False
    )
    submission = {"event_id": 1, "operation": "order_submit", "po_id": 1}
    ledger = ledger_of(
        claim_line=[claim_line(1)],
        plan_staging=[{"po_id": 1, "seq": 1}],
        doc_event=[submission],
    )
    load = TableFolder(
        spark,
        write_tables(
            tmp_path / "load", claim=[claim(1, 100)], purchase_order=[{"po_id": 1}]
        ),
    )
    with written_plans() as plans:
        intake.take_in(ledger, load, 1, SAMPLE_SETTINGS)
    assert plans and not re.findall(
        r"BroadcastHashJoin \[(?:claim_id|po_id|bank_seq_no).*", "\n".join(plans)
    )
    assert index_by_key(
        intake.build_intake_report(ledger), "doc_type", "done_in", "amount"
    ) == {"claim": (1, 100), "order": (1, 0)}


def test_load_with_missing_column_commits_nothing(ledger_of):
    ledger = ledger_of(purchase_order=[{"po_id": 1}])
    load = {name: ledger[name].drop("section") for name in intake.TABLES}
    with pytest.raises(SchemaMismatch, match="section is missing"):
        intake.take_in(ledger, load, 1, SAMPLE_SETTINGS)
    assert "purchase_order_loaded" not in reopen_ledger(ledger)
