"""Tests for the writeback export, verified by applying the jobs' exported changes to the source tables."""

import pytest

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_collection, rehearse_notice
from ledgerflow.plans.claims.saves import upsert_claims
from ledgerflow.plans.host.daily import run_day
from ledgerflow.plans.host.writeback import apply_export, export_changes
from ledgerflow.plans.receipts.corrections import resolve_id_collisions
from ledgerflow.sources.overlay import MUTABLE_TABLES
from tests.support import (
    Stopped,
    as_dicts,
    assert_same_rows,
    index_by_key,
    claim,
    claim_line,
    claim_save,
    replace_host_tables,
    reopen_ledger,
    crash_before_commit,
)


def test_applying_daily_export_syncs_host_and_leaves_no_pending_changes(
    spark, odd_dir, tmp_path
):
    ledger = Ledger(spark, odd_dir, tmp_path / "work")
    run_day(
        ledger,
        ledger["doc_event"],
        Gateway(rehearse_collection),
        Gateway(rehearse_notice),
        SAMPLE_SETTINGS,
    )
    expected = {
        name: as_dicts(ledger[name])
        for name in (*MUTABLE_TABLES, "receipt", "order_plan", "delivery_log")
    }
    export_changes(ledger)
    applied = {
        name: as_dicts(apply_export(name, ledger.sources[name], ledger))
        for name in MUTABLE_TABLES
    }
    exported = {
        name: as_dicts(ledger[f"writeback_{name}"])
        for name in ("receipt", "order_plan")
    }
    for name, rows in (applied | exported).items():
        assert rows
        assert_same_rows(rows, expected[name])

    ledger = replace_host_tables(ledger, **applied)
    for name in MUTABLE_TABLES:
        assert_same_rows(
            apply_export(name, ledger.sources[name], ledger), expected[name]
        )
    resolve_id_collisions(ledger)
    assert export_changes(ledger).isEmpty() and ledger["writeback_receipt"].isEmpty()
    ledger.retire_changes(*MUTABLE_TABLES)
    assert all(
        ledger[layer].isEmpty()
        for name in MUTABLE_TABLES
        for layer in ledger.differences(name)
    )
    for name, rows in expected.items():
        assert_same_rows(ledger[name], rows)


def test_upserted_claims_export_atomically_and_preserve_newer_host_values(ledger_of):
    save_events = [
        claim_save(1, 1, 1, 70, serial="S2", payer_id=None),
        claim_save(2, 1, 2, 30),
    ]
    ledger = ledger_of(
        claim=[claim(1, 60)], claim_line=[claim_line(1)], doc_event=save_events
    )
    assert export_changes(ledger).isEmpty()
    upsert_claims(ledger, ledger["doc_event"])
    with pytest.raises(Stopped):
        export_changes(crash_before_commit(ledger, "writeback_change"))
    assert [
        name
        for name in reopen_ledger(ledger).table_names()
        if name.startswith("writeback")
    ] == ["writeback_change"]

    assert set(map(tuple, export_changes(ledger).collect())) == {
        ("claim", 1, "claimed_amount", "60.00", "70.00", None),
        ("claim", 1, "payer_id", "1", None, None),
        ("claim", 1, "lines", None, None, 1),
        ("claim", 2, "document", None, None, None),
        ("claim", 2, "lines", None, None, 1),
    }
    for name in ("claim", "claim_line"):
        assert_same_rows(apply_export(name, ledger.sources[name], ledger), ledger[name])
    merged_df = apply_export(
        "claim",
        replace_host_tables(ledger, claim=[claim(1, 65)]).sources["claim"],
        ledger,
    )
    assert index_by_key(merged_df, "claim_id", "claimed_amount", "payer_id") == {
        1: (65, None),
        2: (30, 1),
    }
