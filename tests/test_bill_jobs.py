"""Tests for the paid bill notification jobs."""

from dataclasses import replace
from datetime import date

import pytest

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_notice
from ledgerflow.plans.bills import notices
from tests.support import (
    Stopped,
    add_file,
    assert_same_rows,
    index_by_key,
    call,
    reopen_ledger,
    crash_before_commit,
    read_table_rows,
)

DRY_RUN_GATEWAY = Gateway(rehearse_notice)


def make_bill(bill_id, *bank_statuses, bill_type="payment", **overrides):
    lines = [
        {"line_id": line_id, "bank_status": status}
        for line_id, status in enumerate(bank_statuses)
    ]
    row = {
        "bill_id": bill_id,
        "bill_type": bill_type,
        "bill_date": date(2026, 7, 1),
        "workflow_id": str(bill_id),
    }
    return {**row, "bank_lines": lines, **overrides}


def test_sweep_updates_only_statuses_and_rerun_retries_only_failures(spark, odd_dir):
    ledger = Ledger.trial(spark, odd_dir)
    first = notices.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
    updates = {
        (row.bill_type, row.bill_id): {"notify_status": row.notify_status}
        for row in first.collect()
    }
    stored = read_table_rows(odd_dir, "pay_bill")
    assert_same_rows(
        ledger["pay_bill"],
        [row | updates.get((row["bill_type"], row["bill_id"]), {}) for row in stored],
    )
    second = notices.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
    assert_same_rows(
        second.select(notices.BILL_KEY),
        first.filter("notify_status = 2").select(notices.BILL_KEY),
    )
    assert ledger["delivery_log"].count() == len(updates) + second.count()


def test_sender_exception_does_not_abort_other_requests(ledger_of):
    def flaky_sender(request):
        return {
            "1": (200, '{"code":200}'),
            "2": (200, '{"code":404}'),
            "3": (502, '{"code":200}'),
        }[request.log_key]

    ledger = ledger_of(pay_bill=[make_bill(bill_id, "F") for bill_id in (1, 2, 3, 4)])
    results = notices.sweep(
        ledger, Gateway(flaky_sender, connections=1), SAMPLE_SETTINGS
    )
    expected = {1: (1, True), 2: (2, True), 3: (2, False), 4: (2, False)}
    assert (
        index_by_key(results, "bill_id", "notify_status", "logged_success") == expected
    )
    assert index_by_key(ledger["delivery_log"], "log_key", "http_status", "response")[
        "4"
    ] == (None, "Exception: '4'")


def test_restarted_sweep_reuses_stored_responses(ledger_of):
    ledger = ledger_of(
        pay_bill=[
            make_bill(1, "A", "F"),
            make_bill(2, "C"),
            make_bill(3, "C", bill_type="refund"),
        ]
    )
    with pytest.raises(Stopped):
        notices.sweep(
            crash_before_commit(ledger, "pay_bill_edits"),
            DRY_RUN_GATEWAY,
            SAMPLE_SETTINGS,
        )
    ledger = reopen_ledger(ledger)
    results = notices.sweep(ledger, Gateway(lambda request: (500, "")), SAMPLE_SETTINGS)
    assert index_by_key(results, "bill_id", "notify_status") == {1: 1, 3: 1}
    assert ledger["delivery_log"].count() == 2


def test_manual_notice_checks_only_first_refund_line_and_routes_by_bill_type(ledger_of):
    ledger = ledger_of(
        pay_bill=[
            make_bill(1),
            make_bill(2, "C", bill_type="refund"),
            make_bill(3, "A", "F", bill_type="refund"),
        ]
    )
    settings = replace(
        SAMPLE_SETTINGS, notice_routes={"payment": "/paid", "refund": "/refunded"}
    )
    results = notices.manual_notice(
        ledger, ledger["pay_bill"], DRY_RUN_GATEWAY, settings
    )
    assert index_by_key(results, "bill_id", "outcome") == {
        1: "sent",
        2: "sent",
        3: "not_paid",
    }
    urls = index_by_key(ledger["delivery_log"], "log_key", "request")
    assert urls == {"1": "/paid?requestId=1", "2": "/refunded?requestId=2"}
    assert index_by_key(ledger["pay_bill"], "bill_id", "notify_status") == {
        1: 1,
        2: 1,
        3: None,
    }


def test_new_source_bills_are_merged_with_status_updates(ledger_of):
    ledger = ledger_of(pay_bill=[make_bill(1, "F")])
    notices.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
    add_file(ledger.sources.data_dir, "pay_bill", [make_bill(2, "F")])
    assert index_by_key(ledger["pay_bill"], "bill_id", "notify_status") == {
        1: 1,
        2: None,
    }


def test_recovery_enqueues_pending_notices_and_is_idempotent(ledger_of):
    calls = [
        call(1, "1", '{"code":200}', "workflow"),
        call(2, "1", "busy", "workflow"),
        call(3, "2", "{}", "workflow"),
    ]
    ledger = ledger_of(
        pay_bill=[make_bill(bill_id, "F") for bill_id in (1, 2, 3)], sync_log=calls
    )
    for _ in range(2):
        notices.recover(ledger, SAMPLE_SETTINGS)
        assert index_by_key(ledger["pay_bill"], "bill_id", "notify_status") == {
            1: 1,
            2: 2,
            3: None,
        }
        assert index_by_key(ledger["notice_outbox"], "doc_id", "log_key") == {
            2: "2",
            3: "3",
        }
