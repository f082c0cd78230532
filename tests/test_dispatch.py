"""Tests that the dispatcher processes each user event once."""

import pytest

from ledgerflow import SAMPLE_SETTINGS
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_collection, rehearse_notice
from ledgerflow.plans import dispatch
from ledgerflow.plans.calls.replies import accepted, is_acceptance
from ledgerflow.plans.claims.saves import upsert_claims
from ledgerflow.plans.orders.installments import current_installments
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    DEFAULT_TIMESTAMP,
    ORG_AND_KEYWORD,
    Stopped,
    add_file,
    as_dicts,
    assert_same_rows,
    index_by_key,
    claim_save,
    deposit,
    reopen_ledger,
    crash_before_commit,
)


def action(event_id, operation, **fields):
    return {
        "event_id": event_id,
        "run_id": 1,
        "event_ts": DEFAULT_TIMESTAMP,
        "operation": operation,
        **fields,
    }


def run_pass(ledger):
    gateways = Gateway(rehearse_collection), Gateway(rehearse_notice)
    handled = dispatch.dispatch(ledger, ledger["doc_event"], *gateways, SAMPLE_SETTINGS)
    return index_by_key(handled, "event_id", "handled_in_pass", "outcome", "status")


def make_flaky_sender():
    calls = []

    def send(request):
        calls.append(request)
        return 200, '{"code":"200"}' if len(calls) == 4 else "busy"

    return send


def test_subsequent_pass_processes_only_new_events_regardless_of_id_order(ledger_of):
    pushes = [
        action(event_id, "bank_push", txn_id=txn_id)
        for event_id, txn_id in enumerate([1, 1, 2, 2, None], 10)
    ]
    other_events = [
        action(event_id, "bill_notice", bill_type=bill_type, bill_id=1)
        for event_id, bill_type in ((20, "payment"), (21, "x"))
    ]
    other_events += [
        action(30 + po_id, "order_submit", po_id=po_id) for po_id in (1, 2, 3)
    ]
    ledger = ledger_of(
        bank_txn=[deposit(1), deposit(2, bank_seq_no=" ")],
        master_data=ORG_AND_KEYWORD,
        pay_bill=[{"bill_id": 1, "bill_type": "payment", "workflow_id": "7"}],
        purchase_order=[{"po_id": 1}, {"po_id": 2}],
        plan_staging=[{"po_id": 1}],
        doc_event=[*pushes, *pushes, *other_events],
    )
    first_pass = {
        10: (1, "sent", 1),
        11: (1, "already_synced", 1),
        12: (1, "failed", 2),
        13: (1, "failed", 2),
        14: (1, "not_found", None),
        20: (1, "sent", 1),
        21: (1, "not_found", None),
        31: (1, "rebuilt", None),
        32: (1, "kept", None),
        33: (1, "not_found", None),
    }
    assert run_pass(ledger) == first_pass and ledger["delivery_log"].count() == 4
    installments = as_dicts(current_installments(ledger))
    add_file(
        ledger.sources.data_dir,
        "doc_event",
        [action(txn_id, "bank_push", txn_id=txn_id) for txn_id in (1, 2)],
    )
    ledger = reopen_ledger(ledger)
    assert run_pass(ledger) == first_pass | {
        1: (2, "already_synced", 1),
        2: (2, "failed", 2),
    }
    assert ledger["delivery_log"].count() == 5
    assert_same_rows(current_installments(ledger), installments)


def test_attempts_once_per_event_until_accepted_without_resending_on_restart(ledger_of):
    events = [action(i * 50_000, "bank_push", txn_id=1) for i in range(6)]
    ledger = ledger_of(
        bank_txn=[deposit(1)], master_data=ORG_AND_KEYWORD, doc_event=events
    )
    gateway = Gateway(make_flaky_sender())
    with pytest.raises(Stopped):
        dispatch.handle_pushes(
            crash_before_commit(ledger, "handled_event"),
            ledger["doc_event"],
            gateway,
            SAMPLE_SETTINGS,
        )
    ledger = reopen_ledger(ledger)
    handled = dispatch.handle_pushes(
        ledger, ledger["doc_event"], gateway, SAMPLE_SETTINGS
    ).orderBy("event_id")
    assert [row.outcome for row in handled.collect()] == [
        *["failed"] * 3,
        "sent",
        *["already_synced"] * 2,
    ]
    assert ledger["delivery_log"].count() == 4 and index_by_key(
        ledger["bank_txn"], "txn_id", "sync_status"
    ) == {1: 1}


def test_retries_for_one_document_span_multiple_batches(ledger_of):
    events = [action(event_id, "bank_push", txn_id=1) for event_id in range(5)]
    ledger = ledger_of(
        bank_txn=[deposit(1, bank_seq_no="")],
        master_data=ORG_AND_KEYWORD,
        doc_event=events,
    )
    gateway = Gateway(rehearse_collection, connections=1, requests_per_task=3)
    dispatch.handle_pushes(ledger, ledger["doc_event"], gateway, SAMPLE_SETTINGS)
    assert index_by_key(ledger["delivery_log"], "attempt", "success") == dict.fromkeys(
        range(5), False
    )
    assert len(ledger["delivery_log"].inputFiles()) == 2


@pytest.mark.parametrize("channel", ["collection", "workflow"])
def test_python_acceptance_check_matches_column_expression(ledger_of, channel):
    log = ledger_of(sync_log=generate_edge_case_rows(seed=2)["sync_log"])[
        "sync_log"
    ].filter(f"channel = '{channel}'")
    for status, response, expected in log.select(
        "http_status", "response", accepted(channel)
    ).collect():
        assert is_acceptance(channel, status, response) == expected, response


def test_late_arriving_save_reprocesses_only_its_claim_and_preserves_latest_version(
    ledger_of,
):
    ledger = ledger_of(doc_event=[claim_save(5, 1, 1, 70), claim_save(6, 1, 2, 10)])
    for expected in ({1: 70, 2: 10}, {1: 70}, {}):
        headers = dispatch.process_new_saves(
            ledger,
            ledger["doc_event"],
            "store",
            lambda saves: upsert_claims(ledger, saves),
        )
        assert index_by_key(headers, "claim_id", "claimed_amount") == expected
        add_file(ledger.sources.data_dir, "doc_event", [claim_save(4, 1, 1, 60)])
