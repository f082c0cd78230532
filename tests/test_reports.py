"""Tests for every report label and boundary, using hand-computed expected rows. All responses are synthetic."""

import json
from datetime import date, datetime, timedelta

from ledgerflow import SAMPLE_SETTINGS
from ledgerflow.plans.bills import notices
from ledgerflow.plans.calls import health, steps
from ledgerflow.plans.claims.bank_info import match_inner_accounts
from ledgerflow.plans.claims.saves import build_refusal_messages
from ledgerflow.plans.deposits.month_end import reconcile_bank_to_book
from ledgerflow.plans.deposits.trace import trace_deposits
from ledgerflow.plans.orders.previews import validate_staged_plans
from tests.support import (
    DEFAULT_TIMESTAMP,
    make_lineage_row,
    index_by_key,
    call,
    claim,
    claim_line,
    claim_save,
    deposit,
    master,
    money,
)
from tests.test_bill_jobs import make_bill

ACCEPTED_RESPONSE = '{"code":"200"}'


def step_response(**status):
    return json.dumps({"Result": {"ResponseStatus": status}})


def success_response(**entity):
    return step_response(IsSuccess=True, SuccessEntitys=[entity, {"Id": 99}])


def make_duplicated_calls(calls):
    """Build call log rows from (key, response, timestamp) tuples, duplicating every row."""
    return [
        call(i, key, response, created_ts=ts)
        for i, (key, response, ts) in enumerate(calls)
    ] * 2


def collect_sorted_tuples(df):
    return [tuple(row) for row in df.orderBy(df.columns).collect()]


def test_step_results(ledger_of):
    no_message_response = '{"Result": {"ResponseStatus": {"z": 1.50, "a": [1e3, -0, "2.0 \\" 3"], "Message": null}}}'
    expected = {
        "[]": ("bad_json", 0, None, False, None),
        '{"Result": {"ResponseStatus": 1}}': ("no_status", 0, None, False, None),
        step_response(IsSuccess=True, SuccessEntitys=[]): (
            "no_entity",
            0,
            None,
            False,
            None,
        ),
        success_response(Id=7, Number="C7"): ("ok", 7, "C7", False, None),
        success_response(): ("ok", 0, None, False, None),
        step_response(Errors=[{"Message": "a"}, {}, {"Message": "b"}], Message="c"): (
            "refused",
            0,
            None,
            False,
            "a; b",
        ),
        step_response(IsSuccess=False, Errors=[{}], Message="", MsgCode=1): (
            "refused",
            0,
            None,
            True,
            "",
        ),
        no_message_response: (
            "refused",
            0,
            None,
            False,
            '{"z":1.50,"a":[1e3,-0,"2.0 \\" 3"],"Message":null}',
        ),
    }
    log_df = ledger_of(
        sync_log=[call(i, "C", response, "save") for i, response in enumerate(expected)]
    )["sync_log"]
    assert [
        row[2:] for row in collect_sorted_tuples(steps.parse_step_calls(log_df))
    ] == list(expected.values())


def test_chain_outcomes(ledger_of):
    success = success_response(Id=7, Number="C7")
    failure = step_response(IsSuccess=False)
    chains = {
        "a retried": [
            ("save", success),
            ("submit", failure),
            ("submit", success),
            ("approve", success),
        ],
        "b superseded": [("save", success), ("save", failure), ("submit", success)],
        "c refused": [("save", success), ("submit", success), ("approve", failure)],
        "d skipped": [("save", success_response()), ("approve", failure)],
        "e unsaved": [("submit", success)],
    }
    call_args = [
        (key, response, step)
        for key, chain in chains.items()
        for step, response in chain
    ]
    log_df = ledger_of(
        sync_log=[call(i, *args) for i, args in enumerate(call_args)] * 2
    )["sync_log"]
    assert collect_sorted_tuples(steps.summarize_chain_outcomes(log_df)) == [
        ("a retried", "approved", None, 7, "C7", 4),
        ("b superseded", "failed", "save", None, None, 3),
        ("c refused", "failed", "approve", 7, "C7", 3),
        ("d skipped", "incomplete", "submit", 0, None, 2),
        ("e unsaved", "incomplete", "save", None, None, 1),
    ]


def test_outage_windows(ledger_of):
    def make_timestamp(hour):
        return datetime(2026, 7, 1, hour)

    failed_and_accepted_by_hour = {
        0: (3, 0),
        1: (9, 1),
        2: (8, 1),
        3: (2, 0),
        5: (3, 0),
        7: (3, 0),
    }
    calls = [
        (["A", "B", " "][i % 3], response, make_timestamp(hour))
        for hour, counts in failed_and_accepted_by_hour.items()
        for response, count in zip(("busy", ACCEPTED_RESPONSE), counts)
        for i in range(count)
    ]
    assert collect_sorted_tuples(
        health.find_outage_windows(
            ledger_of(sync_log=make_duplicated_calls(calls))["sync_log"]
        )
    ) == [
        ("collection", make_timestamp(0), make_timestamp(2), 13, 12, 2, 1),
        ("collection", make_timestamp(5), make_timestamp(6), 3, 3, 2, 0),
        ("collection", make_timestamp(7), make_timestamp(8), 3, 3, 2, 0),
    ]


def test_daily_summary(ledger_of):
    calls = [
        ("A", "busy", 0),
        ("A", ACCEPTED_RESPONSE, 6),
        (" ", "busy", 6),
        (" ", ACCEPTED_RESPONSE, 6),
        ("B", ACCEPTED_RESPONSE, 7),
    ]
    log_df = ledger_of(
        sync_log=make_duplicated_calls(
            (key, response, DEFAULT_TIMESTAMP + timedelta(days))
            for key, response, days in calls
        )
    )["sync_log"]
    assert collect_sorted_tuples(health.build_daily_summary(log_df)) == [
        ("collection", date(2026, 7, 1), 1, 0, 1, 1, 0, 1.0),
        ("collection", date(2026, 7, 7), 3, 2, 1, 1, 1, 0.5),
        ("collection", date(2026, 7, 8), 1, 1, 0, 1, 0, 0.25),
    ]


def test_retry_backlog(ledger_of):
    responses_by_key = {
        "1": ["busy"] * 4 + ["last"],
        "2": ["busy"] * 3 + [ACCEPTED_RESPONSE] + ["busy"] * 4,
        "3": ["busy"] * 5,
    }
    calls = [
        call(
            10 * int(key) + day,
            key,
            response,
            "workflow",
            created_ts=DEFAULT_TIMESTAMP + timedelta(day),
        )
        for key, responses in responses_by_key.items()
        for day, response in enumerate(responses)
    ]
    failed_bills = [
        make_bill(1),
        make_bill(2),
        *(
            make_bill(4, bill_type=bill_type, workflow_id="1")
            for bill_type in ("refund", "request")
        ),
    ]
    ledger = ledger_of(
        pay_bill=[make_bill(3), *(row | {"notify_status": 2} for row in failed_bills)],
        sync_log=calls * 2,
    )
    backlog_df = notices.find_retry_backlog(ledger)
    actual = index_by_key(
        backlog_df,
        "bill_id",
        "failures",
        "first_failure_ts",
        "last_failure_ts",
        "last_response",
    )
    assert actual == dict.fromkeys(
        [1, 4], (5, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP + timedelta(4), "last")
    )


def test_notice_audit(ledger_of):
    cases = [
        (make_bill(1, notify_status=1), "already_sent"),
        (make_bill(2, "F", notify_status=3), "unknown_status"),
        (make_bill(3, "C", workflow_id=None), "not_paid"),
        (make_bill(4, "F", workflow_id="　", bill_date=None), "no_workflow"),
        (make_bill(5, "F", bill_date=date(2026, 3, 31)), "before_start"),
        (make_bill(6, "F", bill_date=None), "before_start"),
        (make_bill(7, "A", "F", bill_date=date(2026, 4, 1), notify_status=2), "due"),
        (make_bill(8, "C", bill_type="refund"), "due"),
    ]
    bills_df = ledger_of(
        pay_bill=[make_bill(9, "F", bill_type="request"), *(row for row, _ in cases)]
    )["pay_bill"]
    states = index_by_key(
        notices.audit_notices(bills_df, SAMPLE_SETTINGS), "bill_id", "state"
    )
    assert states == {row["bill_id"]: state for row, state in cases}


def test_inner_accounts(ledger_of):
    accounts = [master("account", i, f"N{i}", f"Name {i}") for i in (1, 2, 3, 4)]
    inner_accounts = [
        (30, "N1", None),
        (20, None, "Name 1"),
        (21, "N2", None),
        (3, "n4", "Name 4 "),
    ]
    inner_accounts = [
        *(master("inner_account", *row) for row in inner_accounts),
        master("inner_account", 4, "N4", forbid_status="B"),
    ]
    lines = [
        claim_line(i, account_id=account_id)
        for i, account_id in enumerate([None, 1, 2, 3, 4, 77, -1])
    ]
    assert collect_sorted_tuples(
        match_inner_accounts(
            ledger_of(master_data=accounts + inner_accounts, claim_line=lines),
            SAMPLE_SETTINGS,
        )
    ) == [
        (0, 0, "no_account", 0),
        (1, 1, "matched", 20),
        (2, 2, "matched", 21),
        (3, 3, "matched", 3),
        (4, 4, "unmatched", None),
        (5, 77, "unmatched", None),
        (6, -1, "no_account", 0),
    ]


def test_refusal_messages(ledger_of):
    messages = {
        "result_messages": ["b", " ", "a", "b"],
        "validation_errors": [None, "a", "A", "a "],
    }
    saves = [
        claim_save(1, 1, 1, 9, refused_step="submit", **messages),
        claim_save(2, 1, 2, 9, refused_step="approve", result_messages=[""]),
        claim_save(3, 1, 3, 9, refused_step="save", **messages),
    ]
    assert collect_sorted_tuples(
        build_refusal_messages(ledger_of(doc_event=saves * 2)["doc_event"])
    ) == [
        (1, 1, "submit", 4, "b；a；A；a "),
        (2, 2, "approve", 0, "approve failed"),
    ]


def test_deposit_trace(ledger_of):
    dated_line = make_lineage_row(1, 8, 1, receipt_date=date(2026, 6, 29))
    ledger = ledger_of(
        bank_txn=[
            deposit(1),
            deposit(2),
            deposit(3),
            deposit(4, bank_seq_no=""),
            deposit(5, 0),
        ],
        claim=[
            claim(1, 9, created_ts=DEFAULT_TIMESTAMP),
            claim(2, 9),
            claim(3, 9, doc_status="A"),
            claim(4, 9),
        ],
        claim_line=[
            claim_line(i, serial)
            for i, serial in enumerate(["S3", "S1", "S1", "S2", ""])
        ],
        receipt_line=[
            dated_line,
            make_lineage_row(2, 8, 2),
            make_lineage_row(3, 9, 3, src_type="X"),
        ],
        sync_log=[call(1, "B3", ACCEPTED_RESPONSE), call(2, "B4", "busy")],
    )
    assert collect_sorted_tuples(trace_deposits(ledger)) == [
        (1, "receipted", None, 2, DEFAULT_TIMESTAMP, 1, date(2026, 6, 29), -2),
        (2, "claimed", None, 1, None, 0, None, None),
        (3, "sent", DEFAULT_TIMESTAMP, 0, None, 0, None, None),
        (4, "new", None, 0, None, 0, None, None),
    ]


def test_staging_checks(ledger_of):
    line = {"line_id": 1, "seq": 1, "material_id": 1, "amount": money(50)}
    valid_installment = {
        "seq": 1,
        "ratio": money(100),
        "amount": money(50),
        "material_id": 1,
        "material_seq": 1,
    }
    half_installment = valid_installment | {"ratio": money(50), "amount": money(25)}
    plans = {
        1: [valid_installment | {"ratio": money(99.99), "amount": money(50.01)}],
        2: [valid_installment | {"ratio": money(99.98)}],
        3: [valid_installment | {"amount": money(50.02)}],
        4: [valid_installment | {"material_seq": 2}],
        5: [half_installment, half_installment],
        6: [valid_installment | {"seq": None}],
        7: [valid_installment],
        8: [valid_installment],
    }
    orders = [{"po_id": po_id, "order_lines": [line]} for po_id in range(1, 7)]
    ledger = ledger_of(
        purchase_order=[
            *orders,
            {"po_id": 7, "order_lines": [line, line | {"amount": None}]},
        ],
        plan_staging=[
            row | {"po_id": po_id} for po_id, rows in plans.items() for row in rows
        ],
    )
    checks_df = validate_staged_plans(ledger, SAMPLE_SETTINGS)
    assert index_by_key(
        checks_df,
        "po_id",
        "order_total",
        "unmatched_rows",
        "ambiguous_rows",
        "bad_seq",
        "ok",
    ) == {
        1: (50, 0, 0, False, True),
        2: (50, 0, 0, False, False),
        3: (50, 0, 0, False, False),
        4: (50, 1, 0, False, False),
        5: (50, 0, 0, True, False),
        6: (50, 0, 0, True, False),
        7: (50, 0, 1, False, False),
        8: (None, 1, 0, False, False),
    }


def test_bank_to_book(ledger_of):
    july, august = date(2026, 7, 1), date(2026, 8, 1)
    blank_serial_txns = [deposit(txn_id, 5, bank_seq_no=" ") for txn_id in (3, 4)]
    ledger = ledger_of(
        bank_txn=[
            deposit(1),
            deposit(2, 999, bank_seq_no="S1"),
            *blank_serial_txns,
            deposit(5, 1, txn_ts=None),
        ],
        claim_line=[claim_line(1), claim_line(2, " ")],
        receipt_line=[
            make_lineage_row(i, i, claim_id, 30, receipt_date=august)
            for i, claim_id in enumerate([1, 1, 2])
        ],
    )
    assert collect_sorted_tuples(reconcile_bank_to_book(ledger)) == [
        (None, None, august, 0, 0, 0, 0, 0, 30),
        (1, None, None, 1, 0, 1, 0, 1, 0),
        (1, None, july, 3, 1, 110, 0, 111, 0),
        (1, None, august, 0, 111, 0, 60, 51, 0),
    ]
