"""Tests for call log archiving, request retries and failure grouping."""

from datetime import datetime

from ledgerflow import SAMPLE_SETTINGS
from ledgerflow.operators.delivery import Gateway
from ledgerflow.plans.calls import history, queries, reconcile, sql
from ledgerflow.plans.calls.templates import extract_failure_templates
from ledgerflow.plans.sql_terms import CALLS
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    add_file,
    assert_same_rows,
    index_by_key,
    call,
    reopen_ledger,
    run_sql,
)


def test_incremental_compaction_matches_full_compaction(ledger_of):
    log = generate_edge_case_rows(seed=2)["sync_log"]
    ledger = ledger_of(sync_log=log[:400])
    history.compact_log(ledger)
    add_file(ledger.sources.data_dir, "sync_log", log[400:])
    for _ in range(2):
        ledger = reopen_ledger(ledger)
        assert_same_rows(
            history.compact_log(ledger),
            run_sql(ledger.sources.data_dir, sql.SYNC_LOG_COMPACTION),
        )
        assert_same_rows(
            ledger["call_archive"].drop("month").fillna("", "channel"),
            ledger["sync_log"].distinct(),
        )
    assert any(
        "/channel=workflow/month=2026-11-01/" in path
        for path in ledger["call_archive"].inputFiles()
    )


def test_resends_latest_request_once_with_stable_idempotency_key(ledger_of):
    ledger = ledger_of(
        sync_log=[
            call(1, "B1", "busy", request="newer", created_ts=datetime(2020, 8, 1)),
            call(2, "B1", "busy", request="older", created_ts=datetime(2020, 7, 1)),
            call(3, "B2", '{"status":1}'),
            call(4, "B2", "busy"),
        ]
    )
    echo_gateway = Gateway(lambda request: (200, f"{request.key} {request.content}"))
    first, second = (
        index_by_key(
            reconcile.resend_unaccepted(ledger, gateway),
            "log_key",
            "response",
            "success",
        )
        for gateway in (echo_gateway, Gateway(lambda request: (200, "sent again")))
    )
    assert first == second == {"B1": (first["B1"][0].split()[0] + " newer", False)}
    assert ledger["delivery_log"].count() == 1
    history.publish_calls(ledger)
    assert (
        index_by_key(
            reconcile.resend_unaccepted(ledger, echo_gateway),
            "log_key",
            "response",
            "success",
        )
        == first
    )
    assert ledger["delivery_log"].count() == 2


def test_failures_differing_only_in_variable_tokens_share_template(ledger_of):
    # Synthetic error response bodies.
    bodies = [
        "no answer after 30012 ms",
        "no answer  after 7 ms\n",
        '{"code":"500","msg":"记录17被锁定"}',
        '{"code":"500","msg":"记录9041被锁定"}',
        "<p>trace 9f3a77c01b at 2026-07-01T09:30:00Z</p><!-- pool dump -->",
        "<p>trace 0e11ab42cd at 2026-08-02 11:00</p>",
        '{"code":"200"}',
    ]
    calls = [call(log_id, f"B{log_id % 2}", body) for log_id, body in enumerate(bodies)]
    calls += [
        calls[0],
        call(9, " ", "certificate expired", created_ts=datetime(2026, 12, 30)),
    ]
    templates = extract_failure_templates(
        ledger_of(sync_log=calls)["sync_log"], SAMPLE_SETTINGS
    )
    assert index_by_key(
        templates, "example_log_id", "calls", "documents", "is_new"
    ) == {
        0: (2, 2, False),
        2: (2, 2, False),
        4: (2, 2, False),
        9: (1, 0, True),
    }


def test_templates_mask_variable_text_and_preserve_error_codes(ledger_of):
    bodies = [
        f"payer {name} is disabled" for name in ("Acme", "Bolt Trading", "鹤坞商贸")
    ]
    bodies += ['{"code":404}', '{"code":"409"}']
    log = ledger_of(
        sync_log=[call(log_id, "B1", body) for log_id, body in enumerate(bodies)]
    )["sync_log"]
    counts = index_by_key(
        extract_failure_templates(log, SAMPLE_SETTINGS), "template", "calls"
    )
    assert counts == {
        "payer <*> is disabled": 3,
        '{"code":404}': 1,
        '{"code":"409"}': 1,
    }


def test_small_template_set_covers_all_failed_calls(spark, sample_dir):
    templates = queries.failure_reply_templates(spark, sample_dir)
    failed = run_sql(
        sample_dir,
        f"SELECT channel, count(*) AS calls FROM ({CALLS}) WHERE NOT accepted GROUP BY ALL",
    )
    counts = dict(templates.groupBy("channel").sum("calls").collect())
    assert counts == {
        row["channel"]: row["calls"]
        for row in failed
        if row["channel"] in ("collection", "workflow")
    }
    assert templates.count() < sum(counts.values()) / 15
