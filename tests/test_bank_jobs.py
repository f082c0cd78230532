"""Tests for the bank transaction delivery and load jobs: outputs, idempotency and restart recovery."""

import hashlib
import io
import json
import logging
from dataclasses import replace
from datetime import datetime
from urllib.error import HTTPError
from urllib.parse import parse_qs

import pytest
from pyspark.sql import functions as F

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.operators import senders
from ledgerflow.operators.delivery import REQUEST_COLUMNS, Gateway, Outbox, Request
from ledgerflow.plans.bank import audit, feed, queries, records, sql, statements
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    ORG_AND_KEYWORD,
    Stopped,
    add_file,
    as_dicts,
    assert_same_rows,
    index_by_key,
    call,
    claim,
    claim_line,
    deposit,
    master,
    reopen_ledger,
    run_sql,
    crash_before_commit,
    read_table_rows,
    write_tables,
)

DRY_RUN_GATEWAY = Gateway(senders.rehearse_collection)
REJECTING_GATEWAY = Gateway(lambda request: (200, '{"code":"500","status":"1"}'))
STATUS_COLUMNS = ("sync_status", "legacy_status")


def test_sweep_updates_only_statuses_logs_each_call_and_is_idempotent(spark, odd_dir):
    ledger = Ledger.trial(spark, odd_dir)
    report = feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
    updates = {
        txn_id: dict(zip(STATUS_COLUMNS, pair))
        for txn_id, pair in index_by_key(report, "txn_id", *STATUS_COLUMNS).items()
    }
    assert_same_rows(
        ledger["bank_txn"],
        [
            row | updates.get(row["txn_id"], {})
            for row in read_table_rows(odd_dir, "bank_txn")
        ],
    )
    attempted = report.filter("outcome IN ('sent', 'failed')").selectExpr(
        "*", "outcome = 'sent' AS success"
    )
    logged = index_by_key(ledger["delivery_log"], "doc_id", "log_key", "success")
    assert logged == index_by_key(attempted, "txn_id", "bill_no", "success")
    assert {
        row.outcome
        for row in feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS).collect()
    } == {"held"}
    assert ledger["delivery_log"].count() == len(logged)


def test_sweep_outcomes(ledger_of):
    txns = [
        deposit(1),
        deposit(2, bank_seq_no="　"),
        deposit(3, cp_name="AFFILIATE co", memo=None),
        deposit(4, memo="GOODS", legacy_status=None),
        deposit(5, sync_status=None),
        deposit(6, sync_status=2),
        deposit(7),
        deposit(8),
    ]
    ledger = ledger_of(
        bank_txn=txns,
        master_data=ORG_AND_KEYWORD,
        claim=[claim(1, 9), claim(2, 9, doc_status="B")],
        claim_line=[claim_line(1, "S7"), claim_line(2, "S8")],
    )
    report = feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
    assert index_by_key(report, "txn_id", "outcome", *STATUS_COLUMNS) == {
        1: ("sent", 1, 1),
        2: ("failed", 2, 2),
        3: ("excluded", 3, 2),
        4: ("held", 0, None),
        8: ("sent", 1, 1),
    }


@pytest.mark.parametrize(
    ("start", "sent"), [("2026-04-01 18:00", {2}), ("not a date", {1, 2, 3})]
)
def test_sweep_starts_at_midnight_on_start_date(ledger_of, start, sent):
    timestamps = [datetime(2026, 3, 31, 23, 59, 59), datetime(2026, 4, 1), None]
    ledger = ledger_of(
        bank_txn=[deposit(n, txn_ts=ts) for n, ts in enumerate(timestamps, 1)],
        master_data=ORG_AND_KEYWORD,
    )
    report = feed.sweep(
        ledger, DRY_RUN_GATEWAY, replace(SAMPLE_SETTINGS, start_date=start)
    )
    assert index_by_key(report, "txn_id", "outcome") == dict.fromkeys(sent, "sent")


def test_sweep_skips_exclusions_without_valid_keyword(ledger_of):
    rules = [
        master("org", 1, "102"),
        master("keyword", 1, " "),
        master("keyword", 2, "goods", forbid_status="B"),
    ]
    ledger = ledger_of(bank_txn=[deposit(1, cp_name="Affiliate Co")], master_data=rules)
    assert feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS).isEmpty()
    assert index_by_key(ledger["bank_txn"], "txn_id", "sync_status") == {1: 0}


@pytest.mark.parametrize(
    ("stop_at", "outcome"), [("delivery_log", "failed"), ("bank_txn_edits", "sent")]
)
def test_restarted_sweep_loses_no_data_and_resends_only_requests_without_stored_response(
    ledger_of, stop_at, outcome
):
    ledger = ledger_of(
        bank_txn=[deposit(txn_id) for txn_id in range(9)], master_data=ORG_AND_KEYWORD
    )
    with pytest.raises(Stopped):
        feed.sweep(
            crash_before_commit(ledger, stop_at),
            Gateway(senders.rehearse_collection, 1, 5),
            SAMPLE_SETTINGS,
        )
    ledger = reopen_ledger(ledger)
    assert (
        ledger["deposit_outbox"].count()
        == ledger["bank_txn"].filter("sync_status = 0").count()
        == 9
    )
    report = feed.sweep(ledger, REJECTING_GATEWAY, SAMPLE_SETTINGS)
    assert index_by_key(report, "txn_id", "outcome") == dict.fromkeys(range(9), outcome)
    assert ledger["delivery_log"].count() == 9


def test_commit_size_is_constant_across_batches(spark, ledger_of, tmp_path):
    ledger = ledger_of()
    string_exprs = (
        f"string(id) AS {name}" for name in REQUEST_COLUMNS if name != "doc_id"
    )
    requests = spark.range(60).selectExpr("id AS doc_id", *string_exprs)
    Outbox(ledger, "test").send(
        requests, Gateway(REJECTING_GATEWAY.sender, 1, 10), success=F.lit(False)
    )
    _, *batch_commits = sorted((tmp_path / "work" / "commits").glob("*.json"))
    assert (
        len(batch_commits) == 6
        and len({commit.stat().st_size for commit in batch_commits}) == 1
    )
    assert sorted(
        row.doc_id for row in reopen_ledger(ledger)["delivery_log"].collect()
    ) == list(range(60))


def test_crash_loses_only_in_flight_batch_by_default(spark, ledger_of):
    ledger = ledger_of()
    batch_size = (
        spark.sparkContext.defaultParallelism * REJECTING_GATEWAY.requests_per_task
    )
    string_exprs = (
        f"string(id) AS {name}" for name in REQUEST_COLUMNS if name != "doc_id"
    )
    requests = spark.range(3 * batch_size).selectExpr("id AS doc_id", *string_exprs)
    original_commit = ledger.commit

    def crash_after_first_batch(**changes):
        if "delivery_log" in ledger:
            raise Stopped
        original_commit(**changes)

    ledger.commit = crash_after_first_batch
    with pytest.raises(Stopped):
        Outbox(ledger, "test").send(requests, REJECTING_GATEWAY, success=F.lit(False))
    restarted = Outbox(reopen_ledger(ledger), "test")
    results = index_by_key(
        restarted.send(requests, REJECTING_GATEWAY, success=F.lit(True)),
        "doc_id",
        "success",
    )
    assert len(results) == 3 * batch_size and sum(results.values()) == pytest.approx(
        2 * batch_size, rel=0.05
    )


def test_manual_push_retries_sweep_failures_and_logs_counts(spark, ledger_of, caplog):
    txns = [
        deposit(1),
        deposit(2, doc_status="A", memo=None, sync_status=3),
        deposit(3, sync_status=1),
    ]
    ledger = ledger_of(bank_txn=txns, master_data=ORG_AND_KEYWORD)
    assert index_by_key(
        feed.sweep(ledger, REJECTING_GATEWAY, SAMPLE_SETTINGS), "txn_id", "outcome"
    ) == {1: "failed"}
    with caplog.at_level(logging.INFO, "ledgerflow"):
        results = feed.manual_push(
            ledger, spark.range(1, 5).toDF("txn_id"), DRY_RUN_GATEWAY, SAMPLE_SETTINGS
        )
    assert index_by_key(results, "txn_id", "outcome") == {
        1: "sent",
        2: "sent",
        3: "already_synced",
        4: "not_found",
    }
    assert index_by_key(ledger["bank_txn"], "txn_id", "sync_status") == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert "2 sent, 0 failed" in caplog.text


def test_recovery_preserves_undeclared_columns_and_is_idempotent(ledger_of):
    calls = [
        call(1, "B1", '{"code":200}'),
        call(2, "B1", "busy"),
        call(3, "B2", "busy"),
    ]
    ledger = ledger_of(
        bank_txn=[deposit(1, sync_status=2), deposit(2), deposit(3)], sync_log=calls
    )
    ledger.use_source(
        "bank_txn", ledger["bank_txn"].withColumn("branch", F.lit("north"))
    )
    assert index_by_key(
        feed.recover_statuses(ledger), "txn_id", "old_status", "sync_status"
    ) == {1: (2, 1), 2: (0, 2)}
    stored = index_by_key(
        ledger.as_stored("bank_txn"), "txn_id", "sync_status", "branch"
    )
    assert stored == {1: (1, "north"), 2: (2, "north"), 3: (0, "north")}
    assert feed.recover_statuses(ledger).isEmpty()


def test_new_source_rows_are_merged_with_status_updates(ledger_of):
    ledger = ledger_of(bank_txn=[deposit(1)], master_data=ORG_AND_KEYWORD)
    feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
    add_file(ledger.sources.data_dir, "bank_txn", [deposit(2)])
    assert index_by_key(ledger["bank_txn"], "txn_id", "sync_status") == {1: 1, 2: 0}


def test_outbox_requests_round_trip_without_duplicates(spark, data_dir):
    ledger = Ledger.trial(spark, data_dir)
    outbox = as_dicts(records.fill_outbox(ledger, SAMPLE_SETTINGS))
    unsent_sql = "SELECT txn_id FROM bank_txn WHERE credit_amount > 0 AND sync_status IS DISTINCT FROM 1"
    expected = {
        row.pop("txn_id"): row
        for row in run_sql(
            data_dir,
            f"SELECT * FROM ({sql.COLLECTION_RECORDS}) WHERE txn_id IN ({unsent_sql})",
        )
    }
    # Dummy system ID and secret from the sample settings.
    signature = hashlib.md5(b"ledger-testnot-a-secret20270101083005").hexdigest()
    assert len({row["outbox_key"] for row in outbox}) == len(outbox) == len(expected)
    for row in outbox:
        entry = {
            "operationinfo": {
                "operationDate": "2027-01-01",
                "operator": "7",
                "operationTime": "08:30:05",
            },
            "mainTable": expected[row["txn_id"]],
            "detail1": [{"operate": {"action": "SaveOrUpdate"}, "data": {}}],
        }
        header = {
            "systemid": "ledger-test",
            "currentDateTime": "20270101083005",
            "Md5": signature,
        }
        assert json.dumps(json.loads(row["request"])) == json.dumps(
            {"data": [entry], "header": header}
        )
        assert row["signature"] == signature
        assert row["form_body"].isascii() and parse_qs(row["form_body"]) == {
            "datajson": [row["request"]]
        }
    assert_same_rows(records.fill_outbox(ledger, SAMPLE_SETTINGS), outbox)


def test_transaction_with_missing_org_is_reported_as_failed(ledger_of):
    ledger = ledger_of(
        bank_txn=[deposit(1), deposit(2, org_id=9)], master_data=ORG_AND_KEYWORD
    )
    assert index_by_key(
        records.export_records(ledger, SAMPLE_SETTINGS), "txn_id", "frzt", "zhmc01"
    ) == {1: ("North", "2")}
    assert index_by_key(ledger["collection_failures"], "txn_id", "failure") == {
        2: "org_missing"
    }


def test_load_statements_is_lossless_and_idempotent(spark, odd_dir):
    ledger = Ledger.trial(spark, odd_dir)
    for _ in range(2):
        statements.load_statements(ledger)
    stored = ledger["statement_line"].unionByName(ledger["statement_quarantine"])
    assert_same_rows(stored.drop("verdict", "kept_txn_id", "month"), ledger["bank_txn"])
    assert all("/month=2026-" in path for path in ledger["statement_line"].inputFiles())


def test_audit_views_differ_on_empty_keyword(ledger_of):
    ledger = ledger_of(
        bank_txn=[deposit(1)],
        master_data=[master("org", 1, "102"), master("keyword", 1, "")],
    )
    assert index_by_key(
        audit.audit_all(ledger, SAMPLE_SETTINGS), "txn_id", "auto_ok", "block_reason"
    ) == {1: (0, "")}
    assert index_by_key(
        audit.audit_in_scope(ledger, SAMPLE_SETTINGS),
        "txn_id",
        "auto_ok",
        "auto_reason",
    ) == {1: (1, "")}


@pytest.mark.parametrize(
    ("rules", "configured"), [([], 0), ([master("keyword", 1, None)], 1)]
)
def test_any_active_rule_counts_as_configured(ledger_of, rules, configured):
    ledger = ledger_of(
        bank_txn=[deposit(1)], master_data=[master("org", 1, "102"), *rules]
    )
    view = audit.audit_in_scope(ledger, SAMPLE_SETTINGS)
    assert index_by_key(view, "txn_id", "rules_configured", "auto_reason") == {
        1: (configured, "no_keyword")
    }


def test_publishing_replaces_existing_view_and_sorts_newest_first(
    spark, empty_dir, odd_dir
):
    queries.bank_audit_in_scope(spark, empty_dir)
    queries.bank_audit_in_scope(spark, odd_dir)
    published = [
        row.txn_id for row in spark.sql("SELECT * FROM bank_audit_in_scope").collect()
    ]
    assert published == [
        row["txn_id"] for row in run_sql(odd_dir, sql.BANK_AUDIT_IN_SCOPE)
    ]


def test_http_sender_posts_forms_gets_notices_and_returns_error_responses(monkeypatch):
    captured_requests = []

    def failing_urlopen(http_request, timeout):
        captured_requests.append(http_request)
        raise HTTPError(
            http_request.full_url, 503, "busy", {}, io.BytesIO("维护".encode())
        )

    monkeypatch.setattr(senders.http, "urlopen", failing_urlopen)
    send = senders.HttpSender("https://gateway.invalid/collect")
    assert send(Request("k1", "collection", "B1", '{"a":"b&c"}')) == (503, "维护")
    send(Request("k2", "workflow", " 7", "/notice/refund?requestId= 7"))
    post, get = captured_requests
    assert (parse_qs(post.data.decode()), post.get_header("Idempotency-key")) == (
        {"datajson": ['{"a":"b&c"}']},
        "k1",
    )
    assert (get.get_method(), get.full_url) == (
        "GET",
        "https://gateway.invalid/notice/refund?requestId=%207",
    )


@pytest.mark.parametrize(
    "name", ["bank_feed_sweep", "keyword_rule_impact", "sweep_audit_disagreements"]
)
def test_results_match_sql_when_rule_table_is_too_large_to_compile(
    spark, tmp_path, name
):
    rows = generate_edge_case_rows(seed=5)
    rows["master_data"] += [
        master("keyword", 100 + i, f"{i} units") for i in range(400)
    ]
    input_dir = write_tables(tmp_path, **rows)
    assert_same_rows(
        getattr(queries, name)(spark, input_dir),
        run_sql(input_dir, getattr(sql, name.upper())),
    )
