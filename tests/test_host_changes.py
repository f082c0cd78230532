"""Tests that host changes made after a job's write are picked up and the job's other edits are preserved."""

import json
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow import SAMPLE_SETTINGS
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_collection
from ledgerflow.plans.bank import feed
from ledgerflow.plans.calls.history import publish_calls
from ledgerflow.plans.claims.bank_info import sync_details
from ledgerflow.plans.claims.saves import upsert_claims
from ledgerflow.plans.host.changed_claims import (
    reconcile_claims,
    build_reconciliation_report,
)
from ledgerflow.plans.receipts.conversion import convert_backlog, process_saved_claims
from tests.support import (
    ORG_AND_KEYWORD,
    Stopped,
    as_dicts,
    assert_same_rows,
    index_by_key,
    claim,
    claim_line,
    claim_save,
    deposit,
    replace_host_tables,
    reopen_ledger,
    crash_before_commit,
)

DRY_RUN_GATEWAY = Gateway(rehearse_collection)


def ids(spark, name, *values):
    return spark.sql(
        f"SELECT bigint(col1) AS {name} FROM VALUES {', '.join(map(str, values))}"
    )


def update(ledger, table, select_list):
    ledger.commit(
        added=ledger.write_update(table, ledger.spark.sql(f"SELECT {select_list}"))
    )


def test_job_and_host_updates_merge_with_last_write_wins(spark, ledger_of):
    rng = random.Random(5)
    values = ["A", "B", None]
    columns = ["bill_no", "doc_status"]
    host_rows = {
        key: {"claim_id": key, "bill_no": "A", "doc_status": None} for key in range(60)
    }
    ledger = ledger_of(claim=list(host_rows.values()))
    expected = {key: dict(row) for key, row in host_rows.items()}
    for column in columns * 2:
        updates = {key: rng.choice(values) for key in rng.sample(range(60), 40)}
        updates_df = spark.createDataFrame(
            updates.items(), f"claim_id bigint, {column} string"
        )
        ledger.commit(added=ledger.write_update("claim", updates_df))
        for key, value in updates.items():
            expected[key][column] = value
        for key in rng.sample(range(60), 30):
            changed_column = rng.choice(columns)
            value = rng.choice(
                [value for value in values if value != host_rows[key][changed_column]]
            )
            host_rows[key][changed_column] = expected[key][changed_column] = value
        ledger = replace_host_tables(ledger, claim=list(host_rows.values()))
        assert_same_rows(
            ledger["claim"].select("claim_id", *columns), expected.values()
        )
        ledger.retire_changes("claim")
        assert_same_rows(
            ledger["claim"].select("claim_id", *columns), expected.values()
        )


def test_only_changed_values_are_written(spark, ledger_of):
    ledger = ledger_of(
        claim=[claim(1, 60, doc_status="A"), claim(2, 40), claim(3, 10, doc_status="A")]
    )
    update(ledger, "claim", "1L claim_id, 'C' doc_status")
    written = ledger.write_update(
        "claim", spark.range(9).selectExpr("id AS claim_id", "'C' AS doc_status")
    )
    assert index_by_key(ledger.read(*written.values()), "claim_id", "doc_status") == {
        3: {"value": "C", "replaced": "A"}
    }


def test_retire_changes_keeps_edits_for_temporarily_missing_row(ledger_of):
    ledger = ledger_of(bank_txn=[deposit(1)])
    update(ledger, "bank_txn", "1L txn_id, 1 sync_status")
    replace_host_tables(ledger, bank_txn=[]).retire_changes("bank_txn")
    assert index_by_key(reopen_ledger(ledger)["bank_txn"], "txn_id", "sync_status") == {
        1: 1
    }


def test_host_change_to_undeclared_nested_field_overrides_edit_in_all_views(ledger_of):
    ledger = ledger_of(
        claim=[claim(1, 100)], claim_line=[claim_line(1, cp_name="Acme")]
    )

    def set_host_note(note):
        details = F.expr(
            f"array(named_struct('detail_id', 7L, 'cp_name', 'stale', 'note', '{note}'))"
        )
        ledger.use_source(
            "claim", ledger.sources["claim"].withColumn("details", details)
        )

    set_host_note("old")
    sync_details(ledger)
    assert ledger["claim"].first().details[0].cp_name == "Acme"
    set_host_note("new")
    assert {
        df.first().details[0].cp_name
        for df in (ledger["claim"], ledger.as_stored("claim"))
    } == {"stale"}


def test_rejects_work_dir_format_without_replaced_values(ledger_of, tmp_path):
    ledger = ledger_of()
    (tmp_path / "work" / "commits").mkdir(parents=True)
    (tmp_path / "work" / "commits" / "00000001.json").write_text(
        '{"tables": {}, "marks": {}}'
    )
    with pytest.raises(ValueError, match="another format"):
        reopen_ledger(ledger)


def test_host_inserts_updates_and_deletes_override_saved_lines(ledger_of):
    def make_lines(**serials):
        return [
            claim_line(1, serial, line_id=int(name[1:]))
            for name, serial in serials.items()
        ]

    save_event = claim_save(
        1,
        1,
        1,
        100,
        saved_lines=make_lines(
            n1="saved", n2="saved", n3="saved", n6="old", n7="saved"
        ),
    )
    original_lines = make_lines(
        n1="old", n2="old", n3="old", n4="old", n5="old", n6="old"
    )
    ledger = ledger_of(
        claim=[claim(1, 100)], claim_line=original_lines, doc_event=[save_event]
    )
    upsert_claims(ledger, ledger["doc_event"])
    expected_saved = {1: "saved", 2: "saved", 3: "saved", 6: "old", 7: "saved"}
    assert (
        index_by_key(ledger["claim_line"], "line_id", "bank_seq_no") == expected_saved
    )
    assert (
        index_by_key(
            replace_host_tables(ledger, claim_line=save_event["saved_lines"])[
                "claim_line"
            ],
            "line_id",
            "bank_seq_no",
        )
        == expected_saved
    )

    ledger = replace_host_tables(
        ledger,
        claim_line=make_lines(
            n1="old", n2="host", n4="old", n5="host", n6="old", n8="host"
        ),
    )
    expected_merged = {
        1: "saved",
        2: "host",
        5: "host",
        6: "old",
        7: "saved",
        8: "host",
    }
    assert (
        index_by_key(ledger["claim_line"], "line_id", "bank_seq_no") == expected_merged
    )
    ledger.retire_changes("claim_line")
    assert (
        index_by_key(ledger["claim_line"], "line_id", "bank_seq_no") == expected_merged
    )
    after_revert = index_by_key(
        replace_host_tables(ledger, claim_line=original_lines)["claim_line"],
        "line_id",
        "bank_seq_no",
    )
    assert after_revert == {
        1: "saved",
        2: "old",
        3: "old",
        5: "old",
        6: "old",
        7: "saved",
    }


def test_saving_original_lines_reverts_earlier_save(ledger_of):
    save_events = [claim_save(1, 1, 1, 70, serial="S2"), claim_save(2, 2, 1, 60)]
    ledger = ledger_of(
        claim=[claim(1, 60)], claim_line=[claim_line(1)], doc_event=save_events
    )
    for event_id in (1, 2):
        upsert_claims(ledger, ledger["doc_event"].filter(F.col("event_id") == event_id))
    assert all(
        df.isEmpty()
        for name in ("claim", "claim_line")
        for df in ledger.differences(name).values()
    )


@pytest.mark.parametrize("status", ["B", "C"])
def test_claim_withdrawn_after_processing_gets_no_receipt(spark, ledger_of, status):
    ledger = ledger_of(
        claim=[claim(1, 60, doc_status=status)],
        claim_line=[claim_line(1), claim_line(2)],
    )
    process_saved_claims(ledger, ids(spark, "claim_id", 1), SAMPLE_SETTINGS)
    ledger = replace_host_tables(
        ledger, claim=[claim(1, 60, doc_status="A"), claim(2, 40)]
    )
    assert convert_backlog(ledger, SAMPLE_SETTINGS).isEmpty()


def test_reconciliation_applies_host_changes_idempotently_after_crash(spark, ledger_of):
    def make_claims(first_status, *detail_ids):
        details = [{"detail_id": detail_id} for detail_id in detail_ids]
        return [
            claim(1, 100, doc_status=first_status),
            claim(2, 60, payer_id=2, doc_status="A", details=details),
        ]

    ledger = ledger_of(
        claim=make_claims("B", 1),
        claim_line=[claim_line(claim_id, cp_name="Acme") for claim_id in (1, 2, 3)],
    )
    saved_df = ids(spark, "claim_id", 1, 2, 3)
    reconcile_claims(ledger, {}, saved_df, SAMPLE_SETTINGS)
    ledger = replace_host_tables(
        ledger,
        claim=[*make_claims("D", 1, 2), claim(3, 40, payer_id=2, doc_status="A")],
    )
    assert index_by_key(
        build_reconciliation_report(ledger), "claim_id", "doc_status", "stale_details"
    )[2] == ("C", 2)

    with pytest.raises(Stopped):
        reconcile_claims(
            crash_before_commit(ledger, "processed_claim"),
            {},
            saved_df,
            SAMPLE_SETTINGS,
        )
    for _ in range(2):
        ledger = reopen_ledger(ledger)
        reconcile_claims(ledger, {}, saved_df, SAMPLE_SETTINGS)
        assert sorted(map(tuple, build_reconciliation_report(ledger).collect())) == [
            (1, "D", 1, 0, 0, 1, 100, True),
            (2, "C", 1, 2, 0, 2, 100, False),
            (3, "C", 1, 0, 0, 2, 100, False),
        ]
        assert index_by_key(
            ledger["withdrawn_claim"], "claim_id", "doc_status", "amount"
        ) == {1: ("D", 100)}
        assert (ledger["receipt"].count(), ledger.marks) == (
            2,
            {"claim_reconciliations": 2},
        )


def test_reset_resends_only_failed_deposit_with_corrected_values(spark, ledger_of):
    ledger = ledger_of(
        bank_txn=[deposit(1, bank_seq_no=""), deposit(2)], master_data=ORG_AND_KEYWORD
    )
    feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
    publish_calls(ledger)
    ledger = replace_host_tables(
        ledger,
        bank_txn=[deposit(1, bank_seq_no="mended"), deposit(2, memo="more goods")],
    )
    outcomes_df = feed.reset_failed(
        ledger, ids(spark, "txn_id", 1, 1, 2, 3), SAMPLE_SETTINGS
    )
    assert index_by_key(outcomes_df, "txn_id", "outcome") == {
        1: "reset",
        2: "not_failed",
        3: "not_found",
    }
    ledger = reopen_ledger(ledger)
    assert feed.recover_statuses(ledger).isEmpty()
    assert index_by_key(ledger["bank_txn"], "txn_id", *feed.STATUSES) == {
        1: (0, 2),
        2: (1, 1),
    }

    assert index_by_key(
        feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS), "txn_id", "outcome"
    ) == {1: "sent"}
    assert feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS).isEmpty()
    requests = index_by_key(ledger["delivery_log"], "outbox_key", "request")
    serials = {
        key: json.loads(request)["data"][0]["mainTable"]["jylsh"]
        for key, request in requests.items()
    }
    assert serials == {
        "collection-1": "",
        "collection-2": "S2",
        "collection-1-r1": "mended",
    }


def test_reset_after_crashed_sweep_clears_only_selected_failures(spark, ledger_of):
    txns = [deposit(1, bank_seq_no=""), deposit(2), deposit(3, bank_seq_no="")]
    ledger = ledger_of(bank_txn=txns, master_data=ORG_AND_KEYWORD)
    with pytest.raises(Stopped):
        feed.sweep(
            crash_before_commit(ledger, "bank_txn_edits"),
            DRY_RUN_GATEWAY,
            SAMPLE_SETTINGS,
        )
    ledger = replace_host_tables(
        ledger, bank_txn=[deposit(txn_id) for txn_id in (1, 2, 3)]
    )
    feed.reset_failed(ledger, ids(spark, "txn_id", 1, 2), SAMPLE_SETTINGS)
    assert index_by_key(
        feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS), "txn_id", "sync_status"
    ) == {1: 1, 2: 1, 3: 2}
    assert sorted(row["doc_id"] for row in as_dicts(ledger["delivery_log"])) == [
        1,
        1,
        2,
        3,
    ]


def test_deposit_is_resent_after_host_applies_then_resets_status(ledger_of):
    ledger = ledger_of(
        bank_txn=[deposit(1, bank_seq_no="")], master_data=ORG_AND_KEYWORD
    )
    feed.sweep(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
    replace_host_tables(ledger, bank_txn=as_dicts(ledger["bank_txn"])).retire_changes(
        "bank_txn"
    )
    outcomes_df = feed.sweep(
        replace_host_tables(ledger, bank_txn=[deposit(1)]),
        DRY_RUN_GATEWAY,
        SAMPLE_SETTINGS,
    )
    assert index_by_key(outcomes_df, "txn_id", "outcome") == {1: "sent"}
