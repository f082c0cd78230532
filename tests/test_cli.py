"""End-to-end CLI tests, from argument parsing to committed tables."""

import pytest

from ledgerflow import Ledger
from ledgerflow.cli import JOBS, main
from ledgerflow.plans.calls.reconcile import find_status_mismatches
from tests.support import ORG_AND_KEYWORD, index_by_key, deposit, money, reopen_ledger


def folders(ledger):
    return ["--data", ledger.sources.data_dir, "--work", ledger.work_dir]


def test_sweep_updates_call_log_and_audit_view(spark, ledger_of, tmp_path):
    ledger = ledger_of(
        bank_txn=[deposit(1), deposit(2, cp_name="Sister Ltd")],
        master_data=ORG_AND_KEYWORD,
    )
    config = tmp_path / "config.toml"
    config.write_text(
        '[settings]\nexcluded_names = ["Sister Ltd"]\ntolerance = 0.05\nclaim_cutoff = 2026-01-01\n'
    )
    main(["run", "bank-sweep", "--rehearse", "--config", str(config), *folders(ledger)])
    statement = "SELECT txn_id, sync_label, isnotnull(last_sync_ts) AS logged FROM bank_audit_all"
    main(["sql", statement, "--output", str(tmp_path / "result"), *folders(ledger)])
    result = spark.read.parquet(str(tmp_path / "result"))
    assert index_by_key(result, "txn_id", "sync_label", "logged") == {
        1: ("synced", True),
        2: ("excluded", False),
    }
    assert find_status_mismatches(reopen_ledger(ledger)).isEmpty()


def test_push_rerun_without_new_events_sends_nothing(ledger_of):
    push = {"event_id": 1, "operation": "bank_push", "txn_id": 1}
    ledger = ledger_of(
        bank_txn=[deposit(1, bank_seq_no="")],
        master_data=ORG_AND_KEYWORD,
        doc_event=[push],
    )
    for _ in range(2):
        main(["run", "bank-push", "--rehearse", *folders(ledger)])
        assert index_by_key(
            reopen_ledger(ledger)["delivery_log"], "doc_id", "success"
        ) == {1: False}


def test_reset_requires_selection_and_requeues_rows_for_next_sweep(
    spark, ledger_of, tmp_path
):
    ledger = ledger_of(
        bank_txn=[deposit(txn_id, sync_status=2) for txn_id in (1, 2)],
        master_data=ORG_AND_KEYWORD,
    )
    with pytest.raises(SystemExit, match="--selection"):
        main(["run", "bank-reset", *folders(ledger)])
    spark.sql("SELECT 1L AS txn_id").write.parquet(str(tmp_path / "selection"))
    main(
        [
            "run",
            "bank-reset",
            "--selection",
            str(tmp_path / "selection"),
            *folders(ledger),
        ]
    )
    main(["run", "bank-sweep", "--rehearse", *folders(ledger)])
    assert index_by_key(reopen_ledger(ledger)["bank_txn"], "txn_id", "sync_status") == {
        1: 1,
        2: 2,
    }


def test_delivery_job_requires_gateway_or_dry_run(ledger_of):
    with pytest.raises(SystemExit, match="gateway"):
        main(["run", "bill-sweep", *folders(ledger_of())])


def test_dry_run_is_rejected_on_ledger_with_real_calls(ledger_of):
    ledger = ledger_of()
    ledger.commit(marks={"calls": "real"})
    with pytest.raises(SystemExit, match="holds real calls"):
        main(["run", "bank-sweep", "--rehearse", *folders(ledger)])


def test_named_queries_can_be_listed_and_run(ledger_of, capsys):
    main(["list"])
    assert "bank_sweep_preview" in capsys.readouterr().out
    input_dir = ledger_of(
        bank_txn=[deposit(1, money("12.34"))], master_data=ORG_AND_KEYWORD
    ).sources.data_dir
    for start_date, expect_row in (("", True), ("2026-12-01", False)):
        main(
            [
                "query",
                "bank_sweep_preview",
                "--data",
                input_dir,
                "--start-date",
                start_date,
            ]
        )
        assert ("12.34" in capsys.readouterr().out) == expect_row


def test_all_jobs_run_sequentially_on_same_ledger(spark, data_root, tmp_path):
    ledger = Ledger(spark, data_root / "sf0.001", tmp_path)
    for job in JOBS:
        if job not in ("import-workflows", "bank-reset"):
            main(
                [
                    "run",
                    job,
                    "--rehearse",
                    "--rows",
                    "1",
                    "--load",
                    ledger.sources.data_dir,
                    *folders(ledger),
                ]
            )
    ledger = reopen_ledger(ledger)
    assert all(
        not ledger[name].isEmpty()
        for name in ("receipt", "order_plan", "claim_release", "delivery_log")
    )
    assert ledger["bank_txn"].count() == ledger.sources["bank_txn"].count()
