"""Check that streaming results match batch results regardless of micro-batch boundaries, crashes and restarts."""

from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_collection
from ledgerflow.plans.claims.releases import replay
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.streaming import sql
from ledgerflow.streaming.bank_feed import route_bank_feed, send_routed
from ledgerflow.streaming.calls import track_delivery_health, track_notice_status
from ledgerflow.streaming.claim_batches import (
    convert_releases,
    open_claims,
    release_claim_batches,
)
from ledgerflow.streaming.deposit_claims import pair_deposits_with_claims
from ledgerflow.streaming.installments import rebuild_submitted_plans
from tests.brute_force import replay_saves
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    ORG_AND_KEYWORD,
    Stopped,
    add_file,
    assert_same_rows,
    index_by_key,
    call,
    claim,
    claim_line,
    claim_save,
    deposit,
    master,
    reopen_ledger,
    run_sql,
    crash_before_commit,
)


def notice_status(ledger):
    return track_notice_status(ledger, ledger.sources.stream("sync_log", 1))


def delivery_health(ledger):
    return track_delivery_health(ledger, ledger.sources.stream("sync_log", 1))


def deposit_pairs(ledger):
    return pair_deposits_with_claims(
        ledger, *(ledger.sources.stream(name, 1) for name in ("bank_txn", "doc_event"))
    )


def order_plans(ledger):
    return rebuild_submitted_plans(
        ledger, ledger.sources.stream("doc_event", 1), SAMPLE_SETTINGS
    )


def claim_releases(ledger):
    return release_claim_batches(
        ledger, ledger.sources.stream("doc_event", 1), SAMPLE_SETTINGS
    )


def run_bank_feed(ledger):
    return route_bank_feed(
        ledger, ledger.sources.stream("bank_txn", 1), SAMPLE_SETTINGS
    )


def crash_after_commit(ledger):
    """Return a reopened ledger that raises after committing, before Spark marks the micro-batch as complete."""
    crashing_ledger = reopen_ledger(ledger)
    original_commit = crashing_ledger.commit

    def commit_and_crash(**changes):
        original_commit(**changes)
        raise Stopped

    crashing_ledger.commit = commit_and_crash
    return crashing_ledger


def run_with_restarts(ledger_of, job, tables, streamed_tables, output_table):
    """Run `job` with the streamed tables split into three chunks, crashing before one commit and after another."""

    def get_chunk(name, index):
        return tables[name][
            len(tables[name]) * index // 3 : len(tables[name]) * (index + 1) // 3
        ]

    ledger = ledger_of(
        **tables | {name: get_chunk(name, 0) for name in streamed_tables}
    )
    job(ledger)
    for index, crashing_ledger in enumerate(
        [crash_before_commit(ledger, output_table), crash_after_commit(ledger)], 1
    ):
        for name in streamed_tables:
            add_file(ledger.sources.data_dir, name, get_chunk(name, index))
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(crashing_ledger)
    ledger = reopen_ledger(ledger)
    return ledger, job(ledger)


@pytest.mark.parametrize(
    ("job", "streamed", "output", "statement"),
    [
        (notice_status, ["sync_log"], "notice_status", sql.STREAM_NOTICE_STATUS),
        (delivery_health, ["sync_log"], "delivery_health", sql.STREAM_DELIVERY_HEALTH),
        (
            deposit_pairs,
            ["bank_txn", "doc_event"],
            "deposit_claim_pair",
            sql.STREAM_DEPOSIT_CLAIM_MATCH,
        ),
    ],
    ids=["notices", "health", "pairs"],
)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    ledger_of, job, streamed, output, statement
):
    ledger, result_df = run_with_restarts(
        ledger_of, job, generate_edge_case_rows(seed=3), streamed, output
    )
    assert_same_rows(result_df, run_sql(ledger.sources.data_dir, statement))


def test_stream_can_start_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "sync_log.parquet").mkdir()
    ledger = Ledger.trial(spark, tmp_path)
    assert notice_status(ledger).isEmpty()
    add_file(tmp_path, "sync_log", [call(1, "7", '{"code":200}', "workflow")])
    assert index_by_key(notice_status(ledger), "workflow_id", "notify_status") == {
        "7": 1
    }


def test_resubmitted_orders_get_one_plan_without_reusing_ids(ledger_of):
    ledger, result_df = run_with_restarts(
        ledger_of,
        order_plans,
        generate_edge_case_rows(seed=3),
        ["doc_event"],
        "order_plan",
    )
    assert_same_rows(
        result_df, run_sql(ledger.sources.data_dir, sql.STREAM_INSTALLMENT_REBUILD)
    )
    plan_history_df = ledger.with_superseded("order_plan")
    assert (
        len(index_by_key(plan_history_df, "installment_id", "po_id"))
        > ledger["order_plan"].count()
    )
    installments_df = ledger["purchase_order"].selectExpr(
        "po_id", "inline(installments)"
    )
    assert (
        ledger["order_plan"]
        .select(installments_df.columns)
        .exceptAll(installments_df)
        .isEmpty()
    )


def test_saves_in_run_order_release_each_claim_exactly_once(ledger_of):
    tables = generate_edge_case_rows(seed=3)
    events = tables.pop("doc_event")
    ledger = ledger_of(**tables)
    for part in range(-1, 3):
        add_file(
            ledger.sources.data_dir,
            "doc_event",
            [event for event in events if event["run_id"] // 80 <= part],
        )
        released_df = claim_releases(ledger := reopen_ledger(ledger))
    expected, _ = replay_saves(ledger.sources.data_dir)
    assert_same_rows(released_df, expected)
    assert ledger.with_superseded("claim_release").count() == len(expected)
    replay(ledger, SAMPLE_SETTINGS)
    assert_same_rows(open_claims(ledger), ledger["replayed_open_claim"])


@pytest.mark.parametrize(
    "order",
    [itemgetter("event_ts"), itemgetter("run_id")],
    ids=["shuffled", "split_runs"],
)
def test_releases_follow_run_order_regardless_of_arrival_order(ledger_of, order):
    tables = generate_edge_case_rows(seed=4)
    tables["doc_event"].sort(key=order)
    ledger, released_df = run_with_restarts(
        ledger_of, claim_releases, tables, ["doc_event"], "claim_release"
    )
    assert_same_rows(released_df, replay_saves(ledger.sources.data_dir)[0])


def test_late_arriving_save_voids_invalidated_release(ledger_of):
    ledger = ledger_of(
        doc_event=[claim_save(2, 2, 2, 100), claim_save(3, 3, 3, 100, payer_id=9)]
    )
    assert index_by_key(claim_releases(ledger), "claim_id", "run_id") == {2: 2, 3: 3}
    add_file(ledger.sources.data_dir, "doc_event", [claim_save(1, 1, 1, 30)])
    assert index_by_key(claim_releases(ledger), "claim_id", "run_id") == {3: 3}
    assert index_by_key(ledger["claim_release"], "claim_id", "voided") == {
        2: True,
        3: False,
    }


def test_micro_batch_writes_only_changed_open_claims(ledger_of):
    ledger = ledger_of(
        doc_event=[claim_save(i, 1, i, 60, payer_id=i) for i in (1, 2, 3)]
    )
    claim_releases(ledger)
    add_file(
        ledger.sources.data_dir,
        "doc_event",
        [claim_save(4, 2, 4, 40), claim_save(5, 2, 5, 10, payer_id=2)],
    )
    assert index_by_key(claim_releases(ledger), "claim_id", "run_id") == {1: 2, 4: 2}
    assert index_by_key(open_claims(ledger), "claim_id", "claimed_amount") == {
        2: 60,
        3: 60,
        5: 10,
    }
    assert sorted(
        row.claim_id for row in ledger.with_superseded("open_claim").collect()
    ) == [1, 1, 2, 3, 5]


def test_reverses_receipt_of_superseded_release_and_converts_replacement(ledger_of):
    ledger = ledger_of(doc_event=[claim_save(2, 2, 2, 60), claim_save(3, 3, 3, 40)])
    claim_releases(ledger)
    assert index_by_key(
        convert_releases(ledger, SAMPLE_SETTINGS), "claim_id", "amount"
    ) == {2: 60, 3: 40}
    add_file(ledger.sources.data_dir, "doc_event", [claim_save(1, 1, 1, 40)])
    claim_releases(ledger)
    for expected_amounts in ({1: 40, 2: 60}, {}):
        assert (
            index_by_key(
                convert_releases(ledger, SAMPLE_SETTINGS), "claim_id", "amount"
            )
            == expected_amounts
        )
    assert index_by_key(
        get_claim_lineage(ledger["receipt_line"]), "claim_id", "amount"
    ) == {1: 40, 2: 60}
    assert index_by_key(
        get_claim_lineage(ledger["reversed_receipt_line"]), "claim_id", "amount"
    ) == {2: 60, 3: 40}
    assert index_by_key(
        ledger["receipt"].union(ledger["reversed_receipt"]),
        "receipt_id",
        "lead_claim_id",
    )
    assert ledger["receipt"].count() == 1 and ledger["release_conflict"].isEmpty()


def test_deposit_claimed_after_routing_is_not_sent(ledger_of):
    ledger = ledger_of(
        bank_txn=[deposit(1), deposit(2)],
        master_data=ORG_AND_KEYWORD,
        claim_line=[claim_line(7)],
    )
    run_bank_feed(ledger)
    add_file(ledger.sources.data_dir, "claim", [claim(7, 100)])
    outcomes_df = send_routed(ledger, Gateway(rehearse_collection), SAMPLE_SETTINGS)
    outcomes = index_by_key(outcomes_df, "txn_id", "outcome", "claim_id", "sync_status")
    assert outcomes == {1: ("withdrawn", 7, 0), 2: ("sent", None, 1)}
    assert index_by_key(ledger["delivery_log"], "doc_id", "success") == {2: True}


def test_held_deposits_are_sent_once_rule_matches_unless_already_claimed(ledger_of):
    held_txns = [deposit(3, memo="rent"), deposit(4, memo="rent"), deposit(5, memo="")]
    txns = [deposit(1), deposit(2, cp_name="affiliate co"), *held_txns]
    ledger = ledger_of(bank_txn=txns, master_data=ORG_AND_KEYWORD)
    data_dir = ledger.sources.data_dir
    run_bank_feed(ledger)
    add_file(data_dir, "master_data", [master("keyword", 2, " rent ")])
    add_file(data_dir, "claim", [claim(1, 100)])
    add_file(data_dir, "claim_line", [claim_line(1, "S4")])
    add_file(data_dir, "bank_txn", [deposit(6, memo="rent")])
    with pytest.raises(Stopped):
        run_bank_feed(crash_after_commit(ledger))
    expected = {
        1: ("send", 1),
        2: ("exclude", 1),
        3: ("send", 2),
        5: ("hold", None),
        6: ("send", 2),
    }
    for _ in range(2):
        assert (
            index_by_key(
                run_bank_feed(reopen_ledger(ledger)),
                "txn_id",
                "route",
                "decided_in_run",
            )
            == expected
        )
    assert index_by_key(
        reopen_ledger(ledger)["bank_feed_outbox"], "txn_id", "route"
    ).keys() == {1, 3, 6}
    for expected_outcomes in ({1: "sent", 2: "excluded", 3: "sent", 6: "sent"}, {}):
        outcomes_df = send_routed(
            reopen_ledger(ledger), Gateway(rehearse_collection), SAMPLE_SETTINGS
        )
        assert index_by_key(outcomes_df, "txn_id", "outcome") == expected_outcomes


def test_run_without_keywords_holds_all_deposits(ledger_of):
    ledger = ledger_of(
        bank_txn=[deposit(1, cp_name="Affiliate Co")],
        master_data=[master("org", 1, "102")],
    )
    assert index_by_key(run_bank_feed(ledger), "txn_id", "route") == {1: "hold"}
    add_file(ledger.sources.data_dir, "master_data", [master("keyword", 1, "rent")])
    assert index_by_key(run_bank_feed(ledger), "txn_id", "route", "decided_in_run") == {
        1: ("exclude", 2)
    }
