"""Check that the bank feed stream handles host updates to ingested deposits the same way as a batch sweep."""

import random

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_collection
from ledgerflow.plans.bank import feed
from ledgerflow.streaming.bank_feed import BLOCKED_TABLE, route_bank_feed, send_routed
from tests.support import (
    ORG_AND_KEYWORD,
    add_file,
    as_dicts,
    index_by_key,
    claim,
    claim_line,
    deposit,
    replace_host_tables,
)

DRY_RUN_GATEWAY = Gateway(rehearse_collection)


def run_bank_feed(ledger, stream_source):
    """Run the stream once over the files available in `stream_source` and return routing decisions by txn_id."""
    routed_df = route_bank_feed(
        ledger, stream_source.stream("bank_txn"), SAMPLE_SETTINGS
    )
    return index_by_key(routed_df, "txn_id", "route", "decided_in_run")


def test_corrected_approved_and_released_deposits_are_routed_exactly_once(ledger_of):
    txns = [
        deposit(1),
        deposit(2, memo="gods"),
        deposit(3, doc_status="A"),
        deposit(4),
        deposit(5, memo="rent"),
    ]
    claim_tables = {"claim": [claim(1, 100)], "claim_line": [claim_line(1, "S4")]}
    ledger = ledger_of(
        bank_txn=[*txns, deposit(6, memo="rent")],
        master_data=ORG_AND_KEYWORD,
        **claim_tables,
    )
    stream_source = ledger.sources
    held = ("hold", None)
    assert run_bank_feed(ledger, stream_source) == {
        1: ("send", 1),
        2: held,
        5: held,
        6: held,
    }

    current_txns = [
        *(deposit(txn_id) for txn_id in range(1, 5)),
        deposit(5, doc_status="D"),
        deposit(7),
    ]
    add_file(stream_source.data_dir, "bank_txn", [current_txns[0], *current_txns[3:]])
    ledger = replace_host_tables(
        ledger, bank_txn=current_txns, claim=[claim(1, 100, doc_status="D")]
    )
    assert run_bank_feed(ledger, stream_source) == {
        1: ("send", 1),
        6: held,
    } | dict.fromkeys([2, 3, 4, 7], ("send", 2))
    assert index_by_key(ledger[BLOCKED_TABLE], "txn_id", "doc_status") == {5: "D"}


def test_correction_before_send_overrides_routing_decision(ledger_of):
    txns = [deposit(1), deposit(2, cp_name="Affiliate Co"), deposit(3)]
    ledger = ledger_of(bank_txn=txns, master_data=ORG_AND_KEYWORD)
    run_bank_feed(ledger, ledger.sources)
    ledger = replace_host_tables(
        ledger,
        bank_txn=[
            deposit(1, cp_name="Affiliate Co"),
            deposit(2),
            deposit(3, memo="rent"),
        ],
    )
    outcomes = index_by_key(
        send_routed(ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS),
        "txn_id",
        "decision",
        "outcome",
    )
    assert outcomes == {
        1: ("send", "excluded"),
        2: ("exclude", "sent"),
        3: ("send", "withdrawn"),
    }
    assert index_by_key(ledger["delivery_log"], "doc_id", "success") == {2: True}


def test_deposit_ingested_as_failed_is_routed_after_reset(spark, ledger_of):
    ledger = ledger_of(
        bank_txn=[deposit(txn_id, sync_status=2) for txn_id in (1, 2, 3)],
        master_data=ORG_AND_KEYWORD,
    )
    for run in (1, 2):
        feed.reset_failed(
            ledger, spark.sql(f"SELECT {run}L AS txn_id"), SAMPLE_SETTINGS
        )
        assert run_bank_feed(ledger, ledger.sources) == {
            txn_id: ("send", txn_id) for txn_id in range(1, run + 1)
        }


def test_stream_matches_batch_sweep_across_host_updates(spark, ledger_of, tmp_path):
    rng = random.Random(3)
    txn_ids = range(1, 121)
    cp_names = ["Acme", "Bolt", None, "affiliate co"]
    choices = {
        "memo": ["goods", "rent", None],
        "doc_status": "ACC",
        "org_id": [1, 1, 2],
        "cp_name": cp_names,
    }
    stream_ledger = ledger_of(
        master_data=ORG_AND_KEYWORD,
        claim_line=[claim_line(n, f"S{n}") for n in txn_ids],
    )
    stream_source = stream_ledger.sources
    for _ in range(3):
        txns = [
            deposit(n, **{name: rng.choice(values) for name, values in choices.items()})
            for n in txn_ids
        ]
        add_file(stream_source.data_dir, "bank_txn", txns)
        stream_ledger = replace_host_tables(
            stream_ledger,
            bank_txn=txns,
            claim=[claim(n, 100) for n in rng.sample(txn_ids, 30)],
        )
        run_bank_feed(stream_ledger, stream_source)
        send_routed(stream_ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)
        batch_ledger = Ledger(spark, stream_ledger.sources.data_dir, tmp_path / "swept")
        feed.sweep(batch_ledger, DRY_RUN_GATEWAY, SAMPLE_SETTINGS)

    statuses = index_by_key(batch_ledger["bank_txn"], "txn_id", *feed.STATUSES)
    assert index_by_key(stream_ledger["bank_txn"], "txn_id", *feed.STATUSES) == statuses
    assert set(statuses.values()) == {(0, 0), (1, 1), (3, 2)}
    sent_ids = sorted(row["doc_id"] for row in as_dicts(stream_ledger["delivery_log"]))
    assert sent_ids == [txn_id for txn_id in txn_ids if statuses[txn_id] == (1, 1)]
