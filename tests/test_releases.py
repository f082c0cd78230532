"""Tests for releasing claim batches in save order, checked against a sequential reference replay."""

import random
from operator import itemgetter

import pytest

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.plans.claims import queries, releases
from ledgerflow.plans.receipts.lineage import reconcile_receipt_amounts
from ledgerflow.streaming.claim_batches import convert_releases, release_claim_batches
from ledgerflow.streaming.queries import stream_claim_batches
from tests.brute_force import replay_saves
from tests.support import (
    as_dicts,
    assert_same_rows,
    index_by_key,
    claim_save,
    read_table_rows,
)

RELEASE_COLUMNS = [
    "claim_id",
    "run_id",
    "lead_claim_id",
    "claimed_amount",
    "batch_total",
]


def settle(ledger, **limits):
    saves = releases.get_latest_saves_per_run(
        releases.screen_saves(ledger["doc_event"], ledger, SAMPLE_SETTINGS)
    )
    return releases.apply_saves(saves, SAMPLE_SETTINGS.tolerance, **limits)


def test_stream_and_batch_replay_match_reference(spark, data_dir):
    released, summary = replay_saves(data_dir)
    assert released
    assert_same_rows(stream_claim_batches(spark, data_dir), released)
    assert_same_rows(queries.claim_batch_replay(spark, data_dir), summary)


def test_each_release_converts_to_one_valid_receipt_with_saved_claim_values(
    spark, data_dir
):
    ledger = Ledger.trial(spark, data_dir)
    released = replay_saves(data_dir)[0]
    release_claim_batches(ledger, ledger.sources.stream("doc_event"), SAMPLE_SETTINGS)
    converted = as_dicts(convert_releases(ledger, SAMPLE_SETTINGS))
    expected = index_by_key(released, "claim_id", "lead_claim_id", "batch_total")
    assert (
        index_by_key(converted, "claim_id", "lead_claim_id", "receipt_amount")
        == expected
    )
    assert ledger["receipt"].count() == len(set(expected.values()))

    run_ids = index_by_key(released, "claim_id", "run_id")
    events = read_table_rows(data_dir, "doc_event")
    saves = sorted(
        (row for row in events if row["operation"] == "claim_save"),
        key=itemgetter("run_id", "event_id"),
    )
    saves_at_release = {
        save["claim_id"]: save
        for save in saves
        if save["run_id"] <= run_ids.get(save["claim_id"], 0)
    }
    findings = index_by_key(
        reconcile_receipt_amounts(ledger, SAMPLE_SETTINGS), "receipt_id", "finding"
    )
    statuses = index_by_key(ledger["claim"], "claim_id", "doc_status")
    for row in converted:
        save = saves_at_release[row["claim_id"]]
        assert findings[row["receipt_id"]] == "ok"
        assert all(
            row[name] == (save["saved_lines"][0][name] or "")
            for name in ("cp_account", "cp_bank", "cp_name")
        )
        assert statuses[row["claim_id"]] in (
            "BC" if save["refused_step"] == "approve" else "C"
        )


@pytest.mark.parametrize(
    ("runs", "expected"), [((1, 2, 3, 4), (2, [])), ((1, 1, 1, 1), (0, [0, 1, 2, 3]))]
)
def test_run_order_determines_whether_equal_deposits_are_distinguished(
    ledger_of, runs, expected
):
    saves = [
        claim_save(i, run_id, i, share)
        for i, (run_id, share) in enumerate(zip(runs, (60, 40, 60, 40)))
    ]
    ledger = ledger_of(doc_event=saves)
    assert index_by_key(
        releases.replay(ledger, SAMPLE_SETTINGS),
        "payer_id",
        "releases",
        "open_claim_ids",
    ) == {1: expected}
    assert (
        sorted(
            index_by_key(ledger["replayed_open_claim"], "claim_id", "claimed_amount")
        )
        == expected[1]
    )


def test_claim_can_change_batch_only_before_release(ledger_of):
    saves = [
        claim_save(1, 1, claim_id=1, share=60),
        claim_save(2, 2, claim_id=1, share=60, payer_id=2),
        claim_save(3, 3, claim_id=2, share=40),
        claim_save(4, 4, claim_id=3, share=40, payer_id=2),
        claim_save(5, 5, claim_id=1, share=60),
    ]
    released_df, open_claims_df = settle(ledger_of(doc_event=saves))
    assert index_by_key(released_df, "claim_id", "run_id", "payer_id") == {
        1: (4, 2),
        3: (4, 2),
    }
    assert index_by_key(open_claims_df, "claim_id", "payer_id") == {2: 1}


def test_refused_save_withdraws_claim_and_can_release_remaining_claims(ledger_of):
    saves = [
        claim_save(1, 1, 1, 30),
        claim_save(2, 2, 2, 100),
        claim_save(3, 3, 1, 30, refused_step="submit"),
    ]
    assert index_by_key(
        settle(ledger_of(doc_event=saves)).released, "claim_id", "run_id"
    ) == {2: 3}


@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_replay_of_skewed_input_matches_reference(ledger_of, seed):
    rng = random.Random(seed)
    saves = [
        claim_save(
            event_id=i,
            run_id=i * 2 // 3,
            claim_id=rng.choice([0, *[rng.randrange(i // 2, i // 2 + 30)] * 5]),
            share=rng.choice([100, 100, 100, 50, 50, 50, 50, -50, None]),
            payer_id=rng.choice([None, *[1] * 8, *range(16)]),
            refused_step=rng.choice([None] * 9 + ["submit"]),
        )
        for i in range(400)
    ]
    ledger = ledger_of(doc_event=saves)
    expected, summary = replay_saves(ledger.sources.data_dir)
    released_df, open_claims_df = settle(ledger, saves_per_task=70)
    assert_same_rows(released_df.select(RELEASE_COLUMNS), expected)
    payer_by_open_claim = {
        claim_id: batch["payer_id"]
        for batch in summary
        for claim_id in batch["open_claim_ids"]
    }
    assert index_by_key(open_claims_df, "claim_id", "payer_id") == payer_by_open_claim


@pytest.mark.parametrize(
    ("share", "waves", "claims"), [(50, 4, 400), (60, 1, 0)], ids=["releasing", "stuck"]
)
def test_chunked_replay_is_incremental_and_stops_early_for_stuck_batch(
    ledger_of, monkeypatch, share, waves, claims
):
    original_replay_waves = releases._replay_waves
    row_counts = []

    def replay_and_count_rows(*args):
        for result_df in original_replay_waves(*args):
            row_counts.append(result_df.count())
            yield result_df

    monkeypatch.setattr(releases, "_replay_waves", replay_and_count_rows)
    ledger = ledger_of(doc_event=[claim_save(i, i, i, share) for i in range(400)])
    assert settle(ledger, saves_per_task=101).released.count() == claims
    assert len(row_counts) == waves and max(row_counts) <= 152
