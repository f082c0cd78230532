"""Tests for saving, exporting, clustering and balancing claims."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow import SAMPLE_SETTINGS, Ledger
from ledgerflow.plans.claims import bank_info, batches, queries, saves
from tests.brute_force import groups_by_token, is_blank
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    claim,
    claim_line,
    claim_save,
    replace_host_tables,
    get_physical_plan,
    reopen_ledger,
    run_sql,
    crash_before_commit,
    read_table_rows,
    written_plans,
)


def test_detail_sync_is_idempotent(spark, odd_dir):
    ledger = Ledger.trial(spark, odd_dir)
    first = bank_info.sync_details(ledger)
    assert_same_rows(
        bank_info.sync_details(ledger), first.withColumn("changed", F.lit(False))
    )
    assert_same_rows(
        ledger["claim"].drop("details"), ledger.sources["claim"].drop("details")
    )


def test_detail_sync_skips_missing_fields_and_preserves_unknown_fields(ledger_of):
    ledger = ledger_of(
        claim=[claim(1, 100)],
        claim_line=[claim_line(1, cp_name="Acme", cp_bank="Bank")],
    )
    details = F.expr(
        "array(named_struct('detail_id', 7L, 'cp_name', 'stale', 'note', 'keep'))"
    )
    ledger.use_source("claim", ledger["claim"].withColumn("details", details))
    synced = bank_info.sync_details(ledger)
    assert index_by_key(synced, "detail_id", "cp_name", "cp_bank", "changed") == {
        7: ("Acme", None, True)
    }
    stored = index_by_key(ledger.as_stored("claim"), "claim_id", "details")
    assert stored == {1: [{"detail_id": 7, "cp_name": "Acme", "note": "keep"}]}


def test_detail_sync_joins_claims_only_once(spark, sample_dir):
    with written_plans() as plans:
        plans.append(get_physical_plan(queries.claim_detail_sync(spark, sample_dir)))
    assert len(re.findall(r"\(\d+\) \w+Join", "".join(plans))) == 1


@pytest.mark.parametrize(
    ("names", "shown", "edits"),
    [
        (
            [(1, "old"), (2, "other")],
            [(1, "Acme", True), (2, "other", False)],
            [(1, "old")],
        ),
        (
            [(1, "old"), (None, "other")],
            [(1, "Acme", True), (None, "other", False)],
            [(1, "old")],
        ),
        (
            [(1, "old"), (1, "Acme")],
            [(1, "Acme", True), (1, "Acme", False)],
            [(1, "old")],
        ),
        ([(1, "old"), (1, None)], [(1, "Acme", True)] * 2, [(1, "old"), (1, None)] * 2),
    ],
)
def test_detail_sync_handles_null_ids_duplicate_ids_and_empty_claims(
    ledger_of, names, shown, edits
):
    detail = {"account_id": 5, "settle_type_id": 1}
    claims = [
        claim(claim_id, 100, details=[{**detail, "cp_name": name}])
        for claim_id, name in names
    ]
    claims += [claim(3, 100, details=[]), claim(4, 100, details=None)]
    lines = [
        claim_line(claim_id, line_id=n, cp_name="Acme")
        for n, claim_id in enumerate([1, None, 3, 4])
    ]
    ledger = ledger_of(claim=claims, claim_line=lines)
    synced = bank_info.sync_details(ledger).select("claim_id", "cp_name", "changed")
    written = ledger["claim_edits"].selectExpr(
        "claim_id", "details.replaced[0].cp_name"
    )
    assert (Counter(synced.collect()), Counter(written.collect())) == (
        Counter(shown),
        Counter(edits),
    )


def test_subsequent_detail_sync_applies_edit_against_source_value(ledger_of):
    ledger = ledger_of(
        claim=[claim(1, 100, details=[None])],
        claim_line=[claim_line(1, cp_name="Acme")],
    )
    bank_info.sync_details(ledger)
    ledger = replace_host_tables(ledger, claim_line=[claim_line(1, cp_name="Apex")])
    assert index_by_key(
        bank_info.sync_details(ledger), "claim_id", "cp_name", "changed"
    ) == {1: ("Apex", True)}
    assert ledger["claim"].first().details[0].cp_name == "Apex"


def test_apply_saves_is_idempotent_and_preserves_other_columns(spark, odd_dir):
    ledger = Ledger.trial(spark, odd_dir)
    saves.apply_saves(ledger, ledger["doc_event"])
    headers = ledger["claim"]
    lines = ledger["claim_line"]
    saves.apply_saves(ledger, ledger["doc_event"])
    assert_same_rows(ledger["claim"], headers)
    assert_same_rows(ledger["claim_line"], lines)
    unchanged = ledger.sources["claim"].select(
        "claim_id", "created_ts", "doc_status", "details"
    )
    assert unchanged.exceptAll(headers.select(unchanged.columns)).isEmpty()


def test_apply_saves_commits_headers_and_lines_atomically(ledger_of):
    save = claim_save(1, 1, claim_id=1, share=70, serial="S2")
    ledger = ledger_of(
        claim=[claim(1, 60)], claim_line=[claim_line(1)], doc_event=[save]
    )
    with pytest.raises(Stopped):
        saves.apply_saves(
            crash_before_commit(ledger, "claim_line_replaced"), ledger["doc_event"]
        )
    assert index_by_key(
        reopen_ledger(ledger)["claim"], "claim_id", "claimed_amount"
    ) == {1: 60}


def test_flattened_export_matches_lines_of_existing_claims(spark, odd_dir):
    lines = queries.claim_document_export(spark, odd_dir).select(
        "claim_id", F.inline("bank_lines")
    )
    assert_same_rows(
        lines,
        run_sql(odd_dir, "SELECT * FROM claim_line SEMI JOIN claim USING (claim_id)"),
    )


def test_clusters_match_brute_force_connected_components(spark, data_dir):
    lines = read_table_rows(data_dir, "claim_line")
    edges = [
        (
            line["claim_id"],
            None if is_blank(line["bank_seq_no"]) else line["bank_seq_no"],
        )
        for line in lines
    ]
    clusters = queries.claim_serial_clusters(spark, data_dir)
    assert index_by_key(
        clusters, "claim_id", "cluster_id", "claims", "serials"
    ) == groups_by_token(edges)


def test_batch_states_and_blocking_claims(ledger_of):
    shares = {1: [60, 40.01], 2: [60, 39.98], 3: [60, 40, 40], 4: [100, None]}
    claims = [
        claim(payer * 10 + n, share, payer_id=payer)
        for payer in shares
        for n, share in enumerate(shares[payer])
    ]
    ledger = ledger_of(
        claim=claims, claim_line=[claim_line(row["claim_id"]) for row in claims]
    )
    states = index_by_key(
        batches.compute_batch_balance(ledger, SAMPLE_SETTINGS), "payer_id", "state"
    )
    assert states == {1: "balanced", 2: "short", 3: "over", 4: "invalid"}
    assert index_by_key(
        batches.find_blocking_claims(ledger, SAMPLE_SETTINGS),
        "claim_id",
        "alternatives",
    ) == {31: 2, 32: 2, 41: 1}
