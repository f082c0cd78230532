"""Reprocess saved claims that the host has changed, and detect claims withdrawn after booking.

The job stores a digest of each claim after processing. A saved claim is due when its stored digest is missing or
outdated. The digest includes the job's own edits, so the host applying those edits does not count as a change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import holds
from ledgerflow.operators.changes import count_changed_entries
from ledgerflow.operators.joins import drop_matching, semi_join, lookup, with_match_flag
from ledgerflow.plans.claims.bank_info import with_synced_details
from ledgerflow.plans.claims.batches import HEADER_KEY
from ledgerflow.plans.codes import APPROVED, IN_REVIEW, RE_REVIEW
from ledgerflow.plans.receipts.conversion import process_saved_claims
from ledgerflow.plans.receipts.corrections import RECEIPTS_TABLE
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import Tables

PROCESSED_TABLE = "processed_claim"
BOOKED_TABLE = "reconciled_receipt"
WITHDRAWN_TABLE = "withdrawn_claim"
ORIGIN = "reconciliation"
_RUN_COUNT_KEY = "claim_reconciliations"


def reconcile_claims(
    ledger: Ledger,
    source_overrides: Mapping[str, DataFrame],
    saved_claims: DataFrame,
    settings: Settings,
) -> None:
    """Load the host's current state, then refresh, approve and convert the saved claims that are new or changed.

    `source_overrides` holds source tables from outside the ledger's data folder. `saved_claims` holds claim ids
    and, optionally, their `refused_step`. Claims that the host has sent back for review are skipped until their
    status changes. Receipts are never reversed: claims withdrawn after booking are listed in `withdrawn_claim`.
    """
    for name, df in source_overrides.items():
        ledger.use_source(name, df)
    ledger.retire_changes("claim", "claim_line")
    fingerprints = _fingerprint_claims(ledger, saved_claims).filter(
        ~holds(F.col("doc_status") == RE_REVIEW)
    )
    if PROCESSED_TABLE in ledger:
        fingerprints = fingerprints.join(
            ledger[PROCESSED_TABLE], ["claim_id", "digest"], "left_anti"
        )
    due_claims = materialize(
        semi_join(saved_claims, fingerprints, "claim_id", unique=True)
    )
    if PROCESSED_TABLE not in ledger or not due_claims.isEmpty():
        _process_due_claims(ledger, due_claims, settings)
    ledger.store(**{WITHDRAWN_TABLE: find_withdrawn_claims(ledger)})


def find_withdrawn_claims(tables: Tables) -> DataFrame:
    """Find claims on job-created receipts where the claim was deleted or is no longer in review or approved."""
    booked = semi_join(
        get_claim_lineage(tables["receipt_line"]),
        tables[RECEIPTS_TABLE],
        "receipt_id",
        unique=True,
    )
    with_status = lookup(
        booked, tables["claim"].select("claim_id", "doc_status"), "claim_id"
    )
    return with_status.filter(~holds(F.col("doc_status").isin(IN_REVIEW, APPROVED)))


def build_reconciliation_report(ledger: Ledger) -> DataFrame:
    """Report each claim's current state, stale allocation row count, booking run and conflict flag."""
    lines = ledger["claim_line"]
    line_counts = lines.groupBy("claim_id").agg(F.count("*").alias("line_count"))
    receipts = ledger[BOOKED_TABLE].join(
        ledger[RECEIPTS_TABLE].selectExpr("receipt_id", "amount AS receipt_amount"),
        "receipt_id",
    )
    booked = lookup(
        get_claim_lineage(ledger["receipt_line"]), receipts, "receipt_id", "inner"
    )
    booked = with_match_flag(booked, ledger[WITHDRAWN_TABLE], "claim_id", "conflict")
    claims = with_synced_details(ledger["claim"], lines).join(
        line_counts, "claim_id", "left"
    )
    return claims.join(booked, "claim_id", "left").select(
        "claim_id",
        "doc_status",
        zero_if_null("line_count").alias("line_count"),
        zero_if_null(F.array_size("details")).cast("bigint").alias("detail_count"),
        count_changed_entries("details", "synced_details").alias("stale_details"),
        F.col("run").alias("converted_in"),
        "receipt_amount",
        holds("conflict").alias("conflict"),
    )


def _process_due_claims(
    ledger: Ledger, due_claims: DataFrame, settings: Settings
) -> None:
    """Process the claims. They stay due until the final commit, so a restart resumes with the same run number."""
    process_saved_claims(ledger, due_claims, settings, ORIGIN)
    run_number = ledger.marks.get(_RUN_COUNT_KEY, 0) + 1
    receipts = (
        ledger[RECEIPTS_TABLE]
        .filter(F.col("origin") == ORIGIN)
        .select("receipt_id", F.lit(run_number).alias("run"))
    )
    if BOOKED_TABLE in ledger:
        receipts = drop_matching(
            receipts, ledger[BOOKED_TABLE], "receipt_id", unique=True
        )
    processed = ledger.write(
        PROCESSED_TABLE,
        _fingerprint_claims(ledger, due_claims).drop("doc_status"),
        key=["claim_id"],
    )
    ledger.commit(
        added={
            PROCESSED_TABLE: processed,
            BOOKED_TABLE: ledger.write(BOOKED_TABLE, receipts),
        },
        marks={_RUN_COUNT_KEY: run_number},
    )


def _fingerprint_claims(tables: Tables, claim_ids: DataFrame) -> DataFrame:
    """Return each claim's status and a `digest` of all other values that determine its batch and bank fields."""
    lines = semi_join(tables["claim_line"], claim_ids, "claim_id")
    lines = lines.groupBy("claim_id").agg(
        F.bit_xor(F.xxhash64(F.to_json(F.struct(*lines.columns)))).alias("lines")
    )
    digest = F.xxhash64(
        F.to_json(F.struct(*HEADER_KEY, "claimed_amount", "details", "lines"))
    )
    claims = semi_join(tables["claim"], claim_ids, "claim_id").join(
        lines, "claim_id", "left"
    )
    return claims.select("claim_id", "doc_status", digest.alias("digest"))
