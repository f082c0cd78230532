"""Convert each batch of claims that balances against its deposit into one approved receipt.

The header is written to `receipt` and the lines to `receipt_line` in the same commit: one lineage row and one
entry row per claim, plus one `rec` row for the total. Lineage rows mark a claim as converted, so the job is
idempotent: a rerun never converts a claim twice.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import AMOUNT_TYPE
from ledgerflow.operators.changes import nest_children
from ledgerflow.operators.ids import with_new_ids
from ledgerflow.operators.joins import drop_matching, semi_join, lookup
from ledgerflow.operators.sizing import hint_shuffle_if_large
from ledgerflow.plans.claims.bank_info import (
    COUNTERPARTY_COLUMNS,
    get_first_lines,
    with_synced_details,
)
from ledgerflow.plans.claims.batches import (
    BATCH_KEY,
    HEADER_KEY,
    LINE_KEY,
    is_balanced,
    get_eligible_claims,
    aggregate_claims,
)
from ledgerflow.plans.claims.saves import with_status_steps
from ledgerflow.plans.codes import APPROVED
from ledgerflow.plans.receipts.bank_fields import (
    bank_struct,
    fallback_bank,
    apply_bank_fields,
)
from ledgerflow.plans.receipts.corrections import RECEIPTS_TABLE, get_max_receipt_ids
from ledgerflow.plans.receipts.lineage import (
    CLAIM_SOURCE,
    SOURCE_SECTION,
    references_claim,
    get_claim_lineage,
)
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger


def convert_backlog(ledger: Ledger, settings: Settings) -> DataFrame:
    """Convert all balanced batches without modifying any claim, and return the new lineage rows."""
    return _converted_claims(
        *_convert_claims(
            ledger, get_eligible_claims(ledger, settings), settings, "backlog"
        )
    )


def process_saved_claims(
    ledger: Ledger, saved: DataFrame, settings: Settings, origin: str = "save"
) -> DataFrame:
    """Refresh and approve newly saved claims, convert their batches, and return the new receipts.

    `saved` contains `claim_id` and, optionally, `refused_step`, the step the host system rejected. Each claim is
    evaluated using its current status, allocation rows and lines. Receipts are tagged with `origin`.
    """
    approved = approve_saved_claims(ledger, saved)
    # Pre-filter claims and lines on the header columns of the batch key so small incremental runs stay cheap.
    related_claims = materialize(
        semi_join(ledger["claim"].drop("details"), approved, HEADER_KEY)
    )
    related_lines = semi_join(
        ledger["claim_line"], related_claims, "claim_id", unique=True
    )
    filtered_tables = ChainMap(
        {"claim": related_claims, "claim_line": related_lines}, ledger
    )
    batch_claims = semi_join(
        get_eligible_claims(filtered_tables, settings), approved, BATCH_KEY
    )
    receipts, lines = _convert_claims(ledger, batch_claims, settings, origin)
    receipts_with_claims = nest_children(
        receipts, get_claim_lineage(lines), "receipt_id", "claim_ids", F.col("claim_id")
    )
    return receipts_with_claims.select(
        "receipt_id", *BATCH_KEY, "claim_ids", "amount", "doc_status"
    )


def convert_groups(
    ledger: Ledger, grouped: DataFrame, settings: Settings, origin: str = "group"
) -> DataFrame:
    """Convert claims that were grouped upstream, and return the new lineage rows.

    `grouped` contains each claim's ID, batch key, `claimed_amount` and `group_id`. Counterparty columns are optional
    and default to those on the claim's first line. A group is skipped if it does not balance or if any of its claims
    is already converted. Receipts are tagged with `origin` and `group_id`.
    """
    if not set(COUNTERPARTY_COLUMNS) <= set(grouped.columns):
        grouped = grouped.join(
            get_first_lines(ledger["claim_line"]).select(
                "claim_id", *COUNTERPARTY_COLUMNS
            ),
            "claim_id",
            "left",
        )
    unconverted_claims = exclude_converted_groups(
        grouped.filter(F.isnotnull("group_id")), ledger["receipt_line"]
    )
    return _converted_claims(
        *_convert_claims(ledger, unconverted_claims, settings, origin)
    )


def exclude_converted_groups(grouped: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Filter out every group that contains an already converted claim."""
    return drop_matching(
        grouped,
        semi_join(grouped, get_claim_lineage(receipt_lines), "claim_id"),
        "group_id",
    )


def approve_saved_claims(ledger: Ledger, saved: DataFrame) -> DataFrame:
    """Update each saved claim's status, refresh its details from its first line, and return it with its batch key."""
    refused_step = (
        F.col("refused_step")
        if "refused_step" in saved.columns
        else F.lit(None).cast("string")
    )
    saves = saved.select("claim_id", refused_step.alias("refused_step")).dropDuplicates(
        ["claim_id"]
    )
    lines = semi_join(ledger["claim_line"], saves, "claim_id", unique=True)
    updated_claims = with_status_steps(
        with_synced_details(ledger.as_stored("claim").join(saves, "claim_id"), lines)
    )
    batch_key = [*HEADER_KEY, *(f"first_line.{name}" for name in LINE_KEY)]
    update_exprs = ["new_status AS doc_status", "synced_details AS details"]
    approved = materialize(
        updated_claims.selectExpr("claim_id", *batch_key, *update_exprs)
    )
    ledger.commit(
        added=ledger.write_update(
            "claim", approved.select("claim_id", "doc_status", "details")
        )
    )
    return approved


def _converted_claims(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    totals = receipts.selectExpr(
        "receipt_id", "lead_claim_id", "amount AS receipt_amount"
    )
    return lookup(lines.filter(references_claim()), totals, "receipt_id").selectExpr(
        "src_id AS claim_id",
        "receipt_id",
        "lead_claim_id",
        "amount",
        "receipt_amount",
        "account_id",
        *COUNTERPARTY_COLUMNS,
    )


def _convert_claims(
    ledger: Ledger, claims: DataFrame, settings: Settings, origin: str
) -> tuple[DataFrame, DataFrame]:
    """Commit one receipt per balanced batch (split by `group_id` if present) and return the new headers and lines."""
    split_by = ["group_id"] if "group_id" in claims.columns else []
    key_cols = [*BATCH_KEY, *split_by]
    claims = materialize(
        claims.select("claim_id", *key_cols, "claimed_amount", bank_struct())
    )
    max_receipt_id, max_line_id = get_max_receipt_ids(ledger)
    receipt_date = F.lit(settings.run_time.date()).alias("receipt_date")
    balanced_batches = aggregate_claims(claims, *split_by, bank=fallback_bank()).filter(
        is_balanced(settings.tolerance)
    )
    batches_with_ids = with_new_ids(
        balanced_batches, "receipt_id", max_receipt_id, key="lead_claim_id"
    )
    receipts = materialize(batches_with_ids.withColumnRenamed("known_total", "amount"))
    header_cols = [
        "receipt_id",
        *BATCH_KEY,
        "lead_claim_id",
        "amount",
        receipt_date,
        F.lit(APPROVED).alias("doc_status"),
    ]
    group_id = (
        (F.col("group_id") if split_by else F.lit(None))
        .cast("bigint")
        .alias("group_id")
    )
    staged_headers = ledger.write(
        RECEIPTS_TABLE,
        receipts.select(*header_cols, F.lit(origin).alias("origin"), group_id),
    )
    receipt_claims = lookup(
        claims,
        hint_shuffle_if_large(receipts, claims).select(*key_cols, "receipt_id"),
        key_cols,
        "inner",
    )
    staged_lines = ledger.write_created(
        "receipt_line",
        _build_receipt_lines(receipts, receipt_claims, max_line_id).select(
            "*", receipt_date
        ),
    )
    ledger.commit(added={RECEIPTS_TABLE: staged_headers} | staged_lines)
    return ledger.read(staged_headers), ledger.read(*staged_lines.values())


def _build_receipt_lines(
    receipts: DataFrame, receipt_claims: DataFrame, max_line_id: int
) -> DataFrame:
    per_claim = receipt_claims.select(
        "receipt_id",
        F.explode(F.lit([SOURCE_SECTION, "entry"])).alias("section"),
        F.col("claim_id").alias("src_id"),
        F.col("claimed_amount").alias("amount"),
        "bank",
    )
    per_receipt = receipts.select(
        "receipt_id",
        F.lit("rec").alias("section"),
        F.col("amount").cast(AMOUNT_TYPE),
        "bank",
    )
    lines = per_claim.unionByName(per_receipt, allowMissingColumns=True)
    defaults = {
        "src_type": F.when(F.col("section") == SOURCE_SECTION, CLAIM_SOURCE),
        "account_id": F.lit(0),
        **dict.fromkeys(COUNTERPARTY_COLUMNS, F.lit("")),
    }
    lines_with_ids = with_new_ids(
        lines, "line_id", max_line_id, key=["receipt_id", "src_id", "section"]
    )
    return apply_bank_fields(lines_with_ids.withColumns(defaults))
