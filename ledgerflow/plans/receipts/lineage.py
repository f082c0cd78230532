"""Lineage rows linking receipts to their source claims, and related consistency checks.

A lineage row marks a claim as converted and is the only guard against duplicate conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import difference, total, is_within_tolerance
from ledgerflow.functions.rules import first_match
from ledgerflow.operators.joins import lookup
from ledgerflow.sources.tables import Tables

SOURCE_SECTION = "source"
CLAIM_SOURCE = "CLAIM"


def references_claim() -> Column:
    """Return whether a receipt line's `src_id` references a claim. IDs are not unique across source types."""
    return (F.col("section") == SOURCE_SECTION) & (F.col("src_type") == CLAIM_SOURCE)


def get_claim_lineage(receipt_lines: DataFrame) -> DataFrame:
    """Return the claim lineage rows, with `src_id` renamed to `claim_id`."""
    lineage_rows = receipt_lines.filter(references_claim() & F.isnotnull("src_id"))
    return lineage_rows.selectExpr(
        "receipt_id", "src_id AS claim_id", "receipt_date", "amount"
    )


def find_duplicate_conversions(receipt_lines: DataFrame) -> DataFrame:
    """Return claims that appear on multiple receipts, with the amount booked on all but the first receipt."""
    return (
        _booked_amounts(receipt_lines)
        .filter("claim_id > 0")
        .groupBy("claim_id")
        .agg(
            F.sort_array(F.collect_list("receipt_id")).alias("receipt_ids"),
            F.min("receipt_id").alias("first_receipt_id"),
            difference(total("booked"), F.min_by("booked", "receipt_id")).alias(
                "excess_amount"
            ),
        )
        .filter(F.size("receipt_ids") > 1)
    )


def reconcile_receipt_amounts(tables: Tables, settings: Settings) -> DataFrame:
    """Reconcile each claim-based receipt against its source claims and report the first failed check, if any."""
    claims = tables["claim"].selectExpr(
        "claim_id", "claimed_amount", "received_amount", "true AS known"
    )
    finding = first_match(
        (F.col("known") < F.col("sources"), "missing_claim"),
        (
            (F.col("with_deposit") < F.col("sources"))
            | (F.col("deposit") != F.col("largest_deposit")),
            "mixed_deposits",
        ),
        (
            ~is_within_tolerance("booked_total", "claimed_total", settings.tolerance),
            "amount_differs",
        ),
        (
            ~is_within_tolerance("claimed_total", "deposit", settings.tolerance),
            "unbalanced",
        ),
        default="ok",
    )
    return (
        lookup(_booked_amounts(tables["receipt_line"]), claims, "claim_id")
        .groupBy("receipt_id")
        .agg(
            F.count("*").alias("sources"),
            total("booked").alias("booked_total"),
            total("claimed_amount").alias("claimed_total"),
            F.count("known").alias("known"),
            F.count("received_amount").alias("with_deposit"),
            F.min("received_amount").alias("deposit"),
            F.max("received_amount").alias("largest_deposit"),
        )
        .select(
            "receipt_id",
            "sources",
            "booked_total",
            "claimed_total",
            finding.alias("finding"),
        )
    )


def _booked_amounts(receipt_lines: DataFrame) -> DataFrame:
    return (
        get_claim_lineage(receipt_lines)
        .groupBy("receipt_id", "claim_id")
        .agg(total("amount").alias("booked"))
    )
