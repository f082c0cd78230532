"""Populate the account and counterparty of receipt lines from the receipt's source claims.

Each line takes these fields from the claim it references. A line with no matching claim falls back to the
receipt's claim with the lowest ID among those that have an account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.rules import first_match, holds
from ledgerflow.functions.text import empty_if_null, trim_whitespace
from ledgerflow.operators.joins import lookup
from ledgerflow.plans.claims.bank_info import COUNTERPARTY_COLUMNS, get_first_lines
from ledgerflow.plans.receipts.corrections import resolve_id_collisions
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import Tables


def bank_struct() -> Column:
    """Build the `bank` struct of fields a receipt inherits. Expects a claim joined to its first line."""
    return F.struct("claim_id", "account_id", *COUNTERPARTY_COLUMNS).alias("bank")


def fallback_bank() -> Column:
    """Aggregate a receipt's claims to the `bank` struct of the lowest `claim_id` that has an account."""
    return F.min_by(
        "bank", F.when(F.col("bank.account_id") > 0, F.col("bank.claim_id"))
    )


def apply_bank_fields(lines: DataFrame) -> DataFrame:
    """Copy each line's `bank` struct into its columns. An unset account is skipped; a null `bank` is a no-op."""
    bank = F.col("bank")
    updates = {
        name: F.when(bank.isNull(), F.col(name)).otherwise(empty_if_null(bank[name]))
        for name in COUNTERPARTY_COLUMNS
    }
    updates["account_id"] = F.when(
        bank["account_id"] > 0, bank["account_id"]
    ).otherwise(F.col("account_id"))
    return lines.withColumns(updates)


def fill_bank_fields(ledger: Ledger) -> DataFrame:
    """Update the bank fields of all receipt lines and return each line with its matched claim and match type."""
    resolve_id_collisions(ledger)
    bank_cols = ["account_id", *COUNTERPARTY_COLUMNS]
    current_lines = ledger["receipt_line"].withColumn("before", F.struct(*bank_cols))
    matched = _with_candidates(current_lines, _source_claims(ledger)).withColumn(
        "bank", F.coalesce("direct", "fallback")
    )
    matched_by = first_match(
        (F.isnotnull("direct"), "direct"),
        (F.isnotnull("fallback"), "fallback"),
        default="none",
    )
    is_changed = (F.struct(*bank_cols) != F.col("before")).alias("changed")
    output_cols = [
        "line_id",
        "receipt_id",
        matched_by.alias("matched_by"),
        "bank.claim_id",
        *bank_cols,
    ]
    filled = materialize(apply_bank_fields(matched).select(*output_cols, is_changed))
    ledger.commit(
        added=ledger.write_update(
            "receipt_line", filled.filter("changed").select("line_id", *bank_cols)
        )
    )
    return filled.drop("changed")


def find_fill_exceptions(tables: Tables) -> DataFrame:
    """Return bank field exceptions: source claims with missing bank data and lines with no direct claim match."""
    source_claims = _source_claims(tables)
    claim_exceptions = source_claims.filter(
        ~holds(F.col("bank.account_id") > 0)
    ).select(
        "receipt_id",
        F.when(F.isnull("bank"), "no_bank_info").otherwise("no_account"),
        "claim_id",
    )
    line_exceptions = (
        _with_candidates(tables["receipt_line"], source_claims)
        .filter(F.col("has_sources") & F.isnull("direct"))
        .select(
            "receipt_id",
            F.when(F.isnull("fallback"), "line_unmatched").otherwise("fallback_used"),
            "line_id",
        )
    )
    return claim_exceptions.union(line_exceptions).toDF(
        "receipt_id", "finding", "ref_id"
    )


def _source_claims(tables: Tables) -> DataFrame:
    """Return each receipt's distinct source claims with their `bank` struct, which is null if a claim has no lines."""
    receipt_claims = (
        get_claim_lineage(tables["receipt_line"])
        .filter("claim_id > 0")
        .select("receipt_id", "claim_id")
        .distinct()
    )
    bank_info = get_first_lines(tables["claim_line"]).select("claim_id", bank_struct())
    return materialize(lookup(receipt_claims, bank_info, "claim_id"))


def _with_candidates(lines: DataFrame, source_claims: DataFrame) -> DataFrame:
    """Add the bank fields of each line's referenced claim (`direct`) and of its receipt's `fallback` claim."""
    alt_src_id = trim_whitespace("alt_src_id")
    linked_claim_id = first_match(
        (F.col("src_id") > 0, F.col("src_id")),
        (alt_src_id.rlike(r"\A[+-]?[0-9]+\z"), alt_src_id.try_cast("bigint")),
    )
    direct = source_claims.selectExpr(
        "receipt_id", "claim_id AS link", "bank AS direct"
    )
    fallbacks = source_claims.groupBy("receipt_id").agg(
        fallback_bank().alias("fallback"), F.lit(True).alias("has_sources")
    )
    return lookup(
        lookup(
            lines.withColumn("link", linked_claim_id), direct, ["receipt_id", "link"]
        ),
        fallbacks,
        "receipt_id",
    )
