"""Batch the open claims that appear to belong to the same deposit, and check whether their total covers it.

The batch key does not include the bank serial. Two deposits of the same amount from the same payer into the
same account therefore share a batch, which is the usual reason for a batch that is over-claimed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.clock import start_of_day
from ledgerflow.functions.money import (
    difference,
    zero_if_null,
    format_amount,
    total,
    is_within_tolerance,
)
from ledgerflow.functions.rules import any_of, first_match, holds
from ledgerflow.functions.text import non_blank
from ledgerflow.operators.joins import lookup, with_match_flag, salted_lookup
from ledgerflow.operators.ranking import first_values
from ledgerflow.operators.sizing import hint_shuffle_if_large
from ledgerflow.plans.claims.bank_info import COUNTERPARTY_COLUMNS
from ledgerflow.plans.codes import APPROVED, IN_REVIEW
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables

# The batch key combines columns from the claim header and from the claim's first line.
HEADER_KEY = ["received_amount", "payer_id", "org_id"]
LINE_KEY = ["account_id", "settle_type_id"]
BATCH_KEY = [*HEADER_KEY, *LINE_KEY]


def has_batch_key() -> Column:
    """Check that all batch key columns are non-null."""
    return ~any_of([F.isnull(name) for name in BATCH_KEY])


def batch_token() -> Column:
    """Format the batch key as a string such as 100.5|7|3|201|1, or return null if any key column is null."""
    return F.when(
        has_batch_key(), F.concat_ws("|", format_amount(BATCH_KEY[0]), *BATCH_KEY[1:])
    )


def with_early_flag(df: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Add an `early` flag that is true when the row's bank serial matches a transaction before the cutoff."""
    early_txns = tables["bank_txn"].filter(
        F.col("txn_ts") < start_of_day(settings.claim_cutoff)
    )
    return with_match_flag(
        df,
        hint_shuffle_if_large(early_txns, df),
        "bank_seq_no",
        "early",
        join=salted_lookup,
    )


def screen_claims(claims: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Add each claim's first-line values and a `verdict` on its eligibility for batching."""
    lines = (
        with_early_flag(tables["claim_line"], tables, settings)
        .withColumn("has_serial", non_blank("bank_seq_no"))
        .groupBy("claim_id")
        .agg(
            F.bool_or("early").alias("early"),
            *first_values(
                "line_id", *LINE_KEY, "has_serial", "bank_seq_no", COUNTERPARTY_COLUMNS
            ),
        )
    )
    converted = (
        get_claim_lineage(tables["receipt_line"])
        .select("claim_id")
        .distinct()
        .withColumn("converted", F.lit(True))
    )
    verdict = first_match(
        (F.isnull("has_serial"), "no_lines"),
        (~has_batch_key(), "null_key"),
        (~holds(_is_submitted()), "wrong_status"),
        (F.col("converted"), "converted"),
        (~F.col("has_serial"), "blank_serial"),
        (F.col("early"), "before_cutoff"),
        default="eligible",
    )
    lines = hint_shuffle_if_large(lines, claims)
    converted = hint_shuffle_if_large(converted, claims)
    return (
        claims.join(lines, "claim_id", "left")
        .join(converted, "claim_id", "left")
        .withColumn("verdict", verdict)
    )


def check_eligibility(tables: Tables, settings: Settings) -> DataFrame:
    """Return every claim with its eligibility verdict and batch token."""
    screened = screen_claims(tables["claim"], tables, settings)
    return screened.select("claim_id", "verdict", batch_token().alias("batch_token"))


def get_eligible_claims(tables: Tables, settings: Settings) -> DataFrame:
    """Return the open claims that are eligible for batching, with their first-line values."""
    return screen_claims(
        tables["claim"].filter(_is_submitted()), tables, settings
    ).filter("verdict = 'eligible'")


def aggregate_claims(
    claims: DataFrame, *extra_keys: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate claims by the batch key and `extra_keys`.

    Return the claim count (`claims`), null amount count (`unknown`), `known_total`, `lead_claim_id` and `extra_aggs`.
    """
    return claims.groupBy(*BATCH_KEY, *extra_keys).agg(
        F.count("*").alias("claims"),
        F.count_if(F.isnull("claimed_amount")).alias("unknown"),
        total("claimed_amount").alias("known_total"),
        F.min("claim_id").alias("lead_claim_id"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def is_balanced(tolerance: Decimal) -> Column:
    """Check whether an `aggregate_claims` row matches its deposit within tolerance. Any null amount fails the check."""
    return (F.col("unknown") == 0) & is_within_tolerance(
        "known_total", "received_amount", tolerance
    )


def is_balanced_without_claim(tolerance: Decimal) -> Column:
    """Check whether the batch would balance without this claim. Expects claims joined to their batch aggregates."""
    others_known = F.col("unknown") == F.isnull("claimed_amount").cast("int")
    others_total = F.col("known_total") - zero_if_null("claimed_amount")
    return (
        (F.col("claims") > 1)
        & others_known
        & is_within_tolerance(others_total, "received_amount", tolerance)
    )


def compute_batch_balance(tables: Tables, settings: Settings) -> DataFrame:
    """Return each batch with its total and state: balanced, short, over, or invalid if an amount is null."""
    state = first_match(
        (F.isnull("claimed_total"), "invalid"),
        (is_balanced(settings.tolerance), "balanced"),
        (F.col("difference") < 0, "short"),
        default="over",
    )
    return (
        aggregate_claims(get_eligible_claims(tables, settings))
        .withColumn(
            "claimed_total", F.when(F.col("unknown") == 0, F.col("known_total"))
        )
        .withColumn("difference", difference("claimed_total", "received_amount"))
        .select(
            *BATCH_KEY, "claims", "claimed_total", "difference", state.alias("state")
        )
    )


def find_key_collisions(tables: Tables, settings: Settings) -> DataFrame:
    """Find batches that span multiple deposits and count the deposits that would balance individually."""
    return (
        aggregate_claims(get_eligible_claims(tables, settings), "bank_seq_no")
        .groupBy(BATCH_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("claims", "unknown")),
            total("known_total").alias("known_total"),
            F.count("*").alias("serials"),
            F.count_if(is_balanced(settings.tolerance)).alias("balanced_serials"),
        )
        .filter("serials > 1")
        .select(
            *BATCH_KEY,
            "claims",
            "serials",
            is_balanced(settings.tolerance).alias("balanced"),
            "balanced_serials",
        )
    )


def find_blocking_claims(tables: Tables, settings: Settings) -> DataFrame:
    """Find claims whose removal alone would balance their batch. `alternatives` counts such claims per batch."""
    claims = materialize(
        get_eligible_claims(tables, settings).select(
            "claim_id", *BATCH_KEY, "claimed_amount"
        )
    )
    unbalanced = aggregate_claims(claims).filter(
        ~is_balanced(settings.tolerance) & (F.col("claims") > 1)
    )
    blocking = materialize(
        lookup(claims, unbalanced, BATCH_KEY, "inner")
        .filter(is_balanced_without_claim(settings.tolerance))
        .select("claim_id", "claimed_amount", "received_amount", "lead_claim_id")
    )
    return lookup(
        blocking,
        blocking.groupBy("lead_claim_id").agg(F.count("*").alias("alternatives")),
        "lead_claim_id",
    )


def _is_submitted() -> Column:
    return F.col("doc_status").isin(IN_REVIEW, APPROVED)
