"""Reconcile deposits with their claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.clock import days_until
from ledgerflow.functions.money import (
    TOTAL_TYPE,
    difference,
    zero_if_null,
    total,
    is_within_tolerance,
)
from ledgerflow.functions.rules import explode_matches, first_match, holds
from ledgerflow.functions.text import non_blank
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.ranking import first_values, top_per_group
from ledgerflow.plans.bank.gates import deposits, is_approved, unclaimed
from ledgerflow.plans.claims.bank_info import get_first_lines
from ledgerflow.plans.codes import APPROVED, IN_REVIEW
from ledgerflow.plans.master import is_active, with_master
from ledgerflow.sources.tables import Tables

# Aging buckets and their inclusive upper bounds in days.
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90, "91-180": 180}


def compute_claim_coverage(tables: Tables, settings: Settings) -> DataFrame:
    """Compute the deposit amount covered by submitted claims and the amount still open for each bank serial."""
    claims = tables["claim"].filter(F.col("doc_status").isin(IN_REVIEW, APPROVED))
    claim_totals = (
        _with_cited_serial(claims, tables)
        .groupBy("bank_seq_no")
        .agg(
            F.count("*").alias("claims"), total("claimed_amount").alias("claimed_total")
        )
    )
    state = first_match(
        (F.col("claims") == 0, "unclaimed"),
        (
            is_within_tolerance("credit_amount", "claimed_total", settings.tolerance),
            "covered",
        ),
        (F.col("open_amount") > 0, "partly"),
        default="over",
    )
    return (
        _deduplicate_deposits(tables, "credit_amount")
        .join(claim_totals, "bank_seq_no", "left")
        .withColumns(
            {
                "claims": zero_if_null("claims"),
                "claimed_total": zero_if_null("claimed_total").cast(TOTAL_TYPE),
            }
        )
        .withColumn("open_amount", difference("credit_amount", "claimed_total"))
        .withColumn("state", state)
    )


def find_claim_mismatches(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per mismatch between a claim and the deposit referenced by its first line."""
    unique_deposits = _deduplicate_deposits(
        tables, "credit_amount", "org_id", "payer_id"
    ).withColumnsRenamed({"org_id": "deposit_org_id", "payer_id": "deposit_payer_id"})
    has_deposit = F.isnotnull("txn_id")
    problem = explode_matches(
        (~has_deposit, "unknown_serial"),
        (
            has_deposit
            & ~holds(
                is_within_tolerance(
                    "received_amount", "credit_amount", settings.tolerance
                )
            ),
            "amount",
        ),
        *(
            (
                F.expr(
                    f"{party}_id > 0 AND deposit_{party}_id > 0 AND {party}_id <> deposit_{party}_id"
                ),
                party,
            )
            for party in ("org", "payer")
        ),
    )
    joined = lookup(
        _with_cited_serial(tables["claim"], tables), unique_deposits, "bank_seq_no"
    )
    return joined.select("claim_id", problem.alias("problem"), "txn_id")


def compute_unclaimed_aging(tables: Tables, settings: Settings) -> DataFrame:
    """Aggregate approved, unclaimed deposits by organisation, currency and age, with each bucket's share of the amount."""
    age_days = days_until("txn_ts", settings.run_time.date())
    bucket = first_match(
        (age_days.isNull(), "unknown"),
        *((age_days <= max_days, name) for name, max_days in AGE_BUCKETS.items()),
        default="over_180",
    )
    total_amount = F.sum("amount").over(Window.partitionBy("org_id", "currency"))
    return (
        unclaimed(deposits(tables).filter(is_approved()), tables)
        .groupBy("org_id", "currency", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("deposits"),
            total("credit_amount").alias("amount"),
            F.min("txn_ts").alias("oldest_ts"),
        )
        .withColumn(
            "share", F.col("amount").cast("double") / total_amount.cast("double")
        )
    )


def find_largest_unclaimed(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return the `top_n` largest approved, unclaimed deposits per active organisation and currency."""
    approved = with_master(
        deposits(tables).filter(is_approved()), tables, "org", org_active=is_active()
    )
    unclaimed_deposits = unclaimed(approved.filter("org_active"), tables)
    largest = top_per_group(
        unclaimed_deposits,
        ["org_id", "currency"],
        [F.desc("credit_amount"), "txn_id"],
        top_n,
    )
    return largest.select(
        "org_id", "currency", "position", "txn_id", "credit_amount", "txn_ts", "cp_name"
    )


def _deduplicate_deposits(tables: Tables, *columns: str) -> DataFrame:
    """Keep the first deposit per bank serial, so that re-imported lines are counted once."""
    return (
        deposits(tables)
        .filter(non_blank("bank_seq_no"))
        .groupBy("bank_seq_no")
        .agg(
            F.min("txn_id").alias("txn_id"),
            F.count("*").alias("imports"),
            *first_values("txn_id", *columns),
        )
    )


def _with_cited_serial(claims: DataFrame, tables: Tables) -> DataFrame:
    serials = (
        get_first_lines(tables["claim_line"])
        .select("claim_id", "bank_seq_no")
        .filter(non_blank("bank_seq_no"))
    )
    return claims.join(serials, "claim_id")
