"""Trace each deposit through delivery and claiming to its receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.clock import to_calendar_date, seconds_between
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import first_match
from ledgerflow.functions.text import non_blank
from ledgerflow.operators.joins import drop_matching, lookup
from ledgerflow.plans.bank.gates import deposits
from ledgerflow.plans.calls.history import get_first_acceptances
from ledgerflow.plans.codes import COLLECTION
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables

DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def trace_deposits(tables: Tables) -> DataFrame:
    """Return each deposit with its furthest `stage` and the time it first reached each stage."""
    stage = first_match(
        (F.col("receipts") > 0, "receipted"),
        (F.col("claims") > 0, "claimed"),
        (F.isnotnull("accepted_ts"), "sent"),
        default="new",
    )
    return lookup(
        _with_acceptance(tables, "left"), _progress_by_serial(tables), "bank_seq_no"
    ).select(
        "txn_id",
        stage.alias("stage"),
        F.col("accepted_ts").alias("sent_ts"),
        zero_if_null("claims").alias("claims"),
        "first_claim_ts",
        zero_if_null("receipts").alias("receipts"),
        "first_receipt_date",
        F.datediff("first_receipt_date", to_calendar_date("txn_ts")).alias(
            "days_to_receipt"
        ),
    )


def estimate_delay_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Estimate acceptance delay quantiles in seconds per organisation, with relative rank error up to 1/`accuracy`."""
    accepted_deposits = _with_acceptance(tables, "inner").filter(F.isnotnull("txn_ts"))
    quantiles = F.percentile_approx("delay", list(DELAY_QUANTILES.values()), accuracy)
    return (
        accepted_deposits.withColumn("delay", seconds_between("txn_ts", "accepted_ts"))
        .groupBy("org_id")
        .agg(
            F.count("*").alias("deposits"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max("delay").alias("max_seconds"),
        )
    )


def _with_acceptance(tables: Tables, how: str) -> DataFrame:
    acceptances = get_first_acceptances(
        tables["sync_log"], COLLECTION
    ).withColumnRenamed("log_key", "bill_no")
    return lookup(deposits(tables), acceptances, "bill_no", how)


def _progress_by_serial(tables: Tables) -> DataFrame:
    """Return distinct claim and receipt counts per bank serial, with the earliest claim time and receipt date.

    Joining every receipt to every serial would cause a row explosion for a claim with very many of both.
    Instead, each serial uses the precomputed count of its main claim (the one with the most receipts) and
    joins only the receipts of its other claims to count the additional ones.
    """
    min_receipt_date = F.min("receipt_date").alias("receipt_date")
    bookings = materialize(
        get_claim_lineage(tables["receipt_line"])
        .groupBy("claim_id", "receipt_id")
        .agg(min_receipt_date)
    )
    receipt_stats = bookings.groupBy("claim_id").agg(
        F.count("*").alias("receipts"), min_receipt_date
    )
    claims = (
        tables["claim"]
        .select("claim_id", "created_ts")
        .join(receipt_stats, "claim_id", "left")
    )
    serial_claims = (
        tables["claim_line"]
        .filter(non_blank("bank_seq_no"))
        .select("bank_seq_no", "claim_id")
        .distinct()
    )
    serial_claims = materialize(lookup(serial_claims, claims, "claim_id", "inner"))
    serial_stats = materialize(
        serial_claims.groupBy("bank_seq_no").agg(
            F.count("*").alias("claims"),
            F.min("created_ts").alias("first_claim_ts"),
            F.min("receipt_date").alias("first_receipt_date"),
            F.max("receipts").alias("main_receipts"),
            F.max_by("claim_id", "receipts").alias("main_claim_id"),
        )
    )
    main_claims = serial_stats.select("bank_seq_no", "main_claim_id")
    other_claims = lookup(
        serial_claims.filter("receipts > 0"), main_claims, "bank_seq_no"
    ).filter("claim_id <> main_claim_id")
    other_receipts = lookup(
        other_claims, bookings.select("claim_id", "receipt_id"), "claim_id", "inner"
    )
    main_receipts = bookings.selectExpr("claim_id AS main_claim_id", "receipt_id")
    extra_counts = (
        drop_matching(
            other_receipts, main_receipts, ["main_claim_id", "receipt_id"], unique=True
        )
        .groupBy("bank_seq_no")
        .agg(F.count_distinct("receipt_id").alias("added"))
    )
    return serial_stats.join(extra_counts, "bank_seq_no", "left").withColumn(
        "receipts", F.col("main_receipts") + zero_if_null("added")
    )
