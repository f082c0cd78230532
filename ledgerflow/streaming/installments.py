"""Rebuild payment plans as order submissions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import zero_if_null, total
from ledgerflow.plans.events import get_order_submissions
from ledgerflow.plans.orders.installments import (
    ORDER_PLAN_TABLE,
    current_installments,
    write_new_plans,
)
from ledgerflow.sources.ledger import Dataset, Ledger
from ledgerflow.streaming.repeats import deduplicate_stream
from ledgerflow.streaming.runner import Changes, run_available_now

SUBMISSIONS_TABLE = "order_submission"


def rebuild_submitted_plans(
    ledger: Ledger, events: DataFrame, settings: Settings
) -> DataFrame:
    """Replace the plan of each order submitted in the stream; return all submitted orders."""

    def rebuild_plans(micro_batch: Dataset) -> Changes:
        return Changes(
            added={SUBMISSIONS_TABLE: micro_batch}
            | write_new_plans(ledger, ledger.read(micro_batch), settings)
        )

    submission_counts = (
        deduplicate_stream(
            get_order_submissions(events).select("event_id", "po_id"), "event_id"
        )
        .groupBy("po_id")
        .agg(
            F.count("*").alias("submissions"), F.max("event_id").alias("last_event_id")
        )
    )
    run_available_now(
        submission_counts, ledger, SUBMISSIONS_TABLE, rebuild_plans, key=["po_id"]
    )
    return submitted_orders(ledger)


def submitted_orders(ledger: Ledger) -> DataFrame:
    """Return each submitted order with its plan totals and a `rebuilt` flag."""
    totals = (total(name).alias(f"{name}_total") for name in ("ratio", "amount"))
    plans = (
        current_installments(ledger)
        .groupBy("po_id")
        .agg(F.count("*").alias("installments"), *totals)
    )
    rebuilt = (
        ledger[ORDER_PLAN_TABLE]
        .select("po_id")
        .distinct()
        .withColumn("rebuilt", F.lit(True))
    )
    return (
        ledger[SUBMISSIONS_TABLE]
        .join(ledger["purchase_order"], "po_id", "left_semi")
        .join(rebuilt, "po_id", "left")
        .join(plans, "po_id", "left")
        .withColumn("rebuilt", F.isnotnull("rebuilt"))
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("installments", "ratio_total", "amount_total")
            }
        )
    )
