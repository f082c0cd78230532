"""Streaming aggregations over the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.clock import start_of_hour
from ledgerflow.plans.calls.history import filter_keyed_calls
from ledgerflow.plans.calls.replies import accepted
from ledgerflow.plans.codes import COLLECTION, FAILED, SYNCED, WORKFLOW
from ledgerflow.sources.ledger import Ledger
from ledgerflow.streaming.repeats import deduplicate_stream
from ledgerflow.streaming.runner import run_available_now


def track_notice_status(ledger: Ledger, log_df: DataFrame) -> DataFrame:
    """Update and return `notice_status`: a workflow is synced once any call is accepted, and failed until then."""
    statuses = (
        _deduplicate_calls(filter_keyed_calls(log_df, WORKFLOW), WORKFLOW)
        .groupBy(F.col("log_key").alias("workflow_id"))
        .agg(
            F.when(F.bool_or("accepted"), SYNCED)
            .otherwise(FAILED)
            .alias("notify_status"),
            F.count("*").alias("calls"),
            F.min(F.when(F.col("accepted"), F.col("created_ts"))).alias("accepted_ts"),
            F.max("created_ts").alias("last_call_ts"),
        )
    )
    run_available_now(statuses, ledger, "notice_status", key=["workflow_id"])
    return ledger["notice_status"]


def track_delivery_health(ledger: Ledger, log_df: DataFrame) -> DataFrame:
    """Update and return `delivery_health`: call and failure counts per channel and hour, including late data."""
    hourly_metrics = (
        _deduplicate_calls(log_df, COLLECTION, WORKFLOW)
        .groupBy("channel", start_of_hour("created_ts").alias("hour_ts"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~F.col("accepted")).alias("failed"),
            F.count_if(F.isnull("http_status")).alias("unanswered"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("calls"))
    )
    run_available_now(
        hourly_metrics, ledger, "delivery_health", key=["channel", "hour_ts"]
    )
    return ledger["delivery_health"]


def _deduplicate_calls(log_df: DataFrame, *channels: str) -> DataFrame:
    """Deduplicate the channels' calls by `log_id`, parsing responses first to avoid shuffling their bodies."""
    calls = log_df.filter(F.col("channel").isin(*channels)).withColumn(
        "accepted", accepted(*channels)
    )
    call_metadata = calls.select(
        "log_id", "channel", "log_key", "created_ts", "http_status", "accepted"
    )
    return deduplicate_stream(call_metadata, "log_id")
