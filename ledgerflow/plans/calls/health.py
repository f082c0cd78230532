"""Workflow system health: daily metrics and outage detection.

The windows run over daily or hourly aggregates, so their size depends on the time range, not the call volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.clock import to_calendar_date, start_of_hour
from ledgerflow.operators.joins import lookup
from ledgerflow.plans.calls.history import deduplicate_calls
from ledgerflow.plans.codes import COLLECTION, WORKFLOW
from ledgerflow.sources.files import materialize


def build_daily_summary(log: DataFrame) -> DataFrame:
    """Count calls, failures, documents and retries per channel and day, with a rolling seven-day failure rate."""
    document_stats = (
        deduplicate_calls(log, COLLECTION, WORKFLOW)
        .groupBy("channel", "log_key", to_calendar_date("created_ts").alias("day"))
        .agg(F.count("*").alias("calls"), F.count_if("accepted").alias("accepted"))
        .withColumn(
            "first_day",
            F.col("day") == F.min("day").over(Window.partitionBy("channel", "log_key")),
        )
    )
    retries = F.when(
        F.isnotnull("log_key"), F.col("calls") - F.col("first_day").cast("int")
    ).otherwise(0)
    rolling_window = (
        Window.partitionBy("channel").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return (
        document_stats.groupBy("channel", "day")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("accepted").alias("accepted"),
            F.sum(F.col("calls") - F.col("accepted")).alias("failed"),
            F.count("log_key").alias("log_keys"),
            F.sum(retries).alias("retries"),
        )
        .withColumn(
            "failure_rate_7d",
            F.sum("failed").over(rolling_window) / F.sum("calls").over(rolling_window),
        )
    )


def find_outage_windows(
    log: DataFrame, min_calls: int = 3, min_failure_pct: int = 90
) -> DataFrame:
    """Find runs of consecutive hours with a high failure rate, and count affected and later recovered documents."""
    document_stats = materialize(
        deduplicate_calls(log, COLLECTION, WORKFLOW)
        .groupBy("channel", "log_key", start_of_hour("created_ts").alias("hour"))
        .agg(
            F.count("*").alias("calls"), F.count_if(~F.col("accepted")).alias("failed")
        )
    )
    hour_end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    channel_window = Window.partitionBy("channel").orderBy("hour")
    is_outage_start = ~F.col("hour").eqNullSafe(F.lag(hour_end).over(channel_window))
    outage_window = Window.partitionBy("channel", "start_ts")
    outage_hours = (
        document_stats.groupBy("channel", "hour")
        .agg(F.sum("calls").alias("calls"), F.sum("failed").alias("failed"))
        .filter(
            (F.col("calls") >= min_calls)
            & (F.col("failed") * 100 >= F.col("calls") * min_failure_pct)
        )
        .withColumn("start_ts", F.when(is_outage_start, F.col("hour")))
        .withColumn("start_ts", F.max("start_ts").over(channel_window))
        .select(
            "channel",
            "hour",
            "start_ts",
            F.max(hour_end).over(outage_window).alias("end_ts"),
        )
    )
    # Outages end on the hour, so hourly granularity is enough to tell whether the last accepted call came later.
    last_accepted = (
        document_stats.filter("failed < calls")
        .groupBy("channel", "log_key")
        .agg(F.max("hour").alias("accepted_hour"))
    )
    outage_documents = (
        lookup(document_stats, outage_hours, ["channel", "hour"], "inner")
        .groupBy("channel", "start_ts", "end_ts", "log_key")
        .agg(F.sum("calls").alias("calls"), F.sum("failed").alias("failed"))
    )
    is_affected = F.isnotnull("log_key") & (F.col("failed") > 0)
    return (
        lookup(outage_documents, last_accepted, ["channel", "log_key"])
        .groupBy("channel", "start_ts", "end_ts")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("failed").alias("failed"),
            F.count_if(is_affected).alias("documents"),
            F.count_if(is_affected & (F.col("accepted_hour") >= F.col("end_ts"))).alias(
                "recovered"
            ),
        )
    )
