"""Per-document call history and log archiving.

The log contains duplicate rows. Each function parses the bodies and selects only the columns it needs
before deduplicating, to avoid shuffling large payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.clock import start_of_month
from ledgerflow.functions.text import non_blank, empty_if_null
from ledgerflow.operators.delivery import UNPUBLISHED_CALLS
from ledgerflow.operators.ids import get_max_ids, with_new_ids
from ledgerflow.plans.calls.replies import accepted
from ledgerflow.sources.ledger import Ledger

_REPLY_COLUMNS = ["log_id", "created_ts", "http_status", "response"]


def call_order() -> Column:
    """Return a sort key that orders calls by event time rather than ingestion order."""
    return F.struct("created_ts", "log_id")


def document_key() -> Column:
    """Return `log_key`, or null if it is blank and therefore identifies no document."""
    return F.when(non_blank("log_key"), F.col("log_key")).alias("log_key")


def filter_keyed_calls(log: DataFrame, *channels: str) -> DataFrame:
    """Return the log rows on the given channels that have a non-blank document key."""
    return log.filter(F.col("channel").isin(*channels) & non_blank("log_key"))


def deduplicate_calls(log: DataFrame, *channels: str) -> DataFrame:
    """Return the distinct calls on the given channels with an `accepted` flag."""
    calls = log.filter(F.col("channel").isin(*channels)).withColumn(
        "accepted", accepted(*channels)
    )
    return calls.select(
        "log_id", "channel", document_key(), "created_ts", "accepted"
    ).distinct()


def aggregate_calls(log: DataFrame, *channels: str) -> DataFrame:
    """Return the number of `calls`, whether any was `accepted`, and `last_call_ts` per channel and document."""
    return (
        deduplicate_calls(filter_keyed_calls(log, *channels), *channels)
        .groupBy("channel", "log_key")
        .agg(
            F.count("*").alias("calls"),
            F.bool_or("accepted").alias("accepted"),
            F.max("created_ts").alias("last_call_ts"),
        )
    )


def get_first_acceptances(log: DataFrame, channel: str) -> DataFrame:
    """Return the `log_key` and earliest `accepted_ts` of each accepted document."""
    calls = filter_keyed_calls(log, channel).filter(accepted(channel))
    return calls.groupBy("log_key").agg(F.min("created_ts").alias("accepted_ts"))


def get_latest_calls(log: DataFrame) -> DataFrame:
    """Return the latest call and its reply per channel and key, with the number of `calls` and `first_call_ts`."""
    return _merge_summaries(
        _as_summaries(log.select("channel", "log_key", *_REPLY_COLUMNS).distinct())
    )


def publish_calls(ledger: Ledger) -> None:
    """Append unpublished job calls to `sync_log` so that they are visible to reports."""
    if UNPUBLISHED_CALLS not in ledger:
        return
    (max_id,) = get_max_ids(ledger["sync_log"], "log_id")
    calls = with_new_ids(
        ledger[UNPUBLISHED_CALLS],
        "log_id",
        max_id,
        key=["outbox_key", "created_ts", "attempt"],
    )
    ledger.commit(
        added=ledger.write_created("sync_log", calls), dropped=[UNPUBLISHED_CALLS]
    )


def compact_log(ledger: Ledger) -> DataFrame:
    """Append new calls to `call_archive`, partitioned by channel and month, then update and return `latest_call`."""
    new_calls = ledger["sync_log"].distinct()
    if "call_archive" in ledger:
        new_calls = new_calls.join(ledger["call_archive"], "log_id", "left_anti")
    archived = ledger.write(
        "call_archive",
        new_calls.withColumn("month", start_of_month("created_ts")),
        ["channel", "month"],
    )
    # Empty partition values are read back as null. The log has no null channels, so restore the empty string.
    calls = ledger.read(archived).withColumn("channel", empty_if_null("channel"))
    summaries = _as_summaries(calls.filter(F.isnotnull("log_key")))
    if "latest_call" in ledger:
        summaries = summaries.unionByName(ledger["latest_call"])
    latest = ledger.write("latest_call", _merge_summaries(summaries))
    ledger.commit(added={"call_archive": archived}, replaced={"latest_call": latest})
    return ledger["latest_call"]


def _as_summaries(calls: DataFrame) -> DataFrame:
    return calls.selectExpr(
        "channel",
        "log_key",
        "1L AS calls",
        "created_ts AS first_call_ts",
        *_REPLY_COLUMNS,
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return (
        summaries.groupBy("channel", "log_key")
        .agg(
            F.sum("calls").alias("calls"),
            F.min("first_call_ts").alias("first_call_ts"),
            F.max_by(F.struct(*_REPLY_COLUMNS), call_order()).alias("latest"),
        )
        .select("channel", "log_key", "calls", "first_call_ts", "latest.*")
    )
