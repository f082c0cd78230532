"""Queries over the user action feed, the input to the event-driven jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import last_values


def _filter_events(events: DataFrame, operation: str, id_column: str) -> DataFrame:
    return events.filter((F.col("operation") == operation) & F.isnotnull(id_column))


def get_bank_pushes(events: DataFrame) -> DataFrame:
    """Return manual push events for bank transactions."""
    return _filter_events(events, "bank_push", "txn_id")


def get_bill_notices(events: DataFrame) -> DataFrame:
    """Return manual payment confirmation events for bills."""
    return _filter_events(events, "bill_notice", "bill_id")


def get_order_submissions(events: DataFrame) -> DataFrame:
    """Return purchase order submission events."""
    return _filter_events(events, "order_submit", "po_id")


def claim_saves(events: DataFrame) -> DataFrame:
    """Return claim save events, each with a snapshot of the saved claim."""
    return _filter_events(events, "claim_save", "claim_id")


def get_latest_claim_saves(events: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each claim's most recently committed save."""
    return (
        claim_saves(events).groupBy("claim_id").agg(*last_values("event_id", columns))
    )


def latest_refusals(events: DataFrame) -> DataFrame:
    """Return the `refused_step` of each claim's latest save, which is null if the host rejected no step."""
    return get_latest_claim_saves(events, "refused_step")
