"""Classify raw replies as successes or failures. The expressions read the `http_status` and `response` columns."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.json_bodies import has_key, parse_json_object, get_json_text
from ledgerflow.functions.rules import decode, first_match, holds
from ledgerflow.functions.text import isin_ignore_case
from ledgerflow.plans.codes import COLLECTION, WORKFLOW

# Case-insensitive `code` and `status` values that mean the workflow system accepted a deposit.
ACCEPTING_CODES = ("200", "success")
ACCEPTING_STATUSES = ("1", "success")


def collection_verdict() -> Column:
    """Classify a deposit reply into a struct of the JSON key used (`decided_by`) and an `accepted` flag.

    If present, the `code` key takes precedence, even when it is null and `status` indicates success.
    """

    def classify(reply: Column) -> Column:
        decided_by = first_match(
            (reply.isNull(), "bad_json"),
            (has_key(reply, "$.code"), "code"),
            (has_key(reply, "$.status"), "status"),
            default="no_key",
        )
        return F.struct(
            decided_by.alias("decided_by"), _accepts_deposit(reply).alias("accepted")
        )

    return parse_json_object("response", classify)


def collection_accepted() -> Column:
    """Return whether the reply accepts a deposit, ignoring the HTTP status. Never null."""
    return parse_json_object("response", _accepts_deposit)


def _accepts_deposit(reply: Column) -> Column:
    code_ok = isin_ignore_case(get_json_text(reply, "$.code"), ACCEPTING_CODES)
    status_ok = isin_ignore_case(get_json_text(reply, "$.status"), ACCEPTING_STATUSES)
    return F.when(has_key(reply, "$.code"), code_ok).otherwise(status_ok)


def workflow_verdict() -> Column:
    """Classify the reply to a paid-bill notice as http_error, bad_json, missing_code, business_error or ok."""

    def classify(reply: Column) -> Column:
        return first_match(
            (reply.isNull(), "bad_json"),
            (~has_key(reply, "$.code"), "missing_code"),
            (get_json_text(reply, "$.code") == "200", "ok"),
            default="business_error",
        )

    return F.when(
        F.col("http_status").between(200, 299), parse_json_object("response", classify)
    ).otherwise("http_error")


def was_readable(verdict: Column) -> Column:
    """Return whether a notice is logged as successful: any 2xx JSON reply counts, even one that reports an error."""
    return ~verdict.isin("http_error", "bad_json")


def accepted(*channels: str) -> Column:
    """Return whether a call on one of the given channels was accepted, using that channel's rule. Never null."""
    rules = {
        COLLECTION: collection_accepted,
        WORKFLOW: lambda: workflow_verdict() == "ok",
    }
    return holds(decode("channel", {channel: rules[channel]() for channel in channels}))


def classify_collection_calls(log: DataFrame) -> DataFrame:
    """Return each logged deposit call with its `accepted` flag and the JSON key that determined it."""
    calls = log.filter(F.col("channel") == COLLECTION).withColumn(
        "verdict", collection_verdict()
    )
    return calls.select("log_id", "log_key", "verdict.*").distinct()


def classify_workflow_calls(log: DataFrame) -> DataFrame:
    """Return each logged notice with its verdict, actual success (`ok`) and success as logged (`logged_success`)."""
    calls = log.filter(F.col("channel") == WORKFLOW).select(
        "log_id", "log_key", workflow_verdict().alias("verdict")
    )
    verdict = F.col("verdict")
    return calls.distinct().withColumns(
        {"ok": verdict == "ok", "logged_success": was_readable(verdict)}
    )


def is_acceptance(channel: str, http_status: int | None, response: str | None) -> bool:
    """Apply the `accepted` rules to a single reply in Python, so a task can decide immediately whether to retry."""
    try:
        reply = json.loads(response or "", parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return False
    if not isinstance(reply, dict):
        return False
    if channel == WORKFLOW:
        return http_status in range(200, 300) and reply.get("code") == "200"
    key, success_values = (
        ("code", ACCEPTING_CODES) if "code" in reply else ("status", ACCEPTING_STATUSES)
    )
    return str(reply.get(key)).lower() in success_values
