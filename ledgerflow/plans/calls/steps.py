"""Parse replies to the save, submit and approve calls made for a claim through the host's web API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.json_bodies import (
    get_compact_json,
    has_key,
    has_object,
    get_json_array,
    parse_json_object,
    get_json_text,
)
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import first_match, holds
from ledgerflow.plans.calls.history import call_order
from ledgerflow.plans.codes import CLAIM_STEPS

_STATUS_PATH = "$.Result.ResponseStatus"
_FIRST_ENTITY_PATH = f"{_STATUS_PATH}.SuccessEntitys[0]"


def parse_step_calls(log: DataFrame) -> DataFrame:
    """Return each step call with its verdict, returned document, session-lost flag and error text."""

    def parse_reply(reply: Column) -> Column:
        session_lost = holds(get_json_text(reply, f"{_STATUS_PATH}.MsgCode") == "1")
        error_text = F.when(_verdict(reply) == "refused", _error_text(reply))
        return F.struct(
            *_outcome_columns(reply),
            session_lost.alias("session_lost"),
            error_text.alias("error_text"),
        )

    calls = log.filter(F.col("channel").isin(*CLAIM_STEPS)).withColumn(
        "result", parse_json_object("response", parse_reply)
    )
    return calls.select("log_id", "channel", "result.*").distinct()


def summarize_chain_outcomes(log: DataFrame) -> DataFrame:
    """Summarize each claim's progress through the three steps, using the latest attempt at each step.

    The saved id and number are kept when a later step fails, so that the claim can be completed manually.
    """
    calls = (
        log.filter(F.col("channel").isin(*CLAIM_STEPS) & F.isnotnull("log_key"))
        .withColumn(
            "result",
            parse_json_object(
                "response", lambda reply: F.struct(*_outcome_columns(reply))
            ),
        )
        .select("log_id", "log_key", "channel", "created_ts", "result")
        .distinct()
    )
    latest_results = (
        F.max_by("result", F.when(F.col("channel") == step, call_order())).alias(step)
        for step in CLAIM_STEPS
    )
    not_ok_by_step = {
        step: ~F.col(f"{step}.verdict").eqNullSafe("ok") for step in CLAIM_STEPS
    }
    outcome = first_match(
        *(
            (not_ok, F.when(F.isnull(step), "incomplete").otherwise("failed"))
            for step, not_ok in not_ok_by_step.items()
        ),
        default="approved",
    )
    return (
        calls.groupBy("log_key")
        .agg(F.count("*").alias("calls"), *latest_results)
        .select(
            "log_key",
            outcome.alias("outcome"),
            first_match(
                *((not_ok, step) for step, not_ok in not_ok_by_step.items())
            ).alias("stopped_at"),
            F.when(~not_ok_by_step["save"], F.col("save.doc_id")).alias("saved_id"),
            F.col("save.doc_no").alias("saved_no"),
            "calls",
        )
    )


def _verdict(reply: Column) -> Column:
    return first_match(
        (reply.isNull(), "bad_json"),
        (~has_object(reply, _STATUS_PATH), "no_status"),
        (
            ~get_json_text(reply, f"{_STATUS_PATH}.IsSuccess").eqNullSafe("true"),
            "refused",
        ),
        (~has_key(reply, _FIRST_ENTITY_PATH), "no_entity"),
        default="ok",
    )


def _outcome_columns(reply: Column) -> list[Column]:
    verdict = _verdict(reply)
    is_ok = verdict == "ok"
    return [
        verdict.alias("verdict"),
        zero_if_null(
            F.when(
                is_ok,
                get_json_text(reply, f"{_FIRST_ENTITY_PATH}.Id").try_cast("bigint"),
            )
        ).alias("doc_id"),
        F.when(is_ok, get_json_text(reply, f"{_FIRST_ENTITY_PATH}.Number")).alias(
            "doc_no"
        ),
    ]


def _error_text(reply: Column) -> Column:
    """Join the error messages, falling back to the status message, then to the status JSON in its original key order."""
    errors = get_json_array(reply, f"{_STATUS_PATH}.Errors")
    messages = F.array_compact(
        F.transform(errors, lambda error: get_json_text(error, "$.Message"))
    )
    return F.coalesce(
        F.when(F.size(messages) > 0, F.array_join(messages, "; ")),
        get_json_text(reply, f"{_STATUS_PATH}.Message"),
        get_compact_json("response", _STATUS_PATH),
    )
