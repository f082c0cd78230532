"""Process claim saves: upsert, submit and approve each claim, unless the host system refuses a step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import decode, first_match
from ledgerflow.functions.text import isin_ignore_case, non_blank
from ledgerflow.operators.changes import upsert_by_key
from ledgerflow.operators.versions import build_version_history
from ledgerflow.plans.codes import APPROVED, DRAFT, IN_REVIEW
from ledgerflow.plans.events import claim_saves, get_latest_claim_saves, latest_refusals
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger

_TRACKED_COLUMNS = ["received_amount", "claimed_amount", "payer_id", "org_id"]
_HEADER_COLUMNS = ["bill_no", *_TRACKED_COLUMNS]
MESSAGE_SEPARATOR = "；"


def with_status_steps(claims: DataFrame) -> DataFrame:
    """Add `steps_needed`, `stopped_at` and `new_status` to claims with a `doc_status` and a `refused_step`.

    A refusal applies only if the claim still required that step.
    """
    steps_needed = F.col("steps_needed")
    refused_step = F.col("refused_step")
    steps_expr = first_match(
        (isin_ignore_case("doc_status", [APPROVED]), "none"),
        (isin_ignore_case("doc_status", [IN_REVIEW]), "approve"),
        default="submit_approve",
    )
    is_blocked = decode(
        refused_step,
        {"submit": steps_needed == "submit_approve", "approve": steps_needed != "none"},
    )
    return (
        claims.withColumn("steps_needed", steps_expr)
        .withColumn("stopped_at", F.when(is_blocked, refused_step))
        .withColumn(
            "new_status",
            decode(
                "stopped_at",
                {"submit": F.col("doc_status"), "approve": IN_REVIEW},
                APPROVED,
            ),
        )
    )


def compute_status_transitions(claims: DataFrame, events: DataFrame) -> DataFrame:
    """Return each saved claim's required steps and resulting status after its latest save."""
    saved_claims = claims.join(latest_refusals(events), "claim_id")
    return with_status_steps(saved_claims).selectExpr(
        "claim_id",
        "doc_status AS old_status",
        "steps_needed",
        "stopped_at",
        "new_status",
    )


def build_refusal_messages(events: DataFrame) -> DataFrame:
    """Build one message per refused save from its result messages, then its validation errors, deduplicated."""
    message_arrays = (
        F.coalesce(name, F.array()) for name in ("result_messages", "validation_errors")
    )
    message_count = F.size("kept")
    combined_message = F.when(
        message_count > 0, F.array_join("kept", MESSAGE_SEPARATOR)
    )
    return (
        events.filter(
            (F.col("operation") == "claim_save")
            & F.col("refused_step").isin("submit", "approve")
        )
        .withColumn(
            "kept", F.array_distinct(F.filter(F.concat(*message_arrays), non_blank))
        )
        .select(
            "event_id",
            "claim_id",
            "refused_step",
            message_count.alias("messages"),
            combined_message.otherwise(
                F.concat("refused_step", F.lit(" failed"))
            ).alias("message"),
        )
        .distinct()
    )


def build_amount_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each claim's amounts, payer and organisation, in commit order."""
    saves = claim_saves(events).selectExpr(
        "claim_id",
        "event_id",
        "user_id",
        *_TRACKED_COLUMNS,
        "event_ts AS valid_from_ts",
    )
    versions = build_version_history(
        saves.distinct(), "claim_id", "event_id", _TRACKED_COLUMNS, "valid_from_ts"
    )
    return versions.selectExpr(
        "claim_id",
        "version",
        "event_id",
        "user_id",
        *_TRACKED_COLUMNS,
        "valid_from_ts",
        "valid_to AS valid_to_ts",
        "saves",
    )


def advance_statuses(ledger: Ledger, events: DataFrame) -> DataFrame:
    """Submit and approve saved claims where the host allows it, and return the `compute_status_transitions` result."""
    transitions = compute_status_transitions(ledger["claim"], events)
    updates = transitions.filter("NOT old_status <=> new_status").selectExpr(
        "claim_id", "new_status AS doc_status"
    )
    ledger.commit(added=ledger.write_update("claim", updates))
    return transitions


def upsert_claims(ledger: Ledger, events: DataFrame) -> DataFrame:
    """Upsert each claim's latest header and lines in a single commit, and return the headers."""
    saves = materialize(get_latest_claim_saves(events, *_HEADER_COLUMNS, "saved_lines"))
    headers = saves.drop("saved_lines")
    new_claims = headers.join(ledger.received("claim"), "claim_id", "left_anti")
    ledger.commit(
        added=ledger.write_loaded(
            "claim", new_claims.withColumn("doc_status", F.lit(DRAFT))
        )
        | ledger.write_update("claim", headers)
        | ledger.write_children("claim_line", saves.select("claim_id", "saved_lines"))
    )
    return headers


def apply_saves(ledger: Ledger, events: DataFrame) -> DataFrame:
    """Upsert the saves and return every claim with its change type, line count and bank serial numbers."""
    existing = ledger["claim"].withColumn("_change", F.lit("kept"))
    updates = upsert_claims(ledger, events).withColumn("_change", F.lit("updated"))
    insert_values = {"doc_status": F.lit(DRAFT), "_change": F.lit("inserted")}
    merged = upsert_by_key(existing, updates, "claim_id", on_insert=insert_values)
    line_summary = (
        ledger["claim_line"]
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sort_array(F.collect_set("bank_seq_no")).alias("serials"),
        )
    )
    return merged.join(line_summary, "claim_id", "left").select(
        "claim_id",
        F.col("_change").alias("change"),
        *_HEADER_COLUMNS,
        "doc_status",
        zero_if_null("line_count").alias("line_count"),
        F.coalesce("serials", F.array()).alias("serials"),
    )
