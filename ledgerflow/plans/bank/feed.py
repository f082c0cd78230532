"""Jobs that send deposits to the workflow system and track their sync status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.clock import since
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import decode, first_match, flag, holds
from ledgerflow.functions.text import non_blank
from ledgerflow.operators.changes import update_by_key
from ledgerflow.operators.delivery import Gateway, Outbox, last_calls, report_outcomes
from ledgerflow.operators.joins import lookup, with_match_flag
from ledgerflow.plans.bank import gates
from ledgerflow.plans.bank.records import build_signed_requests
from ledgerflow.plans.calls.history import aggregate_calls
from ledgerflow.plans.calls.replies import collection_accepted
from ledgerflow.plans.codes import COLLECTION, EXCLUDED, FAILED, NOT_SYNCED, SYNCED
from ledgerflow.plans.master import with_master
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import Tables

OUTBOX = "deposit"
RESETS = "status_reset"
STATUSES = ["sync_status", "legacy_status"]
_OUTCOMES = {NOT_SYNCED: "held", SYNCED: "sent", FAILED: "failed", EXCLUDED: "excluded"}


def route_candidates(tables: Tables, settings: Settings) -> DataFrame:
    """Return new deposits since `settings.start_date` with the `route` a sweep would assign.

    Returns no rows if there are no usable keywords, so the sweep does not mark exclusions either.
    """
    matcher = gates.literal_keywords(gates.active_keyword_rules(tables))
    recent_txns = tables["bank_txn"].filter(
        since("txn_ts", settings.start_date) & F.lit(not matcher.is_empty)
    )
    return gates.with_route(
        gates.candidates(recent_txns, tables, settings), matcher, settings
    )


def sweep(ledger: Ledger, gateway: Gateway, settings: Settings) -> DataFrame:
    """Send, exclude or hold each candidate deposit, and return all candidates with their outcomes.

    Later sweeps do not retry failed deposits; use `manual_push` or `reset_failed` to retry them.
    """
    results = apply_routes(
        ledger, route_candidates(ledger, settings).drop("org_code"), gateway, settings
    )
    return results.select("txn_id", "bill_no", "outcome", *STATUSES)


def apply_routes(
    ledger: Ledger, routed_txns: DataFrame, gateway: Gateway, settings: Settings
) -> DataFrame:
    """Send, exclude or hold each transaction according to its `route`, and return it with its `outcome`."""
    routed_txns = materialize(routed_txns)
    exclusions = routed_txns.filter("route = 'exclude'").select(
        "txn_id", *_status_columns(F.lit(EXCLUDED))
    )
    statuses = _send(
        ledger, routed_txns.filter("route = 'send'"), gateway, settings, exclusions
    )
    return update_by_key(routed_txns, statuses, "txn_id").withColumn(
        "outcome", decode("sync_status", _OUTCOMES)
    )


def check_manual_push(
    tables: Tables, txn_ids: DataFrame, settings: Settings
) -> DataFrame:
    """Return each selected transaction with its `rejection` reason, or null if it can be sent.

    Manual selection is a user override, so the approval, counterparty and memo checks are skipped.
    """
    selected_ids = txn_ids.select("txn_id").dropna().distinct()
    txns = (
        tables["bank_txn"]
        .join(selected_ids, "txn_id", "left_semi")
        .withColumn("found", F.lit(True))
    )
    txns = gates.with_claimed(
        with_master(txns, tables, "org", org_in_scope=gates.org_in_scope(settings)),
        tables,
    )
    rejection = first_match(
        (F.isnull("found"), "not_found"),
        (~holds("org_in_scope"), "org_not_allowed"),
        (~holds(gates.is_deposit()), "no_credit"),
        (F.col("claimed") & non_blank("bank_seq_no"), "claimed"),
        (F.col("sync_status") == SYNCED, "already_synced"),
    )
    return selected_ids.join(txns, "txn_id", "left").select(
        *tables["bank_txn"].columns, rejection.alias("rejection")
    )


def manual_push(
    ledger: Ledger, txn_ids: DataFrame, gateway: Gateway, settings: Settings
) -> DataFrame:
    """Send the selected transactions that pass validation, and return an outcome for every selected ID."""
    checked_txns = materialize(check_manual_push(ledger, txn_ids, settings))
    statuses = _send(
        ledger, checked_txns.filter(F.isnull("rejection")), gateway, settings
    )
    outcome = F.coalesce("rejection", decode("sync_status", _OUTCOMES)).alias("outcome")
    results = update_by_key(checked_txns, statuses, "txn_id").select(
        "txn_id", outcome, *STATUSES
    )
    report_outcomes("manual push", results)
    return results


def summarize_manual_pushes(
    tables: Tables, pushes: DataFrame, settings: Settings
) -> DataFrame:
    """Return passed and rejected counts and the first rejected transaction per manual push, based on current data."""
    selections = pushes.groupBy("run_id", "txn_id").agg(
        *(F.min(name).alias(name) for name in ("event_id", "event_ts"))
    )
    rejections = (
        check_manual_push(tables, pushes, settings)
        .select("txn_id", "rejection")
        .dropna()
    )
    is_rejected = F.isnotnull("rejection")
    return (
        lookup(selections, rejections, "txn_id")
        .groupBy("run_id")
        .agg(
            F.min("event_ts").alias("started_ts"),
            F.count("*").alias("selected"),
            F.count_if(~is_rejected).alias("passed"),
            F.count_if(is_rejected).alias("rejected"),
            F.min_by("txn_id", F.when(is_rejected, F.col("event_id"))).alias(
                "first_rejected_txn_id"
            ),
        )
    )


def recover_statuses(ledger: Ledger) -> DataFrame:
    """Reconcile sync statuses with the call log, without sending anything, and return the changes.

    This prevents accepted deposits from being resent after a job is interrupted between sending and recording.
    Failed calls do not undo a reset, since the reset was meant to clear those failures.
    """
    call_stats = aggregate_calls(ledger["sync_log"], COLLECTION).withColumnRenamed(
        "log_key", "bill_no"
    )
    current_status = zero_if_null("sync_status")
    unsynced_txns = ledger["bank_txn"].filter(current_status.isin(NOT_SYNCED, FAILED))
    can_mark_failed = current_status == NOT_SYNCED
    if RESETS in ledger:
        unsynced_txns = with_match_flag(
            unsynced_txns, ledger[RESETS], "txn_id", "was_reset"
        )
        can_mark_failed &= ~F.col("was_reset")
    changes = materialize(
        lookup(unsynced_txns, call_stats, "bill_no", "inner")
        .filter(F.col("accepted") | can_mark_failed)
        .select(
            "txn_id",
            F.col("sync_status").alias("old_status"),
            *_status_columns_after_call("accepted"),
            "calls",
            "last_call_ts",
        )
    )
    ledger.commit(
        added=ledger.write_update("bank_txn", changes.select("txn_id", *STATUSES))
    )
    return changes


def reset_failed(ledger: Ledger, txn_ids: DataFrame, settings: Settings) -> DataFrame:
    """Reset the selected failed transactions to `NOT_SYNCED` so that the next sweep retries them.

    Returns each selected ID with its `outcome`: reset, not_failed or not_found. `legacy_status` is not reset.
    Unrecorded responses from an interrupted job also apply: rejected transactions are reset, accepted ones are not.
    Every reset is logged in `status_reset`.
    """
    outbox = Outbox(ledger, OUTBOX)
    selected_ids = txn_ids.select("txn_id").dropna().distinct()
    txns = (
        ledger["bank_txn"]
        .join(selected_ids, "txn_id", "left_semi")
        .selectExpr("txn_id", *STATUSES, "true AS found")
    )
    if (responses := outbox.unrecorded()) is not None:
        txns = update_by_key(txns, derive_statuses(responses), "txn_id")
    has_failed = F.col("sync_status") == FAILED
    outcome = first_match(
        (F.isnull("found"), "not_found"), (has_failed, "reset"), default="not_failed"
    )
    results = materialize(
        selected_ids.join(txns, "txn_id", "left").withColumn("outcome", outcome)
    )
    reset_txns = results.filter("outcome = 'reset'").withColumn(
        "sync_status", F.lit(NOT_SYNCED)
    )
    reset_ts = F.lit(settings.run_time.isoformat()).cast("timestamp_ntz")
    staged_resets = ledger.write(
        RESETS, reset_txns.select("txn_id", reset_ts.alias("reset_ts"))
    )
    ledger.commit(
        added=ledger.write_update("bank_txn", reset_txns.select("txn_id", *STATUSES))
        | {RESETS: staged_resets},
        replaced=outbox.write_forgetting(reset_txns.selectExpr("txn_id AS doc_id")),
    )
    return results.select("txn_id", "outcome")


def compare_sweeps(ledger: Ledger, before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare sweep results from before and after status resets.

    Returns every transaction that was reset or processed by either sweep, with both outcomes, the number of calls
    across the two sweeps, and its current bank serial number and statuses.
    """
    outcome_cols = ["first_outcome", "second_outcome"]
    before, after = (
        df.selectExpr("txn_id", f"outcome AS {name}")
        for df, name in zip((before, after), outcome_cols)
    )
    resets = ledger[RESETS].selectExpr("txn_id", "true AS was_reset").distinct()
    joined = (
        before.join(after, "txn_id", "full")
        .join(resets, "txn_id", "full")
        .fillna({"was_reset": False})
    )
    call_count = (
        sum(flag(F.col(name).isin("sent", "failed")) for name in outcome_cols)
        .cast("bigint")
        .alias("calls")
    )
    output_cols = [
        "first_outcome",
        "was_reset",
        "second_outcome",
        call_count,
        "bank_seq_no",
        *STATUSES,
    ]
    return joined.join(ledger["bank_txn"], "txn_id").select("txn_id", *output_cols)


def build_requests(ledger: Ledger, txns: DataFrame, settings: Settings) -> DataFrame:
    """Build signed requests. Each reset changes the idempotency key so the receiver does not deduplicate the retry."""
    requests = build_signed_requests(txns, ledger, settings)
    if RESETS not in ledger:
        return requests
    resets = ledger[RESETS].groupBy(F.col("txn_id").alias("doc_id")).count()
    rekeyed = requests.join(resets, "doc_id", "left").withColumn(
        "outbox_key", F.concat_ws("-r", "outbox_key", "count")
    )
    return rekeyed.select(requests.columns)


def derive_statuses(responses: DataFrame) -> DataFrame:
    """Derive transaction statuses from the latest response to each request."""
    latest_calls = last_calls(
        responses.select("outbox_key", "attempt", "doc_id", "success")
    )
    return latest_calls.select(
        F.col("doc_id").alias("txn_id"), *_status_columns_after_call("success")
    )


def legacy_status(status: Column) -> Column:
    """Map a sync status to the legacy column, which has no `EXCLUDED` code and uses `FAILED` instead."""
    return F.when(status == EXCLUDED, FAILED).otherwise(status)


def _status_columns(status: Column) -> list[Column]:
    return [status.alias("sync_status"), legacy_status(status).alias("legacy_status")]


def _status_columns_after_call(accepted_col: str) -> list[Column]:
    return _status_columns(F.when(F.col(accepted_col), SYNCED).otherwise(FAILED))


def _send(
    ledger: Ledger,
    txns: DataFrame,
    gateway: Gateway,
    settings: Settings,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Send the transactions, then commit and return their new statuses together with `exclusions`."""
    outbox = Outbox(ledger, OUTBOX)
    responses = outbox.send(
        build_requests(ledger, txns, settings), gateway, collection_accepted()
    )
    statuses = derive_statuses(responses)
    if exclusions is not None:
        statuses = statuses.unionByName(
            exclusions.join(statuses, "txn_id", "left_anti")
        )
    outbox.record(ledger.write_update("bank_txn", statuses))
    return statuses
