"""Notify the workflow system of paid payments and refunds so that their workflows can advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.clock import since
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import decode, first_match, holds
from ledgerflow.functions.text import is_blank, non_blank
from ledgerflow.operators.changes import update_by_key
from ledgerflow.operators.delivery import Gateway, Outbox, last_calls, report_outcomes
from ledgerflow.operators.joins import semi_join, lookup
from ledgerflow.operators.ranking import last_values
from ledgerflow.plans.calls.history import (
    call_order,
    aggregate_calls,
    filter_keyed_calls,
)
from ledgerflow.plans.calls.replies import accepted, was_readable, workflow_verdict
from ledgerflow.plans.codes import (
    FAILED,
    NOT_SYNCED,
    PAID_BANK_STATUSES,
    SYNCED,
    WORKFLOW,
)
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Dataset, Ledger
from ledgerflow.sources.tables import Tables

OUTBOX = "notice"
BILL_KEY = ["bill_type", "bill_id"]


def filter_due_bills(bills: DataFrame) -> DataFrame:
    """Return payments and refunds that have a paid bank line, a workflow ID and an unsent or failed notice."""
    needs_notice = zero_if_null("notify_status").isin(NOT_SYNCED, FAILED)
    return bills.filter(
        _is_notifiable() & needs_notice & non_blank("workflow_id") & _has_paid_line()
    )


def audit_notices(bills: DataFrame, settings: Settings) -> DataFrame:
    """Return every payment and refund with its `state`: due, or the first reason a sweep skips it."""
    status = zero_if_null("notify_status")
    state = first_match(
        (status == SYNCED, "already_sent"),
        (~status.isin(NOT_SYNCED, FAILED), "unknown_status"),
        (~holds(_has_paid_line()), "not_paid"),
        (is_blank("workflow_id"), "no_workflow"),
        (~holds(since("bill_date", settings.start_date)), "before_start"),
        default="due",
    )
    return bills.filter(_is_notifiable()).select(
        *BILL_KEY, "bill_date", "amount", "workflow_id", state.alias("state")
    )


def build_notice_requests(bills: DataFrame, settings: Settings) -> DataFrame:
    """Build one outbox row per bill, using the route configured for its bill type."""
    route = decode("bill_type", settings.notice_routes)
    return bills.select(
        F.concat_ws("-", *BILL_KEY).alias("outbox_key"),
        F.lit(WORKFLOW).alias("channel"),
        F.col("workflow_id").alias("log_key"),
        F.concat(route, F.lit("?requestId="), "workflow_id").alias("request"),
        F.col("bill_type").alias("doc_type"),
        F.col("bill_id").alias("doc_id"),
    )


def sweep(ledger: Ledger, gateway: Gateway, settings: Settings) -> DataFrame:
    """Send notices for all due bills since `settings.start_date` and return the results. Failed bills remain due."""
    due_bills = filter_due_bills(
        ledger["pay_bill"].filter(since("bill_date", settings.start_date))
    )
    results = _notify(ledger, due_bills, gateway, settings)
    return (
        due_bills.selectExpr(*BILL_KEY, "notify_status AS old_status")
        .join(results, BILL_KEY)
        .select(*BILL_KEY, "url", "old_status", "notify_status", "logged_success")
    )


def check_manual_notice(bills: DataFrame, selection: DataFrame) -> DataFrame:
    """Validate each selected payment or refund and return it with its `rejection` reason, or null if valid.

    The user confirms a payment by selecting it. A refund must also be paid according to its first bank line.
    """
    selected_keys = (
        selection.select(BILL_KEY).filter(_is_notifiable()).dropna().distinct()
    )
    first_line_paid = holds(_is_paid(F.get("bank_lines.bank_status", 0)))
    matched_bills = bills.join(selected_keys, BILL_KEY, "left_semi").withColumn(
        "first_line_paid", first_line_paid
    )
    rejection = first_match(
        (F.isnull("first_line_paid"), "not_found"),
        ((F.col("bill_type") == "refund") & ~F.col("first_line_paid"), "not_paid"),
        (F.col("notify_status") == SYNCED, "already_sent"),
        (is_blank("workflow_id"), "no_workflow"),
    )
    return selected_keys.join(matched_bills, BILL_KEY, "left").select(
        *BILL_KEY, "workflow_id", "notify_status", rejection.alias("rejection")
    )


def manual_notice(
    ledger: Ledger, selection: DataFrame, gateway: Gateway, settings: Settings
) -> DataFrame:
    """Send notices for the selected bills that pass validation, and return an outcome for every selected bill."""
    validated = materialize(check_manual_notice(ledger["pay_bill"], selection))
    results = _notify(
        ledger, validated.filter(F.isnull("rejection")), gateway, settings
    )
    outcome = F.coalesce(
        "rejection", decode("notify_status", {SYNCED: "sent", FAILED: "failed"})
    )
    updated = update_by_key(
        validated, results.select(*BILL_KEY, "notify_status"), BILL_KEY
    )
    outcomes = updated.select(*BILL_KEY, outcome.alias("outcome"), "notify_status")
    report_outcomes("manual notice", outcomes)
    return outcomes


def recover(ledger: Ledger, settings: Settings) -> DataFrame:
    """Reconcile the statuses of due bills with the call log, and queue those still due in the outbox."""
    call_stats = aggregate_calls(ledger["sync_log"], WORKFLOW).withColumnRenamed(
        "log_key", "workflow_id"
    )
    status = first_match(
        (F.col("accepted"), SYNCED),
        (~F.col("accepted"), FAILED),
        default=F.col("notify_status"),
    )
    reconciled = materialize(
        lookup(filter_due_bills(ledger["pay_bill"]), call_stats, "workflow_id").select(
            *BILL_KEY,
            "workflow_id",
            F.col("notify_status").alias("old_status"),
            status.alias("notify_status"),
            (~holds("accepted")).alias("still_due"),
            zero_if_null("calls").alias("calls"),
        )
    )
    queued = ledger.write(
        "notice_outbox", build_notice_requests(reconciled.filter("still_due"), settings)
    )
    changed = reconciled.filter(~F.col("notify_status").eqNullSafe(F.col("old_status")))
    ledger.commit(
        added=write_statuses(ledger, changed), replaced={"notice_outbox": queued}
    )
    return reconciled.drop("workflow_id")


def parse_notice_results(replies: DataFrame) -> DataFrame:
    """Return the URL, new status and whether the reply was parseable for each bill's last call in `replies`."""
    return last_calls(replies).select(
        F.col("doc_type").alias("bill_type"),
        F.col("doc_id").alias("bill_id"),
        F.col("request").alias("url"),
        F.when(F.col("success"), SYNCED).otherwise(FAILED).alias("notify_status"),
        was_readable(workflow_verdict()).alias("logged_success"),
    )


def write_statuses(ledger: Ledger, statuses: DataFrame) -> dict[str, Dataset]:
    """Write the bills' `notify_status` updates and return the datasets to commit to the ledger."""
    return ledger.write_update("pay_bill", statuses.select(*BILL_KEY, "notify_status"))


def find_retry_backlog(tables: Tables, min_failures: int = 5) -> DataFrame:
    """Find failed bills with at least `min_failures` calls since the last accepted one. Sweeps have no retry limit."""
    failed_bills = tables["pay_bill"].filter(
        _is_notifiable() & (F.col("notify_status") == FAILED)
    )
    workflow_log = filter_keyed_calls(tables["sync_log"], WORKFLOW).withColumnRenamed(
        "log_key", "workflow_id"
    )
    calls = materialize(
        semi_join(workflow_log, failed_bills, "workflow_id")
        .select(
            "workflow_id",
            "log_id",
            "created_ts",
            "http_status",
            "response",
            accepted(WORKFLOW).alias("accepted"),
        )
        .distinct()
    )
    last_accepted = (
        calls.filter("accepted")
        .groupBy("workflow_id")
        .agg(F.max(call_order()).alias("last_accepted"))
    )
    consecutive_failures = (
        lookup(calls.filter("NOT accepted"), last_accepted, "workflow_id")
        .filter(~holds(call_order() < F.col("last_accepted")))
        .withColumnsRenamed(
            {"http_status": "last_http_status", "response": "last_response"}
        )
        .groupBy("workflow_id")
        .agg(
            F.count("*").alias("failures"),
            F.min("created_ts").alias("first_failure_ts"),
            F.max("created_ts").alias("last_failure_ts"),
            *last_values(call_order(), ["last_http_status", "last_response"]),
        )
        .filter(F.col("failures") >= min_failures)
    )
    return lookup(
        failed_bills.select(*BILL_KEY, "workflow_id"),
        consecutive_failures,
        "workflow_id",
        "inner",
    )


def _is_notifiable() -> Column:
    return F.col("bill_type").isin(*PAID_BANK_STATUSES)


def _is_paid(bank_status: Column) -> Column:
    return decode(
        "bill_type",
        {
            bill_type: bank_status.isin(*codes)
            for bill_type, codes in PAID_BANK_STATUSES.items()
        },
    )


def _has_paid_line() -> Column:
    return F.exists("bank_lines.bank_status", _is_paid)


def _notify(
    ledger: Ledger, bills: DataFrame, gateway: Gateway, settings: Settings
) -> DataFrame:
    """Deliver a notice for each bill, commit the new statuses, and return the results."""
    outbox = Outbox(ledger, OUTBOX)
    results = parse_notice_results(
        outbox.send(
            build_notice_requests(bills, settings), gateway, workflow_verdict() == "ok"
        )
    )
    outbox.record(write_statuses(ledger, results))
    return results
