"""Process each event in the user action feed exactly once, including late-arriving events.

Handled event ids are recorded in `handled_event`, in the same commit as the resulting changes. Events for the
same document are applied in id order: a failed document is retried once for each subsequent event, and a
successfully sent document is never resent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.rules import first_match
from ledgerflow.operators.delivery import Gateway, Outbox, report_outcomes
from ledgerflow.operators.joins import semi_join, with_match_flag, salted_lookup
from ledgerflow.operators.ranking import number_in_order
from ledgerflow.plans.bank import feed
from ledgerflow.plans.bills import notices
from ledgerflow.plans.bills.notices import BILL_KEY
from ledgerflow.plans.calls.replies import accepted, is_acceptance
from ledgerflow.plans.codes import COLLECTION, FAILED, SYNCED, WORKFLOW
from ledgerflow.plans.events import claim_saves
from ledgerflow.plans.orders.installments import ORDER_PLAN_TABLE, write_new_plans
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Dataset, Ledger

HANDLED_TABLE = "handled_event"
_PASS_COUNT_KEY = "dispatch_passes"


def dispatch(
    ledger: Ledger,
    events: DataFrame,
    deposits: Gateway,
    bills: Gateway,
    settings: Settings,
) -> DataFrame:
    """Make one pass over the new pushes, notices and order submissions, and return all events handled so far."""
    handle_pushes(ledger, events, deposits, settings)
    handle_notices(ledger, events, bills, settings)
    handle_submissions(ledger, events, settings)
    ledger.commit(marks={_PASS_COUNT_KEY: _current_pass(ledger)})
    return ledger[HANDLED_TABLE]


def handle_pushes(
    ledger: Ledger, events: DataFrame, gateway: Gateway, settings: Settings
) -> DataFrame:
    """Validate and send the transactions for new manual pushes; return each event's outcome and resulting status."""
    attempts = _get_new_attempts(ledger, events, "bank_push", ["txn_id"])
    validated = materialize(feed.check_manual_push(ledger, attempts, settings))
    requests = feed.build_requests(
        ledger, validated.filter(F.isnull("rejection")), settings
    )
    attempt_counts = attempts.filter("attempt = 0").selectExpr(
        "txn_id AS doc_id", "attempts"
    )
    outbox = Outbox(ledger, feed.OUTBOX)
    replies = outbox.send(
        requests.join(attempt_counts, "doc_id"),
        gateway,
        accepted(COLLECTION),
        until=is_acceptance,
    )
    validation_results = validated.selectExpr(
        "txn_id", "rejection", "sync_status AS status"
    )
    handled = _write_handled(
        ledger,
        _resolve_outcomes(
            attempts,
            validation_results,
            replies,
            {"txn_id": "doc_id"},
            "already_synced",
        ),
    )
    outbox.record(
        ledger.write_update("bank_txn", feed.derive_statuses(replies))
        | {HANDLED_TABLE: handled}
    )
    return _report_outcomes("manual push", ledger.read(handled))


def handle_notices(
    ledger: Ledger, events: DataFrame, gateway: Gateway, settings: Settings
) -> DataFrame:
    """Validate and send new manual bill notices; return each event's outcome and resulting status."""
    attempts = _get_new_attempts(ledger, events, "bill_notice", BILL_KEY)
    validated = materialize(notices.check_manual_notice(ledger["pay_bill"], attempts))
    requests = notices.build_notice_requests(
        validated.filter(F.isnull("rejection")), settings
    )
    key_map = dict(zip(BILL_KEY, ["doc_type", "doc_id"]))
    attempt_counts = (
        attempts.filter("attempt = 0")
        .select(*BILL_KEY, "attempts")
        .withColumnsRenamed(key_map)
    )
    outbox = Outbox(ledger, notices.OUTBOX)
    replies = outbox.send(
        requests.join(attempt_counts, list(key_map.values())),
        gateway,
        accepted(WORKFLOW),
        until=is_acceptance,
    )
    validation_results = validated.selectExpr(
        *BILL_KEY, "rejection", "notify_status AS status"
    )
    handled = _write_handled(
        ledger,
        _resolve_outcomes(
            attempts, validation_results, replies, key_map, "already_sent"
        ),
    )
    outbox.record(
        notices.write_statuses(ledger, notices.parse_notice_results(replies))
        | {HANDLED_TABLE: handled}
    )
    return _report_outcomes("manual notice", ledger.read(handled))


def handle_submissions(
    ledger: Ledger, events: DataFrame, settings: Settings
) -> DataFrame:
    """Rebuild the plans of the newly submitted orders, and return each event's outcome. Other orders keep their ids."""
    new_events = materialize(
        _filter_unhandled_events(
            ledger,
            events.filter("operation = 'order_submit'"),
            HANDLED_TABLE,
            "operation",
            "po_id",
        )
    )
    plan_datasets = write_new_plans(ledger, new_events, settings)
    flagged = with_match_flag(
        new_events, ledger["purchase_order"], "po_id", "found", unique=True
    )
    flagged = with_match_flag(
        flagged, ledger.read(plan_datasets[ORDER_PLAN_TABLE]), "po_id", "rebuilt"
    )
    outcome = first_match(
        (F.col("rebuilt"), "rebuilt"), (F.col("found"), "kept"), default="not_found"
    )
    handled = _write_handled(
        ledger,
        flagged.withColumns({"outcome": outcome, "status": F.lit(None).cast("int")}),
    )
    ledger.commit(added=plan_datasets | {HANDLED_TABLE: handled})
    return ledger.read(handled)


def process_new_saves(
    ledger: Ledger,
    events: DataFrame,
    job: str,
    handler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `handler` for the claims with a save event that `job` has not processed, and return its result.

    The handler receives all saves of those claims, so a late-arriving older save cannot overwrite a newer one.
    The same saves may be replayed after an interruption, so the handler must be idempotent.
    """
    saves = claim_saves(events)
    handled_table = f"{job}_event"
    new_saves = ledger.write(
        handled_table,
        _filter_unhandled_events(ledger, saves, handled_table, "claim_id"),
    )
    result = handler(semi_join(saves, ledger.read(new_saves), "claim_id"))
    ledger.commit(added={handled_table: new_saves})
    return result


def _filter_unhandled_events(
    ledger: Ledger, events: DataFrame, handled_table: str, *columns: str
) -> DataFrame:
    events = events.select("event_id", *columns).distinct()
    return (
        events.join(ledger[handled_table].select("event_id"), "event_id", "left_anti")
        if handled_table in ledger
        else events
    )


def _get_new_attempts(
    ledger: Ledger, events: DataFrame, operation: str, key: list[str]
) -> DataFrame:
    """Return unhandled events with a zero-based `attempt` number and the total `attempts` for their document."""
    new_events = _filter_unhandled_events(
        ledger,
        events.filter(F.col("operation") == operation),
        HANDLED_TABLE,
        "operation",
        *key,
    )
    return materialize(
        number_in_order(new_events, key, "event_id", "attempt").withColumnRenamed(
            "group_rows", "attempts"
        )
    )


def _resolve_outcomes(
    attempts: DataFrame,
    validation_results: DataFrame,
    replies: DataFrame,
    key: dict[str, str],
    skipped_outcome: str,
) -> DataFrame:
    """Add `outcome` and `status`. `key` maps event columns to reply columns; events after a success get `skipped_outcome`."""
    calls = replies.select(
        *(F.col(reply_col).alias(event_col) for event_col, reply_col in key.items()),
        "attempt",
        "success",
    )
    validated = salted_lookup(
        attempts, validation_results.withColumn("named", F.lit(True)), list(key)
    )
    rejection = F.when(F.isnull("named"), "not_found").otherwise(F.col("rejection"))
    failed = ~F.col("success")
    outcome = F.coalesce(
        rejection,
        first_match(
            (failed, "failed"), (F.col("success"), "sent"), default=skipped_outcome
        ),
    )
    status = first_match(
        (rejection.isNotNull(), F.col("status")), (failed, FAILED), default=SYNCED
    )
    return validated.join(calls, [*key, "attempt"], "left").withColumns(
        {"outcome": outcome, "status": status}
    )


def _write_handled(ledger: Ledger, outcomes: DataFrame) -> Dataset:
    pass_number = F.lit(_current_pass(ledger)).alias("handled_in_pass")
    return ledger.write(
        HANDLED_TABLE,
        outcomes.select("event_id", "operation", pass_number, "outcome", "status"),
    )


def _current_pass(ledger: Ledger) -> int:
    return ledger.marks.get(_PASS_COUNT_KEY, 0) + 1


def _report_outcomes(job: str, outcomes: DataFrame) -> DataFrame:
    report_outcomes(job, outcomes)
    return outcomes
