"""Route incoming bank transactions and re-evaluate pending ones on every run.

Every unsent deposit from the stream is in exactly one of four tables. The send and exclude routes are final, so those
rows never move. The rest are pending: a candidate is *held* for lack of a keyword, and an ineligible deposit,
such as a draft or one already claimed, is *blocked*.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.rules import decode, first_match, holds
from ledgerflow.operators.changes import upsert_by_key
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.joins import semi_join, prefilter_by_keys
from ledgerflow.operators.keywords import KeywordMatcher
from ledgerflow.plans.bank import feed, gates
from ledgerflow.plans.master import with_master
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Dataset, Ledger
from ledgerflow.sources.tables import Tables
from ledgerflow.streaming.runner import Changes, run_available_now

OUTBOX_TABLE = "bank_feed_outbox"
EXCLUSIONS_TABLE = "bank_feed_exclusion"
HELD_TABLE = "bank_feed_held"
BLOCKED_TABLE = "bank_feed_blocked"
_FINAL_ROUTE_TABLES = {"send": OUTBOX_TABLE, "exclude": EXCLUSIONS_TABLE}
_PENDING_ROUTE_TABLES = {"hold": HELD_TABLE, "block": BLOCKED_TABLE}
_ROUTE_TABLES = _FINAL_ROUTE_TABLES | _PENDING_ROUTE_TABLES
_RUNS = "bank_feed_runs"


def route_bank_feed(ledger: Ledger, txns: DataFrame, settings: Settings) -> DataFrame:
    """Process the available data in the `txns` stream and return all candidates so far with their routes.

    Keyword rules are reloaded on each run. Rows to send go to `bank_feed_outbox` and excluded rows to
    `bank_feed_exclusion`, exactly once even if redelivered. Pending deposits and those reset by an operator are
    re-evaluated using their current values, which picks up corrections and approvals from the host.
    """
    run_number = ledger.marks.get(_RUNS, 0) + 1
    matcher = gates.literal_keywords(gates.active_keyword_rules(ledger))

    def write_routed(df: DataFrame) -> dict[str, Dataset]:
        decided_in_run = F.when(
            F.col("route").isin(*_FINAL_ROUTE_TABLES), run_number
        ).alias("decided_in_run")
        routed_df = _with_route(df, ledger, matcher, settings).select(
            *txns.columns, "route", decided_in_run
        )
        return ledger.write_split(
            "bank_feed_routed",
            routed_df,
            decode("route", _ROUTE_TABLES),
            _ROUTE_TABLES.values(),
        )

    def route_new_txns(batch: Dataset) -> Changes:
        batch_df = ledger.read(batch)
        # Skip routed transactions: the host updates a row by rewriting its file, which redelivers every row in it.
        existing_df = prefilter_by_keys(
            _read_routed_txns(ledger, _ROUTE_TABLES), batch_df, "txn_id"
        )
        return Changes(
            added=write_routed(batch_df.join(existing_df, "txn_id", "left_anti"))
        )

    if HELD_TABLE in ledger or feed.RESETS in ledger:
        datasets = write_routed(_read_pending_deposits(ledger))
        pending_datasets = {
            name: datasets.pop(name) for name in _PENDING_ROUTE_TABLES.values()
        }
        ledger.commit(replaced=pending_datasets, added=datasets)
    run_available_now(
        txns.filter(_is_unsent_deposit()), ledger, "bank_feed", route_new_txns
    )
    ledger.commit(marks={_RUNS: run_number})
    return _read_routed_txns(ledger, _FINAL_ROUTE_TABLES | {"hold": HELD_TABLE}).select(
        "txn_id", "route", "decided_in_run"
    )


def send_routed(ledger: Ledger, gateway: Gateway, settings: Settings) -> DataFrame:
    """Apply the stream's routing decisions to transactions that have had no delivery attempt yet.

    All eligibility checks are rerun on the current tables, so a corrected counterparty can override either `decision`.
    A transaction that no longer routes to send or exclude gets the outcome `withdrawn` and is left unchanged for the
    next run to re-evaluate. If it was withdrawn because it was claimed, `claim_id` is the lowest matching claim id.
    """
    matcher = gates.literal_keywords(gates.active_keyword_rules(ledger))
    decisions = _read_routed_txns(ledger, _FINAL_ROUTE_TABLES).selectExpr(
        "txn_id", "route AS decision"
    )
    unsent_df = materialize(
        ledger["bank_txn"].filter(gates.is_new()).join(decisions, "txn_id")
    )
    result_df = feed.apply_routes(
        ledger, _with_route(unsent_df, ledger, matcher, settings), gateway, settings
    )
    outcome = decode("outcome", {"held": "withdrawn"}, F.col("outcome")).alias(
        "outcome"
    )
    return result_df.select(
        "txn_id", "bill_no", "decision", outcome, "claim_id", *feed.STATUSES
    )


def _is_unsent_deposit() -> Column:
    return gates.is_deposit() & gates.is_new()


def _with_route(
    txns: DataFrame, tables: Tables, matcher: KeywordMatcher, settings: Settings
) -> DataFrame:
    """Add each transaction's `route` and the lowest `claim_id` that blocks it."""
    enriched_df = with_master(
        gates.with_lowest_claim(txns, tables),
        tables,
        "org",
        in_scope=gates.org_in_scope(settings),
    )
    is_eligible = (
        F.col("in_scope")
        & gates.is_deposit()
        & gates.is_approved()
        & F.isnull("claim_id")
    )
    route = first_match(
        (~holds(is_eligible), "block"),
        (F.lit(matcher.is_empty), "hold"),
        default=F.col("route"),
    )
    return (
        gates.with_route(enriched_df, matcher, settings)
        .withColumn("route", route)
        .drop("in_scope")
    )


def _read_routed_txns(ledger: Ledger, route_tables: Mapping[str, str]) -> DataFrame:
    """Read the transactions in the given route tables, with the values they had when routed."""
    routed_df = (
        ledger.received("bank_txn")
        .limit(0)
        .withColumn("route", F.lit(None).cast("string"))
    )
    for name in route_tables.values():
        if name in ledger:
            routed_df = routed_df.unionByName(ledger[name], allowMissingColumns=True)
    return routed_df


def _read_pending_deposits(ledger: Ledger) -> DataFrame:
    """Read pending and reset deposits with current values, or last known values if missing from the source table."""
    pending_df = _read_routed_txns(ledger, _PENDING_ROUTE_TABLES)
    txn_ids = pending_df.select("txn_id")
    if feed.RESETS in ledger:
        reset_ids = ledger[feed.RESETS].select("txn_id")
        txn_ids = txn_ids.union(
            reset_ids.join(
                _read_routed_txns(ledger, _FINAL_ROUTE_TABLES), "txn_id", "left_anti"
            )
        )
    current_df = semi_join(ledger["bank_txn"], txn_ids, "txn_id")
    return materialize(
        upsert_by_key(pending_df, current_df, "txn_id", on_insert={}).filter(
            _is_unsent_deposit()
        )
    )
