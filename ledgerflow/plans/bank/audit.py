"""Audit views that explain why a bank transaction is or is not sent, and the work lists derived from them."""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.clock import days_until, start_of_month, descending_time_key
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import decode, first_match, flag, holds
from ledgerflow.operators.joins import is_unique_key, semi_join, lookup
from ledgerflow.operators.ranking import rank_summary
from ledgerflow.plans.bank import gates
from ledgerflow.plans.calls.history import filter_keyed_calls, get_latest_calls
from ledgerflow.plans.codes import (
    COLLECTION,
    DOC_LABELS,
    EXCLUDED,
    FAILED,
    NOT_SYNCED,
    SYNC_LABELS,
    SYNCED,
)
from ledgerflow.plans.master import is_active, with_master
from ledgerflow.sources.tables import Tables

_OUTPUT_COLUMNS = [
    "txn_id",
    "bill_no",
    "txn_ts",
    "memo",
    "cp_name",
    "bank_seq_no",
    "credit_amount",
    "debit_amount",
    "org_code",
]
_STATUS_REASONS = {
    SYNCED: "already_synced",
    FAILED: "last_failed",
    EXCLUDED: "excluded",
}


def audit_all(tables: Tables, settings: Settings) -> DataFrame:
    """Return every transaction with its six gate flags, auto and manual eligibility, last sync time and first block reason.

    An empty `block_reason` does not mean that the transaction can be sent automatically: the approval,
    counterparty and keyword gates do not report a reason in this view.
    """
    sync_log = tables["sync_log"]
    last_syncs = sync_log.groupBy(F.col("log_key").alias("bill_no")).agg(
        F.max("sync_ts").alias("last_sync_ts")
    )
    txns = _with_claimed_and_last_sync(tables["bank_txn"], tables, last_syncs)
    conditions = _gate_conditions(settings)
    return _with_keyword(_with_org(txns, tables, settings), tables).select(
        *_OUTPUT_COLUMNS,
        *_gate_columns(conditions),
        *_verdict_columns(conditions, F.col("last_sync_ts")),
        _block_reason().alias("block_reason"),
    )


def audit_in_scope(tables: Tables, settings: Settings) -> DataFrame:
    """Return transactions of in-scope organisations, newest first, with block reasons for automatic and manual sending."""
    rules = gates.active_keyword_rules(tables)
    matcher = gates.pattern_keywords(rules, keep_empty=True)
    rules_configured = not (matcher.is_empty and rules.isEmpty())
    txns = gates.in_scope(tables["bank_txn"], tables, settings)
    # A sort evaluates its input twice, so match keywords after it, unless matching needs a join that would lose the order.
    if matcher.is_compiled:
        txns = matcher.flag(
            _sorted_with_claimed(txns, tables), "txn_id", "memo", "has_keyword"
        )
    else:
        txns = _sorted_with_claimed(
            matcher.flag(txns, "txn_id", "memo", "has_keyword"), tables
        )
    conditions = _gate_conditions(settings)
    no_credit_case = (~conditions["with_credit"], "no_credit")
    claimed_case = (F.col("claimed"), "claimed")
    auto_reason = first_match(
        no_credit_case,
        (~gates.is_approved(), "not_approved"),
        claimed_case,
        (~conditions["not_excluded"], "counterparty_excluded"),
        (~conditions["with_keyword"], "no_keyword"),
        default=decode("sync_status", _STATUS_REASONS, ""),
    )
    manual_reason = first_match(
        no_credit_case,
        claimed_case,
        (F.col("sync_status") == SYNCED, "already_synced"),
        default="",
    )
    return txns.withColumn("org_in_scope", F.lit(True)).select(
        *_OUTPUT_COLUMNS,
        *_gate_columns(conditions),
        F.lit(int(rules_configured)).alias("rules_configured"),
        *_verdict_columns(conditions, F.lit(None).cast("timestamp_ntz")),
        auto_reason.alias("auto_reason"),
        manual_reason.alias("manual_reason"),
    )


def publish_audit_all(tables: Tables, settings: Settings) -> DataFrame:
    """Create or replace the temp view `bank_audit_all` from `audit_all` and return it."""
    view = audit_all(tables, settings)
    view.createOrReplaceTempView("bank_audit_all")
    return view


def publish_audit_in_scope(tables: Tables, settings: Settings) -> DataFrame:
    """Make `audit_in_scope`, newest transaction first, the SQL view `bank_audit_in_scope`, and return it."""
    view = audit_in_scope(tables, settings)
    view.createOrReplaceTempView("bank_audit_in_scope")
    return view


def count_block_reasons(tables: Tables, settings: Settings) -> DataFrame:
    """Count transactions per block reason, in descending order of count."""
    txns = gates.with_claimed(_with_org(tables["bank_txn"], tables, settings), tables)
    counts = txns.groupBy(_block_reason().alias("block_reason")).agg(
        F.count("*").alias("txns")
    )
    return rank_summary(
        counts.filter(F.col("block_reason") != ""), F.desc("txns"), "block_reason"
    )


def build_gate_funnel(tables: Tables, settings: Settings) -> DataFrame:
    """Count the transactions remaining after each successive gate, per organisation and month."""
    txns = gates.with_claimed(
        _with_keyword(_with_org(tables["bank_txn"], tables, settings), tables), tables
    )
    steps = {**_gate_conditions(settings), "synced": F.col("sync_status") == SYNCED}
    step_counts = (
        F.count_if(condition).alias(name)
        for name, condition in zip(steps, accumulate(steps.values(), and_))
    )
    return txns.groupBy("org_id", start_of_month("txn_ts").alias("month")).agg(
        F.count("*").alias("txns"), *step_counts
    )


def find_deposits_missing_keyword(tables: Tables, settings: Settings) -> DataFrame:
    """Return unsynced deposits that fail only the keyword gate, to reveal gaps in the rules."""
    pending = _filter_by_non_keyword_gates(
        tables, settings, ~F.col("sync_status").eqNullSafe(SYNCED)
    )
    return pending.filter(~F.col("has_keyword")).select(
        "txn_id",
        "bill_no",
        "org_code",
        "txn_ts",
        "credit_amount",
        "cp_name",
        "memo",
        "sync_status",
    )


def find_stuck_transactions(tables: Tables, settings: Settings) -> DataFrame:
    """Return deposits that pass every gate but have not been sent, with the number of days pending."""
    pending = _filter_by_non_keyword_gates(
        tables, settings, zero_if_null("sync_status") == NOT_SYNCED
    )
    waiting_days = days_until("txn_ts", settings.run_time.date()).alias("waiting_days")
    return pending.filter("has_keyword").select(
        "txn_id",
        "bill_no",
        "org_code",
        "txn_ts",
        "credit_amount",
        "sync_status",
        waiting_days,
    )


def find_failed_transactions(tables: Tables) -> DataFrame:
    """Return transactions that failed to send, each with its call count and latest response."""
    failed = tables["bank_txn"].filter(F.col("sync_status") == FAILED)
    failed_keys = failed.selectExpr("bill_no AS log_key")
    matching_calls = semi_join(
        filter_keyed_calls(tables["sync_log"], COLLECTION), failed_keys, "log_key"
    )
    latest_calls = get_latest_calls(matching_calls).withColumnRenamed(
        "log_key", "bill_no"
    )
    return lookup(
        with_master(failed, tables, "org", org_code=F.col("code")),
        latest_calls,
        "bill_no",
    ).select(
        "txn_id",
        "bill_no",
        "org_code",
        "credit_amount",
        zero_if_null("calls").alias("calls"),
        F.col("created_ts").alias("last_call_ts"),
        F.col("http_status").alias("last_http_status"),
        F.col("response").alias("last_response"),
    )


def _with_org(txns: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    code = F.col("code")
    org_reason = first_match(
        (
            ~code.isin(*settings.allowed_orgs),
            F.format_string("org_not_allowed(%s)", code),
        ),
        (~is_active(), "org_inactive"),
    )
    in_scope = gates.org_in_scope(settings)
    return with_master(
        txns, tables, "org", org_code=code, org_in_scope=in_scope, org_reason=org_reason
    )


def _with_keyword(txns: DataFrame, tables: Tables) -> DataFrame:
    matcher = gates.pattern_keywords(
        gates.active_keyword_rules(tables), keep_empty=False
    )
    return matcher.flag(txns, "txn_id", "memo", "has_keyword")


def _with_claimed_and_last_sync(
    txns: DataFrame, tables: Tables, last_syncs: DataFrame
) -> DataFrame:
    """Add `claimed`, joined on bank serial number, and `last_sync_ts`, joined on bill number.

    Both lookups use only their join key and `txn_id`, so full rows are shuffled just once, by id. If `txn_id` is
    not a unique key, fall back to running both lookups on the full rows.
    """
    if not is_unique_key(txns, "txn_id"):
        return lookup(gates.with_claimed(txns, tables), last_syncs, "bill_no")
    # Each build side has one narrow row per key, so it partitions evenly, and the probe side needs no sort.
    logged = lookup(
        txns.select("txn_id", "bill_no"),
        last_syncs.hint("shuffle_hash"),
        "bill_no",
        "inner",
    )
    claimed = gates.with_claimed(
        txns.select("txn_id", "bank_seq_no"), tables, shuffle=True
    ).filter("claimed")
    return (
        txns.join(claimed.drop("bank_seq_no").hint("shuffle_hash"), "txn_id", "left")
        .join(logged.drop("bill_no").hint("shuffle_hash"), "txn_id", "left")
        .withColumn("claimed", holds("claimed"))
    )


def _sorted_with_claimed(txns: DataFrame, tables: Tables) -> DataFrame:
    """Add `claimed` and sort newest first, then by id, with a single shuffle of the full rows.

    Only the key columns are joined to the claims. Claimed keys are unioned in as marker rows, and a window flags the
    transactions that share a marker's key. The window and the final ordering reuse the same sort.
    """
    keys = ["txn_id", "txn_ts", "bank_seq_no"]
    sort_key = descending_time_key("txn_ts")
    markers = (
        gates.with_claimed(txns.select(keys), tables)
        .filter("claimed")
        .withColumnRenamed("claimed", "mark")
    )
    combined = (
        txns.unionByName(markers, allowMissingColumns=True)
        .repartitionByRange(sort_key, "txn_id")
        .withColumn("age", sort_key)
    )
    is_claimed = F.count("mark").over(Window.partitionBy("age", *keys)) > 0
    return (
        combined.withColumn("claimed", is_claimed)
        .filter(F.isnull("mark"))
        .orderBy("age", "txn_id")
        .drop("age", "mark")
    )


def _filter_by_non_keyword_gates(
    tables: Tables, settings: Settings, status_filter: Column
) -> DataFrame:
    txns = tables["bank_txn"].filter(status_filter & ~gates.excluded_in_audit(settings))
    return _with_keyword(gates.filter_open_deposits(txns, tables, settings), tables)


def _gate_conditions(settings: Settings) -> dict[str, Column]:
    """Return the six eligibility conditions in gate order. None of them evaluates to null."""
    return {
        "org_allowed": holds("org_in_scope"),
        "with_credit": holds(gates.is_deposit()),
        "approved": holds(gates.is_approved()),
        "unclaimed": ~F.col("claimed"),
        "not_excluded": ~gates.excluded_in_audit(settings),
        "with_keyword": F.col("has_keyword"),
    }


def _gate_columns(conditions: dict[str, Column]) -> list[Column]:
    label = decode("doc_status", DOC_LABELS, F.col("doc_status")).alias("doc_label")
    return [
        label,
        *(
            flag(condition).alias(f"g{number}")
            for number, condition in enumerate(conditions.values(), 1)
        ),
    ]


def _verdict_columns(conditions: dict[str, Column], last_sync: Column) -> list[Column]:
    status = zero_if_null("sync_status")
    manual_eligible = (
        conditions["org_allowed"] & conditions["with_credit"] & conditions["unclaimed"]
    )
    auto_eligible = (
        manual_eligible
        & conditions["approved"]
        & conditions["not_excluded"]
        & conditions["with_keyword"]
    )
    return [
        F.col("sync_status"),
        decode(status, SYNC_LABELS, status.cast("string")).alias("sync_label"),
        flag(status == SYNCED).alias("is_synced"),
        last_sync.alias("last_sync_ts"),
        flag(auto_eligible & (status == NOT_SYNCED)).alias("auto_ok"),
        flag(manual_eligible & (status != SYNCED)).alias("manual_ok"),
    ]


def _block_reason() -> Column:
    return first_match(
        (F.isnull("org_code"), "org_missing"),
        (F.isnotnull("org_reason"), F.col("org_reason")),
        (~holds(gates.is_deposit()), "no_credit"),
        (F.col("claimed"), "claimed"),
        default=decode("sync_status", _STATUS_REASONS, ""),
    )
