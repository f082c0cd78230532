"""Eligibility checks (gates) that a bank transaction must pass to be sent automatically.

The transaction must be an approved, unclaimed deposit of an in-scope organisation, with a non-excluded
counterparty and a keyword in its memo. The sweep job and the audit views evaluate the counterparty and keyword
gates differently, so both variants are defined here.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.rules import first_match, holds
from ledgerflow.functions.text import isin_ignore_case, non_blank, trim_whitespace
from ledgerflow.operators.joins import (
    drop_matching,
    semi_join,
    lookup,
    with_match_flag,
    salted_lookup,
)
from ledgerflow.operators.keywords import KeywordMatcher
from ledgerflow.operators.sizing import broadcast_if_small
from ledgerflow.plans.codes import APPROVED, NOT_SYNCED
from ledgerflow.plans.master import is_active, get_master_records
from ledgerflow.sources.tables import Tables


def is_deposit() -> Column:
    """Check whether a transaction has a positive credit amount."""
    return F.col("credit_amount") > 0


def is_approved() -> Column:
    """Check whether a document is approved."""
    return F.col("doc_status") == APPROVED


def is_new() -> Column:
    """Check whether a transaction's sync status is `NOT_SYNCED`. A null status does not match."""
    return F.col("sync_status") == NOT_SYNCED


def deposits(tables: Tables) -> DataFrame:
    """Return transactions with a positive credit amount."""
    return tables["bank_txn"].filter(is_deposit())


def org_in_scope(settings: Settings) -> Column:
    """Check whether an organisation's master record is active and its code is in `settings.allowed_orgs`."""
    return is_active() & F.col("code").isin(*settings.allowed_orgs)


def in_scope(txns: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Filter transactions to active, allowed organisations and add `org_code`."""
    orgs = get_master_records(tables, "org").filter(org_in_scope(settings))
    org_codes = orgs.selectExpr("master_id AS org_id", "code AS org_code")
    return lookup(txns, broadcast_if_small(org_codes), "org_id", "inner")


def _approved_claim_lines(tables: Tables) -> DataFrame:
    return semi_join(
        tables["claim_line"],
        tables["claim"].filter(is_approved()),
        "claim_id",
        unique=True,
    )


def with_claimed(
    txns: DataFrame, tables: Tables, *, shuffle: bool = False
) -> DataFrame:
    """Add `claimed`: whether an approved claim references `bank_seq_no`. Set `shuffle` to request a hash join."""
    join_fn = partial(salted_lookup, shuffle=shuffle)
    return with_match_flag(
        txns, _approved_claim_lines(tables), "bank_seq_no", "claimed", join=join_fn
    )


def unclaimed(txns: DataFrame, tables: Tables) -> DataFrame:
    """Return transactions whose `bank_seq_no` is not referenced by any approved claim."""
    return drop_matching(
        txns, _approved_claim_lines(tables), "bank_seq_no", join=salted_lookup
    )


def with_lowest_claim(txns: DataFrame, tables: Tables) -> DataFrame:
    """Add the minimum `claim_id` among approved claims that reference `bank_seq_no`, or null if there are none."""
    min_claim_ids = (
        _approved_claim_lines(tables)
        .groupBy("bank_seq_no")
        .agg(F.min("claim_id").alias("claim_id"))
    )
    return salted_lookup(txns, min_claim_ids, "bank_seq_no")


def filter_open_deposits(
    txns: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return approved, unclaimed deposits of in-scope organisations, regardless of sync status."""
    return unclaimed(
        in_scope(txns.filter(is_deposit() & is_approved()), tables, settings), tables
    )


def candidates(txns: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Return open `NOT_SYNCED` deposits for the sweep job. Deposits with a failed or null status are skipped."""
    return filter_open_deposits(txns.filter(is_new()), tables, settings)


def excluded_from_sending(settings: Settings) -> Column:
    """Check whether the sweep job excludes the counterparty (case-insensitive match)."""
    return isin_ignore_case("cp_name", settings.excluded_names)


def excluded_in_audit(settings: Settings) -> Column:
    """Check whether the audit views exclude the counterparty (exact match)."""
    return holds(F.col("cp_name").isin(*settings.excluded_names))


def active_keyword_rules(tables: Tables) -> DataFrame:
    """Return the active memo keyword rules."""
    return get_master_records(tables, "keyword").filter(is_active())


def literal_keywords(rules: DataFrame) -> KeywordMatcher:
    """Build the sweep job's matcher from trimmed, literal keywords. Blank rules are ignored."""
    valid_rules = rules.filter(non_blank("code")).withColumn(
        "keyword", trim_whitespace("code")
    )
    return KeywordMatcher(
        valid_rules.selectExpr("master_id AS rule_id", "keyword"), wildcards=False
    )


def pattern_keywords(rules: DataFrame, *, keep_empty: bool) -> KeywordMatcher:
    """Build the audit views' matcher from untrimmed wildcard patterns. An empty rule, if kept, matches any memo."""
    valid_rules = rules if keep_empty else rules.filter(F.col("code") != "")
    return KeywordMatcher(
        valid_rules.selectExpr("master_id AS rule_id", "code AS keyword"),
        wildcards=True,
    )


def with_route(
    txns: DataFrame, matcher: KeywordMatcher, settings: Settings
) -> DataFrame:
    """Add `route`: exclude for an excluded counterparty, send on a keyword match, else hold until the rules change."""
    route = first_match(
        (excluded_from_sending(settings), "exclude"),
        (F.col("route"), "send"),
        default="hold",
    )
    return matcher.flag(txns, "txn_id", "memo", "route").withColumn("route", route)
