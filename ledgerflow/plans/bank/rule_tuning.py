"""Reports for tuning memo keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import holds
from ledgerflow.functions.text import extract_terms
from ledgerflow.operators.ranking import rank_summary
from ledgerflow.plans.bank import gates
from ledgerflow.plans.codes import NOT_SYNCED
from ledgerflow.plans.master import is_active, get_master_records
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables


def count_keyword_hits(tables: Tables, settings: Settings) -> DataFrame:
    """Count the pending deposits that match each active keyword pattern, across all organisations.

    A keyword defined twice is counted twice. Keywords with no matches are omitted.
    """
    rules = gates.active_keyword_rules(tables)
    pending_txns = tables["bank_txn"].filter(
        gates.is_deposit()
        & gates.is_approved()
        & gates.is_new()
        & ~gates.excluded_in_audit(settings)
    )
    matches = gates.pattern_keywords(rules, keep_empty=True).matching_rules(
        pending_txns, "txn_id", "memo", "rules"
    )
    rule_hits = (
        matches.select(F.explode("rules").alias("master_id"))
        .groupBy("master_id")
        .count()
    )
    hits = (
        rule_hits.join(rules, "master_id")
        .groupBy(F.col("code").alias("keyword"))
        .agg(F.sum("count").alias("hits"))
    )
    return rank_summary(hits, F.desc("hits"), "keyword")


def compute_rule_impact(tables: Tables, settings: Settings) -> DataFrame:
    """Count each rule's matching candidates (`matches`) and those no other active rule matches (`decisive`).

    `decisive` is the number of deposits lost by disabling an active rule, or gained by enabling an inactive one.
    """
    rules = get_master_records(tables, "keyword").withColumn(
        "active", holds(is_active())
    )
    txns = tables["bank_txn"].filter(~gates.excluded_from_sending(settings))
    pending_txns = gates.candidates(txns, tables, settings)
    for output_col, rule_subset in (
        ("enabled", rules.filter("active")),
        ("disabled", rules.filter("NOT active")),
    ):
        pending_txns = gates.literal_keywords(rule_subset).matching_rules(
            pending_txns, "txn_id", "memo", output_col
        )
    no_other_active_match = F.size(F.array_remove("enabled", F.col("master_id"))) == 0
    counts = (
        pending_txns.select(
            "enabled", F.explode(F.concat("enabled", "disabled")).alias("master_id")
        )
        .groupBy("master_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(no_other_active_match).alias("decisive"),
        )
    )
    return rules.join(counts, "master_id", "left").select(
        F.col("master_id").alias("rule_id"),
        F.col("code").alias("keyword"),
        "active",
        zero_if_null("matches").alias("matches"),
        zero_if_null("decisive").alias("decisive"),
    )


def find_job_view_mismatches(tables: Tables, settings: Settings) -> DataFrame:
    """Return open deposits on which the sweep job and the audit view disagree, flagging the checks that differ."""
    rules = gates.active_keyword_rules(tables)
    txns = gates.filter_open_deposits(
        tables["bank_txn"].filter(zero_if_null("sync_status") == NOT_SYNCED),
        tables,
        settings,
    )
    txns = gates.literal_keywords(rules).flag(txns, "txn_id", "memo", "job_keyword")
    txns = gates.pattern_keywords(rules, keep_empty=True).flag(
        txns, "txn_id", "memo", "view_keyword"
    )
    job_status_ok = F.isnotnull("sync_status")
    job_name_ok = ~gates.excluded_from_sending(settings)
    view_name_ok = ~gates.excluded_in_audit(settings)
    job_keyword_ok = F.col("job_keyword")
    view_keyword_ok = F.col("view_keyword")
    return txns.select(
        "txn_id",
        (job_status_ok & job_name_ok & job_keyword_ok).alias("job_sends"),
        (view_name_ok & view_keyword_ok).alias("view_allows"),
        (~job_status_ok).alias("status_differs"),
        (job_name_ok != view_name_ok).alias("name_differs"),
        (job_keyword_ok != view_keyword_ok).alias("keyword_differs"),
    ).filter("job_sends <> view_allows")


def find_frequent_held_terms(
    tables: Tables, settings: Settings, min_percent: float = 2
) -> DataFrame:
    """Suggest keywords: return terms found in the memos of at least `min_percent` percent of held deposits.

    Exact counts cost no more than an approximate sketch here, since each task pre-aggregates before the shuffle.
    """
    matcher = gates.literal_keywords(gates.active_keyword_rules(tables))
    routed_txns = gates.with_route(
        gates.candidates(tables["bank_txn"], tables, settings), matcher, settings
    )
    # Append an empty-string sentinel to each memo's terms; its count is the total number of held deposits.
    term = F.explode(F.array_append(extract_terms("memo"), "")).alias("term")
    term_counts = materialize(
        routed_txns.filter("route = 'hold'").select(term).groupBy("term").count()
    )
    held_count = term_counts.filter("term = ''").select("count").scalar()
    return term_counts.select(
        "term", F.col("count").alias("estimate"), held_count.alias("held")
    ).filter(
        (F.col("term") != "") & (F.col("estimate") * 100 >= F.col("held") * min_percent)
    )
