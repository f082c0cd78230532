"""Deposit statistics for treasury and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.clock import start_of_month
from ledgerflow.functions.money import AMOUNT_TYPE
from ledgerflow.functions.rules import decode
from ledgerflow.functions.text import non_blank
from ledgerflow.operators.joins import lookup, salted_lookup
from ledgerflow.operators.medians import lower_median
from ledgerflow.operators.ranking import top_per_group
from ledgerflow.plans.bank.gates import deposits
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables

# 2^14 registers give a standard error of 0.8%, so a 5% error corresponds to six standard errors.
HLL_LG_CONFIG_K = 14


def estimate_distinct_counterparties(tables: Tables) -> DataFrame:
    """Estimate distinct counterparty accounts per organisation and month, per organisation, and overall.

    HyperLogLog sketches are built once, at the finest grain, and merged to produce the rollup totals.
    """
    return (
        deposits(tables)
        .filter((F.col("org_id") > 0) & F.isnotnull("txn_ts") & non_blank("cp_account"))
        .groupBy("org_id", start_of_month("txn_ts").alias("month"))
        .agg(
            F.count("*").alias("deposits"),
            F.hll_sketch_agg("cp_account", HLL_LG_CONFIG_K).alias("accounts"),
        )
        .rollup("org_id", "month")
        .agg(
            decode(F.grouping_id(), {0: "org_month", 1: "org"}, "all").alias("level"),
            F.sum("deposits").alias("deposits"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("counterparties"),
        )
        .select("level", "org_id", "month", "deposits", "counterparties")
    )


def draw_audit_sample(
    tables: Tables, seed: str = "audit-", rows_per_stratum: int = 10
) -> DataFrame:
    """Draw a sample stratified by organisation and sync status, reproducible from the seed and ids alone."""
    stratum_key = ["org_id", "sync_status"]
    hashed = deposits(tables).withColumn("lot", F.md5(F.concat(F.lit(seed), "txn_id")))
    stratum_sizes = hashed.groupBy(stratum_key).agg(F.count("*").alias("stratum_rows"))
    sample = top_per_group(hashed, stratum_key, ["lot", "txn_id"], rows_per_stratum)
    return lookup(sample, stratum_sizes, stratum_key, null_safe=True).select(
        "txn_id", *stratum_key, "position", "stratum_rows", "credit_amount"
    )


def find_outliers(
    tables: Tables, min_deposits: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Find deposits more than `mad_threshold` median absolute deviations above the median for their payer and currency."""
    payer_key = ["payer_id", "currency"]
    payer_deposits = deposits(tables).filter(F.col("payer_id") > 0)
    amount_counts = materialize(
        payer_deposits.groupBy(*payer_key, "credit_amount").count()
    )
    medians = materialize(
        lower_median(amount_counts, payer_key, "credit_amount")
        .filter(F.col("group_rows") >= min_deposits)
        .selectExpr(*payer_key, "median AS median_amount")
    )
    deviation = F.col("credit_amount") - F.col("median_amount")
    with_median = lookup(amount_counts, medians, payer_key, "inner", null_safe=True)
    abs_deviations = with_median.withColumn(
        "distance", F.abs(deviation).cast(AMOUNT_TYPE)
    )
    mad_by_payer = lower_median(
        abs_deviations, [*payer_key, "median_amount"], "distance"
    ).filter("median > 0")
    return (
        salted_lookup(payer_deposits, mad_by_payer, payer_key, "inner", null_safe=True)
        .filter(deviation > F.col("median") * mad_threshold)
        .withColumnsRenamed({"median": "deviation", "group_rows": "deposits"})
        .select(
            "txn_id",
            "payer_id",
            "credit_amount",
            "median_amount",
            "deviation",
            "deposits",
        )
    )
