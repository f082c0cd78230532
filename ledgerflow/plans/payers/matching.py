"""Match deposit counterparties against the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import first_match
from ledgerflow.functions.text import (
    normalize_name,
    is_blank,
    non_blank,
    empty_if_null,
    trim_whitespace,
)
from ledgerflow.operators.components import group_by_shared_tokens
from ledgerflow.operators.joins import drop_matching, semi_join, lookup, salted_lookup
from ledgerflow.operators.similarity import nearest_texts
from ledgerflow.plans.bank.gates import deposits
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables


def check_counterparty_names(tables: Tables) -> DataFrame:
    """Check whether each deposit's counterparty name matches a customer, and whether that is the recorded payer."""
    payers = tables["payer"].select(
        "payer_id", empty_if_null(trim_whitespace("payer_name")).alias("name")
    )
    payers_by_name = (
        payers.filter("name <> ''")
        .groupBy("name")
        .agg(F.count("*").alias("namesakes"), F.min("payer_id").alias("name_payer_id"))
    )
    enriched_deposits = salted_lookup(
        deposits(tables).withColumn("name", trim_whitespace("cp_name")),
        payers_by_name,
        "name",
    )
    finding = first_match(
        (is_blank("name"), "no_name"),
        (F.isnull("namesakes"), "not_in_master"),
        (F.col("name") == F.col("recorded_name"), "confirmed"),
        (F.isnull("recorded_name"), "payer_missing"),
        default="other_payer",
    )
    return salted_lookup(
        enriched_deposits, payers.withColumnRenamed("name", "recorded_name"), "payer_id"
    ).select(
        "txn_id",
        zero_if_null("namesakes").alias("namesakes"),
        "name_payer_id",
        finding.alias("finding"),
    )


def find_nearest_payers(counterparties: DataFrame, payers: DataFrame) -> DataFrame:
    """Match each distinct `cp_name` to the closest customer name within an edit distance of two.

    Matching ignores character width, ASCII case and whitespace. Ties are broken by the lowest `payer_id`.
    """
    distinct_names = (
        counterparties.filter(non_blank("cp_name")).select("cp_name").distinct()
    )
    customers = materialize(
        payers.filter(non_blank("payer_name"))
        .groupBy(normalize_name("payer_name").alias("name"))
        .agg(F.min("payer_id").alias("payer_id"))
    )
    distinct_names = materialize(
        lookup(
            distinct_names.withColumn("name", normalize_name("cp_name")),
            customers,
            "name",
        )
    )
    unmatched_names = distinct_names.filter(F.isnull("payer_id")).drop("payer_id")
    fuzzy_matches = nearest_texts(
        unmatched_names.select("name").distinct(), customers
    ).toDF("name", "distance", "payer_id")
    exact_matches = distinct_names.filter(F.isnotnull("payer_id")).selectExpr(
        "cp_name", "payer_id", "0 AS distance"
    )
    return exact_matches.unionByName(
        lookup(unmatched_names, fuzzy_matches, "name", "inner").drop("name")
    )


def find_likely_payers(tables: Tables) -> DataFrame:
    """Return the best customer match for each counterparty name on deposits with no known payer."""
    unassigned_deposits = drop_matching(
        deposits(tables), tables["payer"], "payer_id", unique=True
    )
    return find_nearest_payers(unassigned_deposits, tables["payer"])


def group_payers_by_account(tables: Tables) -> DataFrame:
    """Assign each customer to a connected component, linking customers transitively through shared bank accounts."""
    payer_accounts = (
        deposits(tables)
        .filter((F.col("payer_id") > 0) & non_blank("cp_account"))
        .select("payer_id", "cp_account")
    )
    payers = tables["payer"].select("payer_id")
    edges = semi_join(
        payer_accounts.distinct(), payers, "payer_id", unique=True
    ).unionByName(payers, allowMissingColumns=True)
    groups = group_by_shared_tokens(edges, "payer_id", "cp_account")
    return groups.selectExpr(
        "payer_id", "group_id", "members AS payers", "tokens AS accounts"
    )
