"""Suggest a deposit's payer from historical payments with the same counterparty account and name.

There is one class per customer, far too many for a classifier with per-class weights. Instead, the model is a lookup
table that maps each account, name and (account, name) pair to its most frequent payer and that payer's vote share.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.clock import start_of_day
from ledgerflow.functions.rules import holds
from ledgerflow.functions.text import normalize_name, non_blank
from ledgerflow.operators.joins import lookup, with_match_flag
from ledgerflow.plans.bank.gates import deposits
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger

logger = logging.getLogger(__name__)

PAYER_FEATURES_TABLE = "payer_clue"
# Added to each feature's total vote count so that a single observation does not give full confidence.
SMOOTHING = 0.5


def learn_payer_features(history: DataFrame, payers: DataFrame) -> DataFrame:
    """Return the top `payer_id` and its `strength` per feature (`clue`). A master data name counts as one vote."""
    master_names = payers.selectExpr("payer_id", "payer_name AS cp_name", "1L AS count")
    counts = (
        history.groupBy("payer_id", "cp_name", "cp_account")
        .count()
        .unionByName(master_names, allowMissingColumns=True)
    )
    return (
        _with_features(counts)
        .groupBy("clue", "payer_id")
        .agg(F.sum("count").alias("votes"))
        .groupBy("clue")
        .agg(
            F.min_by("payer_id", F.struct(-F.col("votes"), "payer_id")).alias(
                "payer_id"
            ),
            (F.max("votes") / (F.sum("votes") + SMOOTHING)).alias("strength"),
        )
    )


def suggest_payers(txns: DataFrame, features: DataFrame) -> DataFrame:
    """Add `suggested_payer_id` and its `confidence`; both are null for transactions with no known features.

    Each feature adds its strength, converted to odds, to its payer's score. The input `payer_id` is ignored.
    """
    odds = (F.col("strength") / (1 - F.col("strength"))).cast("decimal(28,6)")
    suggestions = (
        lookup(
            _with_features(txns.select("txn_id", "cp_name", "cp_account")),
            features,
            "clue",
            "inner",
        )
        .repartition("txn_id")
        .groupBy("txn_id", "payer_id")
        .agg(F.sum(odds).cast("double").alias("odds"))
        .groupBy("txn_id")
        .agg(
            F.min_by("payer_id", F.struct(-F.col("odds"), "payer_id")).alias(
                "suggested_payer_id"
            ),
            (F.max("odds") / (F.sum("odds") + 1)).alias("confidence"),
        )
    )
    return txns.join(suggestions, "txn_id", "left")


def train_payer_model(ledger: Ledger, cutoff_date: date) -> DataFrame:
    """Train on assigned deposits before `cutoff_date`, save the model and its accuracy, and score the rest."""
    txns = with_match_flag(
        deposits(ledger), ledger["payer"], "payer_id", "assigned", unique=True
    )
    is_train = F.col("assigned") & holds(F.col("txn_ts") < start_of_day(cutoff_date))
    features = ledger.write(
        PAYER_FEATURES_TABLE,
        learn_payer_features(txns.filter(is_train), ledger["payer"]),
    )
    suggestions = materialize(
        suggest_payers(txns.filter(~is_train), ledger.read(features)).selectExpr(
            "txn_id",
            "suggested_payer_id",
            "confidence",
            "payer_id AS recorded_payer_id",
            "assigned",
        )
    )
    accuracy = suggestions.filter("assigned").selectExpr(
        "count(*) AS examples",
        "avg(int(suggested_payer_id <=> recorded_payer_id)) AS accuracy",
    )
    metrics = ledger.write("payer_suggestion_quality", accuracy)
    ledger.commit(
        replaced={PAYER_FEATURES_TABLE: features, "payer_suggestion_quality": metrics}
    )
    logger.info(
        "payer suggestions on the later deposits: %s",
        ledger.read(metrics).first().asDict(),
    )
    return suggestions.drop("assigned")


def _with_features(df: DataFrame) -> DataFrame:
    account, name = F.col("_account"), F.col("_name")
    feature_hashes = F.array(
        F.when(account.isNotNull(), F.xxhash64(F.lit("account"), account)),
        F.when(name.isNotNull(), F.xxhash64(F.lit("name"), name)),
        F.when(
            account.isNotNull() & name.isNotNull(),
            F.xxhash64(F.lit("both"), account, name),
        ),
    )
    return (
        df.withColumn("_account", F.when(non_blank("cp_account"), F.col("cp_account")))
        .withColumn("_name", F.when(non_blank("cp_name"), normalize_name("cp_name")))
        .withColumn("clue", F.explode(feature_hashes))
        .filter(F.isnotnull("clue"))
    )
