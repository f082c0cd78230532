"""Predict the probability that a deposit is claimed, and the probability that the workflow system rejects it.

Both models are logistic regressions on hashed statement line features. They are trained on deposits before a
cutoff date and evaluated on the rest. Sync statuses are excluded from the features because they leak the label.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.clock import start_of_day
from ledgerflow.functions.rules import first_match
from ledgerflow.functions.text import is_blank, non_blank, empty_if_null, extract_terms
from ledgerflow.operators.joins import lookup
from ledgerflow.plans.bank.gates import deposits, with_claimed
from ledgerflow.plans.bank.records import LENGTH_LIMITS
from ledgerflow.plans.calls.history import call_order, filter_keyed_calls
from ledgerflow.plans.calls.replies import collection_accepted
from ledgerflow.plans.codes import COLLECTION
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import Tables

logger = logging.getLogger(__name__)

NUM_HASH_FEATURES = 2**14
SCORE_BINS = 10_000


@dataclass(frozen=True)
class DepositClassifier:
    """A binary classifier for deposits.

    Attributes:
        name: the model's name in the ledger; its metrics are written to the table `<name>_quality`.
        label: the name of the boolean label column.
        examples: returns the labelled deposits.
        traits: returns a deposit's features as an array of strings.
    """

    name: str
    label: str
    examples: Callable[[Tables], DataFrame]
    traits: Callable[[], Column]

    def train(self, ledger: Ledger, cutoff_date: date) -> DataFrame:
        """Train on examples before `cutoff_date`, save the model and its metrics, and return test set predictions."""
        is_train = F.col("txn_ts") < start_of_day(cutoff_date)
        examples = self.examples(ledger).select(
            "txn_id", "txn_ts", self.label, self.traits().alias("traits")
        )
        examples = materialize(examples)
        # Most deposits share the same features, so fit on distinct (features, label) pairs weighted by count.
        weighted_examples = (
            examples.filter(is_train)
            .groupBy("traits", F.col(self.label).cast("double").alias("label"))
            .count()
        )
        model, marks = None, {}
        if not examples.filter(is_train).isEmpty():
            regression = LogisticRegression(
                weightCol="count", maxIter=15, regParam=0.003, standardization=False
            )
            model = regression.fit(_with_features(weighted_examples))
            marks[self.name] = ledger.new_folder(self.name)
            model.save(marks[self.name])
        predictions = _with_probability(examples.filter(~is_train), model).select(
            "txn_id", "probability", self.label
        )
        metrics = ledger.write(
            f"{self.name}_quality", evaluate_predictions(predictions, self.label)
        )
        ledger.commit(replaced={f"{self.name}_quality": metrics}, marks=marks)
        logger.info(
            "%s on the later deposits: %s",
            self.name,
            ledger.read(metrics).first().asDict(),
        )
        return predictions

    def score(self, ledger: Ledger, txns: DataFrame) -> DataFrame:
        """Score new statement lines with the saved model, adding a `probability` column."""
        model = LogisticRegressionModel.load(ledger.marks[self.name])
        return _with_probability(
            txns.withColumn("traits", self.traits()), model
        ).select(*txns.columns, "probability")


def evaluate_predictions(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the number of `examples`, the `auc` over binned probabilities, and the `brier` score."""
    bins = predictions.groupBy(
        F.floor(F.col("probability") * SCORE_BINS).alias("bin")
    ).agg(
        F.count_if(label_col).alias("yes"),
        F.count_if(~F.col(label_col)).alias("no"),
        F.sum((F.col("probability") - F.col(label_col).cast("double")) ** 2).alias(
            "squared_error"
        ),
    )
    negatives_below = F.sum("no").over(Window.orderBy("bin")) - F.col("no") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(yes + no), 0) AS examples",
        "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS auc",
        "sum(squared_error) / sum(yes + no) AS brier",
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(df)


def _with_probability(
    df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    if model is None:
        return df.withColumn("probability", F.lit(0.5))
    return model.transform(_with_features(df)).withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def _encode_features(**features: Column) -> Column:
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def _field_completeness(name: str) -> Column:
    return first_match(
        (empty_if_null(name) == "", "empty"),
        (is_blank(name), "blank"),
        (F.length(name) > LENGTH_LIMITS[name], "long"),
    )


def _payment_features() -> Column:
    """Build features that distinguish customer payments from interest, refunds and intercompany transfers."""
    txn_features = _encode_features(
        org=F.col("org_id"),
        has_payer=F.col("payer_id") > 0,
        size=F.floor(F.log2("credit_amount")),
        account_length=F.length("cp_account"),
    )
    return F.concat(txn_features, extract_terms("memo"))


def _completeness_features() -> Column:
    """Build features that mirror the receiver's validation: field presence and length limits."""
    fields = {
        name: _field_completeness(name)
        for name in ("bank_seq_no", "account_no", "cp_name", "cp_account", "memo")
    }
    return _encode_features(
        org=F.col("org_id"),
        has_payer=F.col("payer_id") > 0,
        has_debit=F.isnotnull("debit_amount"),
        **fields,
    )


def _claim_examples(tables: Tables) -> DataFrame:
    return with_claimed(deposits(tables).filter(non_blank("bank_seq_no")), tables)


def _delivery_examples(tables: Tables) -> DataFrame:
    first_calls = (
        filter_keyed_calls(tables["sync_log"], COLLECTION)
        .groupBy(F.col("log_key").alias("bill_no"))
        .agg(F.min_by(~collection_accepted(), call_order()).alias("failed"))
    )
    return lookup(deposits(tables), first_calls, "bill_no", "inner")


CLAIM_LIKELIHOOD = DepositClassifier(
    "claim_likelihood", "claimed", _claim_examples, _payment_features
)
DELIVERY_FAILURE = DepositClassifier(
    "delivery_failure", "failed", _delivery_examples, _completeness_features
)
