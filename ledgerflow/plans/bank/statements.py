"""Load raw bank statement lines: deduplicate valid lines and quarantine duplicate and invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.clock import start_of_month
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import first_match
from ledgerflow.functions.text import is_blank
from ledgerflow.operators.joins import lookup
from ledgerflow.plans.master import with_master
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import Tables

LOADED_TABLE = "statement_line"
QUARANTINE_TABLE = "statement_quarantine"
# Rows that match on these columns are duplicate imports of the same statement line.
_DEDUP_KEY = ["org_id", "bank_seq_no", "txn_ts", "_credit", "_debit"]


def with_verdicts(tables: Tables) -> DataFrame:
    """Return every raw line with its `verdict`, `month` and, if valid, the `kept_txn_id` of its first import."""
    raw = tables["bank_txn"]
    validation_error = first_match(
        (F.isnull("txn_ts"), "no_time"),
        (F.isnull("org_exists"), "unknown_org"),
        (is_blank("bank_seq_no"), "no_serial"),
        ((F.col("_credit") == 0) == (F.col("_debit") == 0), "bad_amount"),
    )
    validated = (
        with_master(raw, tables, "org", org_exists=F.lit(True))
        .withColumns(
            {
                "_credit": zero_if_null("credit_amount"),
                "_debit": zero_if_null("debit_amount"),
            }
        )
        .withColumn("_fault", validation_error)
    )
    # Join back only the keys that have duplicates, which is usually a small set.
    duplicate_keys = materialize(
        validated.filter(F.isnull("_fault"))
        .groupBy(_DEDUP_KEY)
        .agg(F.min("txn_id").alias("_first"), F.count("*").alias("_imports"))
        .filter("_imports > 1")
    )
    verdict = F.coalesce(
        "_fault",
        F.when(F.col("txn_id") > F.col("_first"), "duplicate").otherwise("loaded"),
    )
    return lookup(validated, duplicate_keys, _DEDUP_KEY).select(
        *raw.columns,
        verdict.alias("verdict"),
        F.when(F.isnull("_fault"), F.coalesce("_first", "txn_id")).alias("kept_txn_id"),
        start_of_month("txn_ts").alias("month"),
    )


def load_statements(ledger: Ledger) -> DataFrame:
    """Write valid, deduplicated lines to `statement_line` and the rest to `statement_quarantine`, partitioned by month.

    Returns the verdict of every line, read back from the two tables.
    """
    destination = F.when(F.col("verdict") == "loaded", LOADED_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    written = ledger.write_split(
        "statement",
        with_verdicts(ledger),
        destination,
        [LOADED_TABLE, QUARANTINE_TABLE],
        ["month"],
    )
    ledger.commit(replaced=written)
    return (
        ledger[LOADED_TABLE]
        .unionByName(ledger[QUARANTINE_TABLE])
        .select("txn_id", "verdict", "kept_txn_id", "month")
    )
