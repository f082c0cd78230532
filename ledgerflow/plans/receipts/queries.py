"""Receipt queries that run against a data directory. Jobs execute as dry runs, so no changes are persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings, TableFolder
from ledgerflow.plans.events import latest_refusals
from ledgerflow.plans.receipts import bank_fields, conversion, lineage


def saved_claims_to_receipts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Approve the saved claims and create a receipt for each of their batches that now balances."""
    ledger = Ledger.trial(spark, data_dir)
    return conversion.process_saved_claims(
        ledger, latest_refusals(ledger["doc_event"]), settings
    )


def claim_backlog_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Create a receipt for every balanced batch and return the converted claims."""
    return conversion.convert_backlog(Ledger.trial(spark, data_dir), settings)


def receipt_bank_info_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the account and counterparty of every receipt line from the receipt's source claims."""
    return bank_fields.fill_bank_fields(Ledger.trial(spark, data_dir))


def receipt_bank_info_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source claims with missing bank data and receipt lines with no direct claim match."""
    return bank_fields.find_fill_exceptions(TableFolder(spark, data_dir))


def claims_converted_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims that appear on more than one receipt."""
    return lineage.find_duplicate_conversions(
        TableFolder(spark, data_dir)["receipt_line"]
    )


def receipt_amount_check(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Reconcile every receipt against its source claims."""
    return lineage.reconcile_receipt_amounts(TableFolder(spark, data_dir), settings)
