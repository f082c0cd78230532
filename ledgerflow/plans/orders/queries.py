"""Payment plan queries over a data folder. Jobs run in dry-run mode: no changes are persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings, TableFolder
from ledgerflow.plans.events import get_order_submissions
from ledgerflow.plans.orders import installments, previews


def installment_plan_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Apply staged payment plans to submitted orders, and return the resulting instalments of all orders."""
    ledger = Ledger.trial(spark, data_dir)
    return installments.rebuild_plans(
        ledger, get_order_submissions(ledger["doc_event"]), settings
    )


def staged_plan_enrichment(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Preview the instalments that each order would get if it were submitted now."""
    tables = TableFolder(spark, data_dir)
    return installments.enrich_staged_plans(tables, tables["purchase_order"], settings)


def staged_plan_checks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Validate the ratios, totals, sequence numbers and order line references of each staged plan."""
    return previews.validate_staged_plans(TableFolder(spark, data_dir), settings)


def installment_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which instalments the staged plans would add, remove or change."""
    return previews.diff_plans(TableFolder(spark, data_dir))
