"""Deposit reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Settings, TableFolder
from ledgerflow.plans.deposits import claiming, month_end, statistics, trace


def deposit_claim_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Show how much of each deposit is claimed and how much is open."""
    return claiming.compute_claim_coverage(TableFolder(spark, data_dir), settings)


def claim_deposit_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List the claims that do not match their referenced deposit, or that reference an unknown one."""
    return claiming.find_claim_mismatches(TableFolder(spark, data_dir), settings)


def unclaimed_deposit_aging(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Sum the unclaimed deposits by organisation, currency and age."""
    return claiming.compute_unclaimed_aging(TableFolder(spark, data_dir), settings)


def top_unclaimed_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each organisation's five largest unclaimed deposits per currency."""
    return claiming.find_largest_unclaimed(TableFolder(spark, data_dir))


def deposit_to_receipt_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each deposit's stage in the deposit-to-receipt process."""
    return trace.trace_deposits(TableFolder(spark, data_dir))


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from deposit to acceptance for each organisation."""
    return trace.estimate_delay_quantiles(TableFolder(spark, data_dir))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each organisation's distinct counterparty accounts, by month and overall."""
    return statistics.estimate_distinct_counterparties(TableFolder(spark, data_dir))


def deposit_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of deposits, stratified by organisation and sync status."""
    return statistics.draw_audit_sample(TableFolder(spark, data_dir))


def unusual_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deposits that are unusually large for their payer."""
    return statistics.find_outliers(TableFolder(spark, data_dir))


def monthly_bank_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's deposits with booked receipts, and carry the unbooked balance forward."""
    return month_end.reconcile_bank_to_book(TableFolder(spark, data_dir))
