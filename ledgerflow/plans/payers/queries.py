"""Customer reports that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import TableFolder
from ledgerflow.plans.payers import matching


def counterparty_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each deposit's counterparty name against the customer master and the recorded payer."""
    return matching.check_counterparty_names(TableFolder(spark, data_dir))


def fuzzy_payer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match counterparty names to customers for deposits with no known payer."""
    return matching.find_likely_payers(TableFolder(spark, data_dir))


def payer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customers that pay from the same bank accounts."""
    return matching.group_payers_by_account(TableFolder(spark, data_dir))
