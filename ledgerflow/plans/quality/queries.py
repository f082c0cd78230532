"""Data quality reports that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import TableFolder
from ledgerflow.plans.quality import links


def dangling_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unset and dangling foreign key references."""
    return links.count_dangling_references(TableFolder(spark, data_dir))
