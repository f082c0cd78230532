"""Host writeback queries. Jobs run in dry-run mode: nothing is sent and no changes are persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_collection, rehearse_notice
from ledgerflow.plans.host import daily, writeback


def host_writeback_export(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Run the daily claim, bank, bill and plan jobs, and return the changes the host must apply to its tables."""
    ledger = Ledger.trial(spark, data_dir)
    daily.run_day(
        ledger,
        ledger["doc_event"],
        Gateway(rehearse_collection),
        Gateway(rehearse_notice),
        settings,
    )
    return writeback.export_changes(ledger)
