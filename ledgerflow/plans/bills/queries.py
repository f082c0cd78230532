"""Bill queries over a data directory. Jobs are dry runs: no requests are sent and no changes are persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings, TableFolder
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_notice
from ledgerflow.plans.bills import notices
from ledgerflow.plans.events import get_bill_notices


def paid_bill_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Notify the workflow system of paid payments and refunds, retrying earlier failures."""
    return notices.sweep(
        Ledger.trial(spark, data_dir), Gateway(rehearse_notice), settings
    )


def paid_bill_manual_notice(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Validate manually confirmed bills and send their notices."""
    ledger = Ledger.trial(spark, data_dir)
    return notices.manual_notice(
        ledger,
        get_bill_notices(ledger["doc_event"]),
        Gateway(rehearse_notice),
        settings,
    )


def paid_bill_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Repair notice statuses from the call log and show which bills are still due."""
    return notices.recover(Ledger.trial(spark, data_dir), settings)


def bill_notice_audit(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Report whether the next sweep will send a notice for each payment and refund, or why it will be skipped."""
    return notices.audit_notices(TableFolder(spark, data_dir)["pay_bill"], settings)


def notice_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bills with repeated notice failures."""
    return notices.find_retry_backlog(TableFolder(spark, data_dir))
