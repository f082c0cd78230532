"""Call log queries over a data directory. Jobs are dry runs: no requests are sent and no changes are persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings, TableFolder
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_resend
from ledgerflow.plans.calls import health, history, reconcile, replies, steps, templates


def classify_collection_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each deposit reply as accepted or not accepted."""
    return replies.classify_collection_calls(TableFolder(spark, data_dir)["sync_log"])


def classify_workflow_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reply to a paid-bill notice as a success or by failure type."""
    return replies.classify_workflow_calls(TableFolder(spark, data_dir)["sync_log"])


def parse_step_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each save, submit and approve reply into a verdict, a document and an error message."""
    return steps.parse_step_calls(TableFolder(spark, data_dir)["sync_log"])


def claim_api_chain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each claim's progress through the save, submit and approve steps."""
    return steps.summarize_chain_outcomes(TableFolder(spark, data_dir)["sync_log"])


def daily_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures and retries per channel and day."""
    return health.build_daily_summary(TableFolder(spark, data_dir)["sync_log"])


def gateway_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which nearly every call failed, and count the affected documents."""
    return health.find_outage_windows(TableFolder(spark, data_dir)["sync_log"])


def failure_reply_templates(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Group failed calls by reply template and flag new templates."""
    return templates.extract_failure_templates(
        TableFolder(spark, data_dir)["sync_log"], settings
    )


def sync_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive calls, and return the latest call for each document."""
    return history.compact_log(Ledger.trial(spark, data_dir))


def status_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions and bills whose status is inconsistent with the call log."""
    return reconcile.find_status_mismatches(TableFolder(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deposits that the workflow system accepted more than once."""
    return reconcile.find_duplicate_deliveries(TableFolder(spark, data_dir))


def logged_request_audit(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Verify the signature of each logged request and detect statement lines modified after sending."""
    return reconcile.audit_requests(TableFolder(spark, data_dir), settings)


def resend_unaccepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend the stored requests that were never accepted."""
    return reconcile.resend_unaccepted(
        Ledger.trial(spark, data_dir), Gateway(rehearse_resend)
    )
