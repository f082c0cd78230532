"""Bank transaction queries over a data directory. Jobs are dry runs: nothing is sent and no changes are persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings, TableFolder
from ledgerflow.operators.delivery import Gateway
from ledgerflow.operators.senders import rehearse_collection
from ledgerflow.plans.bank import audit, feed, records, rule_tuning, statements
from ledgerflow.plans.events import get_bank_pushes


def bank_feed_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Send new, unclaimed deposits that match a memo keyword, and return each candidate's outcome."""
    return feed.sweep(
        Ledger.trial(spark, data_dir), Gateway(rehearse_collection), settings
    )


def bank_sweep_preview(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Preview which deposits the next sweep would send, exclude or hold."""
    routed_txns = feed.route_candidates(TableFolder(spark, data_dir), settings)
    return routed_txns.select(
        "txn_id", "bill_no", "org_code", "credit_amount", "cp_name", "memo", "route"
    )


def bank_manual_push(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Validate and send manually selected transactions."""
    ledger = Ledger.trial(spark, data_dir)
    return feed.manual_push(
        ledger,
        get_bank_pushes(ledger["doc_event"]),
        Gateway(rehearse_collection),
        settings,
    )


def bank_feed_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sync statuses from the call log so that accepted deposits are not resent."""
    return feed.recover_statuses(Ledger.trial(spark, data_dir))


def manual_push_run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Count the selected transactions that pass and fail validation for each manual push."""
    tables = TableFolder(spark, data_dir)
    return feed.summarize_manual_pushes(
        tables, get_bank_pushes(tables["doc_event"]), settings
    )


def bank_audit_all(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Return every transaction's eligibility gate results and publish them as the SQL view `bank_audit_all`."""
    return audit.publish_audit_all(TableFolder(spark, data_dir), settings)


def bank_audit_in_scope(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Show what blocks each transaction in scope, newest first, and publish the view `bank_audit_in_scope`."""
    return audit.publish_audit_in_scope(TableFolder(spark, data_dir), settings)


def bank_missing_keyword(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List deposits blocked only by a missing memo keyword."""
    return audit.find_deposits_missing_keyword(TableFolder(spark, data_dir), settings)


def bank_stuck_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List deposits that pass every eligibility gate but have not been sent."""
    return audit.find_stuck_transactions(TableFolder(spark, data_dir), settings)


def bank_failed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions that failed to sync, with the latest response."""
    return audit.find_failed_transactions(TableFolder(spark, data_dir))


def block_reason_counts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Rank block reasons by transaction count."""
    return audit.count_block_reasons(TableFolder(spark, data_dir), settings)


def bank_gate_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Count the transactions remaining after each eligibility gate, per organisation and month."""
    return audit.build_gate_funnel(TableFolder(spark, data_dir), settings)


def keyword_hit_counts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Rank active memo keywords by the number of pending deposits they match."""
    return rule_tuning.count_keyword_hits(TableFolder(spark, data_dir), settings)


def keyword_rule_impact(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Report the impact of enabling or disabling each memo keyword rule."""
    return rule_tuning.compute_rule_impact(TableFolder(spark, data_dir), settings)


def sweep_audit_disagreements(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List deposits whose eligibility differs between the sweep job and the audit view, with the cause."""
    return rule_tuning.find_job_view_mismatches(TableFolder(spark, data_dir), settings)


def frequent_held_memo_terms(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Suggest keywords from the memos of deposits held because no keyword matched."""
    return rule_tuning.find_frequent_held_terms(TableFolder(spark, data_dir), settings)


def bank_statement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid statement lines by month and quarantine invalid and duplicate lines."""
    return statements.load_statements(Ledger.trial(spark, data_dir))


def collection_records(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Map each transaction to the workflow system's string fields."""
    return records.export_records(Ledger.trial(spark, data_dir), settings)


def collection_outbox(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Store a signed, form-encoded request for each unsent deposit."""
    return records.fill_outbox(Ledger.trial(spark, data_dir), settings)


def collection_record_validation(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List deposit fields that the receiver would reject as missing or too long."""
    return records.find_validation_errors(TableFolder(spark, data_dir), settings)
