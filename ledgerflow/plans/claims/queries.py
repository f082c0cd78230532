"""Claim queries over a data directory. Jobs execute as dry runs, so no changes are persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings, TableFolder
from ledgerflow.plans.claims import (
    bank_info,
    batches,
    documents,
    releases,
    saves,
    subsets,
)


def claim_bank_info(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Return each claim's settlement type, own bank account and counterparty."""
    return bank_info.get_bank_info(TableFolder(spark, data_dir), settings)


def inner_account_match(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Match each claim's bank account to an internal account."""
    return bank_info.match_inner_accounts(TableFolder(spark, data_dir), settings)


def claim_detail_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the bank fields of every allocation row from its claim's first line."""
    return bank_info.sync_details(Ledger.trial(spark, data_dir))


def claim_status_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required approval steps and resulting status for each saved claim."""
    tables = TableFolder(spark, data_dir)
    return saves.compute_status_transitions(tables["claim"], tables["doc_event"])


def merge_refusal_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one readable error message for each refused claim save."""
    return saves.build_refusal_messages(TableFolder(spark, data_dir)["doc_event"])


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each claim's amounts, with validity intervals."""
    return saves.build_amount_history(TableFolder(spark, data_dir)["doc_event"])


def claim_save_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert save events into the stored claims and their lines."""
    ledger = Ledger.trial(spark, data_dir)
    return saves.apply_saves(ledger, ledger["doc_event"])


def claim_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each claim as one nested document with its lines, allocations and receipts."""
    return documents.export_documents(Ledger.trial(spark, data_dir))


def claim_serial_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster claims that are connected by shared bank serial numbers."""
    return documents.cluster_claims_by_serial(
        TableFolder(spark, data_dir)["claim_line"]
    )


def claim_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Return whether each claim is eligible for batching, or the reason it is not."""
    return batches.check_eligibility(TableFolder(spark, data_dir), settings)


def claim_batch_balance(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Reconcile each batch's open claims against its deposit."""
    return batches.compute_batch_balance(TableFolder(spark, data_dir), settings)


def batch_key_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Find batch keys shared by claims on different deposits."""
    return batches.find_key_collisions(TableFolder(spark, data_dir), settings)


def batch_blocking_claims(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Find claims whose removal alone would balance an unbalanced batch."""
    return batches.find_blocking_claims(TableFolder(spark, data_dir), settings)


def claim_subset_matching(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Split over-claimed and colliding batches into groups of claims that each cover the deposit."""
    return subsets.find_covering_groups(TableFolder(spark, data_dir), settings)


def claim_batch_replay(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Replay all save events in order and summarise each batch's released and open claims."""
    return releases.replay(Ledger.trial(spark, data_dir), settings)
