"""Run each streaming job once over a whole data directory. No state is kept between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings
from ledgerflow.streaming.calls import track_delivery_health, track_notice_status
from ledgerflow.streaming.claim_batches import convert_releases, release_claim_batches
from ledgerflow.streaming.deposit_claims import pair_deposits_with_claims
from ledgerflow.streaming.installments import rebuild_submitted_plans


def stream_notice_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the notification status of each workflow from the call log stream."""
    ledger = Ledger.trial(spark, data_dir)
    return track_notice_status(ledger, ledger.sources.stream("sync_log"))


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly failure rates per channel from the call log stream."""
    ledger = Ledger.trial(spark, data_dir)
    return track_delivery_health(ledger, ledger.sources.stream("sync_log"))


def stream_claim_batches(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Release each batch of saved claims as soon as its total matches its deposit."""
    ledger = Ledger.trial(spark, data_dir)
    return release_claim_batches(ledger, ledger.sources.stream("doc_event"), settings)


def stream_claims_to_receipts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Create one receipt per release, even for equal deposits claimed consecutively, and return the converted claims."""
    ledger = Ledger.trial(spark, data_dir)
    release_claim_batches(ledger, ledger.sources.stream("doc_event"), settings)
    return convert_releases(ledger, settings)


def stream_deposit_claim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair incoming deposits with the incoming claim saves that reference them."""
    ledger = Ledger.trial(spark, data_dir)
    return pair_deposits_with_claims(
        ledger, ledger.sources.stream("bank_txn"), ledger.sources.stream("doc_event")
    )


def stream_installment_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Rebuild payment plans from the stream of order submissions."""
    ledger = Ledger.trial(spark, data_dir)
    return rebuild_submitted_plans(ledger, ledger.sources.stream("doc_event"), settings)
