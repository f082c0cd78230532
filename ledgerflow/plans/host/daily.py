"""Run the daily jobs in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.config import Settings
from ledgerflow.operators.delivery import Gateway
from ledgerflow.plans import dispatch
from ledgerflow.plans.bank import feed
from ledgerflow.plans.bills import notices
from ledgerflow.plans.events import latest_refusals
from ledgerflow.plans.receipts.conversion import process_saved_claims
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.overlay import MUTABLE_TABLES


def run_day(
    ledger: Ledger,
    events: DataFrame,
    deposits: Gateway,
    bills: Gateway,
    settings: Settings,
) -> None:
    """Convert the newly saved claims, sweep deposits and bills, and rebuild the plans of newly submitted orders.

    Claims are processed first so that newly claimed deposits are not sent. Each job commits independently
    and tracks its own progress, so an interrupted run is safe to retry.
    """

    def convert_claims(save_events: DataFrame) -> DataFrame:
        return process_saved_claims(ledger, latest_refusals(save_events), settings)

    ledger.retire_changes(*MUTABLE_TABLES)
    dispatch.process_new_saves(ledger, events, "convert_saved_claims", convert_claims)
    feed.sweep(ledger, deposits, settings)
    notices.sweep(ledger, bills, settings)
    dispatch.handle_submissions(ledger, events, settings)
