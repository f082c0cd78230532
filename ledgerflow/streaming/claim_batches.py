"""Buffer saved claims per batch and release them as soon as their total matches the deposit.

State is kept in the open claims table rather than a per-key state store: a re-saved claim can move to another
batch, but only if its previous batch has not released it, so the state cannot be isolated by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.operators.joins import (
    drop_matching,
    lookup,
    with_match_flag,
    prefilter_by_keys,
)
from ledgerflow.plans.claims.bank_info import COUNTERPARTY_COLUMNS
from ledgerflow.plans.claims.batches import BATCH_KEY
from ledgerflow.plans.claims.releases import (
    get_latest_saves_per_run,
    screen_saves,
    apply_saves,
)
from ledgerflow.plans.claims.saves import upsert_claims
from ledgerflow.plans.events import claim_saves
from ledgerflow.plans.receipts.conversion import (
    approve_saved_claims,
    convert_groups,
    exclude_converted_groups,
)
from ledgerflow.plans.receipts.corrections import RECEIPTS_TABLE, reverse_receipts
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Dataset, Ledger
from ledgerflow.streaming.runner import Changes, run_available_now

ARRIVALS_TABLE = "claim_batches"
JOURNAL_TABLE = "claim_save_journal"
OPEN_CLAIMS_TABLE = "open_claim"
RELEASES_TABLE = "claim_release"
CONFLICTS_TABLE = "release_conflict"
# Beyond this many hops, finding the saves connected to a late save costs more than a full replay.
MAX_HOPS = 6
_LAST_RUN = "claim_batches_last_run"


def release_claim_batches(
    ledger: Ledger, events: DataFrame, settings: Settings
) -> DataFrame:
    """Process the `events` stream, upsert released claims into `claim_release`, and return all active releases.

    Saves normally arrive in run order and are applied incrementally to the open claims. If one arrives late, for
    a run that is already processed, the affected batches are replayed from the save journal and only the changes
    are written: a release that is no longer valid is marked `voided`.
    """
    run_available_now(
        claim_saves(events),
        ledger,
        ARRIVALS_TABLE,
        lambda micro_batch: _process_micro_batch(ledger, micro_batch, settings),
    )
    return _filter_active_releases(ledger[RELEASES_TABLE]).select(
        "claim_id", "run_id", "lead_claim_id", "claimed_amount", "batch_total"
    )


def open_claims(ledger: Ledger) -> DataFrame:
    """Return the streamed claims whose batch has not balanced yet."""
    return _filter_open_claims(ledger[OPEN_CLAIMS_TABLE])


def convert_releases(ledger: Ledger, settings: Settings) -> DataFrame:
    """Reconcile receipts with the active releases and return the new lineage rows.

    Receipts whose release was invalidated by a late save are reversed. Then the claims of each release without a
    receipt are upserted as of their released saves, refreshed, approved unless the host refused, and converted.
    A release with a claim that is already on another receipt is skipped and recorded in `release_conflict`.
    """
    active_releases = _releases_with_event_ids(ledger)
    if RECEIPTS_TABLE in ledger:
        existing_receipts = ledger[RECEIPTS_TABLE].filter(
            F.col("origin") == RELEASES_TABLE
        )
        reverse_receipts(
            ledger, drop_matching(existing_receipts, active_releases, "group_id")
        )
        active_releases = drop_matching(active_releases, existing_receipts, "group_id")
    to_convert = materialize(
        exclude_converted_groups(active_releases, ledger["receipt_line"])
    )
    ledger.store(
        **{CONFLICTS_TABLE: active_releases.join(to_convert, "claim_id", "left_anti")}
    )
    saves = materialize(
        ledger[ARRIVALS_TABLE]
        .join(to_convert, "event_id", "left_semi")
        .dropDuplicates(["event_id"])
    )
    upsert_claims(ledger, saves)
    approve_saved_claims(ledger, saves)
    counterparties = saves.select(
        "event_id",
        *(F.get("saved_lines", 0)[name].alias(name) for name in COUNTERPARTY_COLUMNS),
    )
    return convert_groups(
        ledger,
        to_convert.join(counterparties, "event_id"),
        settings,
        origin=RELEASES_TABLE,
    )


def _releases_with_event_ids(ledger: Ledger) -> DataFrame:
    """Return released claims with the `event_id` of the released save and a `group_id` hashed from each release's event IDs."""
    released = _filter_active_releases(ledger[RELEASES_TABLE])
    saves = lookup(
        ledger[JOURNAL_TABLE],
        released.selectExpr("claim_id", "run_id AS release_run_id"),
        "claim_id",
        "inner",
    )
    latest_event_id = F.max(F.struct("run_id", "event_id"))["event_id"].alias(
        "event_id"
    )
    released_saves = (
        saves.filter("run_id <= release_run_id")
        .groupBy("claim_id")
        .agg(latest_event_id)
    )
    versions = materialize(released.join(released_saves, "claim_id"))
    groups = versions.groupBy("lead_claim_id").agg(
        F.bit_xor(F.xxhash64("event_id")).alias("group_id")
    )
    return lookup(versions, groups, "lead_claim_id")


def _process_micro_batch(
    ledger: Ledger, micro_batch: Dataset, settings: Settings
) -> Changes:
    events = ledger.read(micro_batch)
    last_processed_run = ledger.marks.get(_LAST_RUN)
    bank_seq_nos = events.selectExpr("explode(saved_lines.bank_seq_no) AS bank_seq_no")
    lookup_tables = {
        "bank_txn": prefilter_by_keys(ledger["bank_txn"], bank_seq_nos, "bank_seq_no"),
        "receipt_line": prefilter_by_keys(
            ledger["receipt_line"], events.selectExpr("claim_id AS src_id"), "src_id"
        ),
    }
    saves = screen_saves(events, lookup_tables, settings)
    if last_processed_run is not None:
        (earliest_event_run,) = events.agg(F.min("run_id")).first()
        saves = saves.join(
            ledger[JOURNAL_TABLE].filter(F.col("run_id") >= F.lit(earliest_event_run)),
            "event_id",
            "left_anti",
        )
    journal_dataset = ledger.write(JOURNAL_TABLE, saves)
    saves = ledger.read(journal_dataset)
    first_run, last_run = saves.agg(F.min("run_id"), F.max("run_id")).first()

    if last_processed_run is None:
        released, still_open = apply_saves(
            get_latest_saves_per_run(saves), settings.tolerance
        )
        release_updates = released.withColumn("voided", F.lit(False))
        open_updates = still_open.withColumn("closed", F.lit(False))
    elif first_run is None or first_run > last_processed_run:
        release_updates, open_updates = _apply_incremental_saves(
            ledger, saves, settings
        )
    else:
        release_updates, open_updates = _replay_affected(ledger, saves, settings)

    updates = {RELEASES_TABLE: release_updates, OPEN_CLAIMS_TABLE: open_updates}
    written = {
        name: ledger.write(name, df, key=["claim_id"]) for name, df in updates.items()
    }
    runs = [run for run in (last_run, last_processed_run) if run is not None]
    marks = {_LAST_RUN: max(runs)} if runs else {}
    return Changes(
        added={ARRIVALS_TABLE: micro_batch, JOURNAL_TABLE: journal_dataset} | written,
        marks=marks,
    )


def _apply_incremental_saves(
    ledger: Ledger, saves: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Apply saves newer than the last processed run to the affected open claims."""
    already_released = _filter_active_releases(ledger.rows_of(RELEASES_TABLE, saves))
    eligible_saves = materialize(
        drop_matching(
            get_latest_saves_per_run(saves), already_released, "claim_id", unique=True
        )
    )
    open_history = _with_touched_flag(
        ledger.with_superseded(OPEN_CLAIMS_TABLE), eligible_saves
    )
    affected_ids = materialize(open_history.filter("touched").select("claim_id"))
    current_open = materialize(
        _filter_open_claims(ledger.rows_of(OPEN_CLAIMS_TABLE, affected_ids))
    )
    released, still_open = apply_saves(eligible_saves, settings.tolerance, current_open)
    return released.withColumn("voided", F.lit(False)), _diff_claims(
        current_open, still_open, "closed"
    )


def _replay_affected(
    ledger: Ledger, saves: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Replay the full history of the batches and claims connected to `saves`."""
    affected = _find_connected_saves(saves, saves.unionByName(ledger[JOURNAL_TABLE]))
    released, still_open = apply_saves(
        get_latest_saves_per_run(affected), settings.tolerance
    )
    current_releases = _filter_active_releases(ledger.rows_of(RELEASES_TABLE, affected))
    current_open = _filter_open_claims(ledger.rows_of(OPEN_CLAIMS_TABLE, affected))
    return _diff_claims(current_releases, released, "voided"), _diff_claims(
        current_open, still_open, "closed"
    )


def _diff_claims(before: DataFrame, after: DataFrame, tombstone_col: str) -> DataFrame:
    """Return new, changed and removed claims, with the removed ones flagged in `tombstone_col`."""
    removed = before.join(after, "claim_id", "left_anti").withColumn(
        tombstone_col, F.lit(True)
    )
    return (
        after.subtract(before.select(after.columns))
        .withColumn(tombstone_col, F.lit(False))
        .unionByName(removed)
    )


def _find_connected_saves(saves: DataFrame, journal: DataFrame) -> DataFrame:
    """Return saves transitively connected by claim or batch, falling back to the full journal after `MAX_HOPS`."""
    for _ in range(MAX_HOPS):
        expanded = materialize(
            _with_touched_flag(journal, saves).filter("touched").select(journal.columns)
        )
        if expanded.count() == saves.count():
            return expanded
        saves = expanded
    return journal


def _with_touched_flag(df: DataFrame, saves: DataFrame) -> DataFrame:
    flagged = with_match_flag(
        with_match_flag(df, saves, "claim_id", "same_claim"),
        saves,
        BATCH_KEY,
        "same_batch",
    )
    return flagged.withColumn("touched", F.col("same_claim") | F.col("same_batch"))


def _filter_active_releases(releases: DataFrame) -> DataFrame:
    return releases.filter("NOT voided").drop("voided")


def _filter_open_claims(claims: DataFrame) -> DataFrame:
    return claims.filter("NOT closed").drop("closed")
