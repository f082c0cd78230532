"""Reversals and ID collision handling for job-created receipts. Both are rare and write only when needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ids import get_max_ids, with_new_ids
from ledgerflow.operators.joins import drop_matching, semi_join, lookup
from ledgerflow.operators.sizing import hint_shuffle_if_large
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger

RECEIPTS_TABLE = "receipt"
_ID_COLUMNS = ["receipt_id", "line_id"]
_CREATED_LINES_TABLE = "receipt_line_created"
_LINE_EDITS_TABLE = "receipt_line_edits"
_REVERSAL_TABLES = {
    RECEIPTS_TABLE: "reversed_receipt",
    _CREATED_LINES_TABLE: "reversed_receipt_line",
}


def get_max_receipt_ids(ledger: Ledger) -> tuple[int, ...]:
    """Return the maximum receipt ID and line ID, including reversed receipts so their IDs are never reused."""
    lines = ledger["receipt_line"].select(_ID_COLUMNS)
    if _REVERSAL_TABLES[_CREATED_LINES_TABLE] in ledger:
        lines = lines.union(
            ledger[_REVERSAL_TABLES[_CREATED_LINES_TABLE]].select(_ID_COLUMNS)
        )
    return get_max_ids(lines, *_ID_COLUMNS)


def reverse_receipts(ledger: Ledger, receipts: DataFrame) -> None:
    """Move receipts to `reversed_receipt` and their lines to `reversed_receipt_line`, so their claims can be reconverted."""
    ids = materialize(receipts.select("receipt_id"))
    if ids.isEmpty():
        return
    ledger.commit(
        replaced={
            source: ledger.write(
                source, drop_matching(ledger[source], ids, "receipt_id")
            )
            for source in _REVERSAL_TABLES
        },
        added={
            target: ledger.write(target, semi_join(ledger[source], ids, "receipt_id"))
            for source, target in _REVERSAL_TABLES.items()
        },
    )


def resolve_id_collisions(ledger: Ledger) -> None:
    """Assign new IDs to job-created receipts and lines whose IDs collide with ones the host system has since issued."""
    if RECEIPTS_TABLE not in ledger:
        return
    created_lines, host_lines = ledger.created("receipt_line"), ledger.received(
        "receipt_line"
    )
    host_lines = hint_shuffle_if_large(host_lines, created_lines)
    collisions = {
        id_col: materialize(
            semi_join(created_lines.select(id_col).distinct(), host_lines, id_col)
        )
        for id_col in _ID_COLUMNS
    }
    if all(ids.isEmpty() for ids in collisions.values()):
        return
    max_ids = dict(zip(_ID_COLUMNS, get_max_receipt_ids(ledger)))

    def reassign_ids(df: DataFrame, id_col: str) -> DataFrame:
        joined = lookup(
            df,
            with_new_ids(collisions[id_col], "new_id", max_ids[id_col], key=id_col),
            id_col,
        )
        return joined.withColumn(id_col, F.coalesce("new_id", id_col)).drop("new_id")

    updated_tables = {
        RECEIPTS_TABLE: reassign_ids(ledger[RECEIPTS_TABLE], "receipt_id"),
        _CREATED_LINES_TABLE: reassign_ids(
            reassign_ids(created_lines, "receipt_id"), "line_id"
        ),
    }
    if _LINE_EDITS_TABLE in ledger:
        unaffected_edits = drop_matching(
            ledger[_LINE_EDITS_TABLE], collisions["line_id"], "line_id"
        )
        updated_tables[_LINE_EDITS_TABLE] = ledger.write(
            _LINE_EDITS_TABLE, unaffected_edits, key=["line_id"]
        )
    ledger.store(**updated_tables)
