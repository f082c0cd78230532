"""Export the changes made by jobs so that the host can apply them to its own tables.

An export is a full diff between the ledger and the current source tables. It keeps no cursor: changes the host has
applied or overridden drop out of the next export, and pending changes are exported again. Export tables are prefixed
with `writeback_`:

- `change`: an index of the other tables, with one row per document and field.
- `<table>_edits`: the new `value` and the `replaced` value per key and column; null where unchanged.
- `<table>_loaded` and `<table>_created`: full rows that are missing from the source.
- `<table>_replaced`: the replacement `children` for each child id.
- `receipt` and `order_plan`: the new receipt headers, and the new instalments with their links.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerflow.operators.changes import count_changed_entries
from ledgerflow.operators.joins import semi_join
from ledgerflow.plans.orders.installments import ORDER_PLAN_TABLE
from ledgerflow.plans.receipts.corrections import RECEIPTS_TABLE
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources import overlay
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.overlay import MUTABLE_TABLES, PRIMARY_KEYS
from ledgerflow.sources.tables import Tables

PREFIX = "writeback_"
CHANGES_TABLE = f"{PREFIX}change"
_CHANGE_SCHEMA = "doc_type string, doc_id bigint, field string, old_value string, new_value string, entries bigint"
# SQL expressions for each table's document type and document id.
_DOCUMENT_KEYS = {
    "bank_txn": ("'bank_txn'", "txn_id"),
    "claim": ("'claim'", "claim_id"),
    "pay_bill": ("bill_type", "bill_id"),
    "purchase_order": ("'order'", "po_id"),
    "receipt_line": ("'receipt_line'", "line_id"),
}


def export_changes(ledger: Ledger) -> DataFrame:
    """Overwrite the previous export in a single commit and return the change index. Documents are not modified.

    Scalar fields report `old_value` and `new_value` as strings. Array fields report the number of changed `entries`,
    as do a claim's `lines` and `receipt`. Documents missing from the source are reported under the field `document`.
    """
    diffs = {
        layer: df
        for name in MUTABLE_TABLES
        for layer, df in ledger.differences(name).items()
    }
    datasets = {
        PREFIX + name: ledger.write(PREFIX + name, df) for name, df in diffs.items()
    }
    diffs = {name: ledger.read(datasets[PREFIX + name]) for name in diffs}
    derived = {
        CHANGES_TABLE: reduce(
            DataFrame.union,
            _build_change_index(diffs),
            ledger.spark.createDataFrame([], _CHANGE_SCHEMA).limit(0),
        )
    }
    if "receipt_line_created" in diffs:
        derived[PREFIX + RECEIPTS_TABLE] = semi_join(
            ledger[RECEIPTS_TABLE], diffs["receipt_line_created"], "receipt_id"
        )
    if ORDER_PLAN_TABLE in ledger:
        derived[PREFIX + ORDER_PLAN_TABLE] = ledger.rows_of(
            ORDER_PLAN_TABLE, diffs["purchase_order_edits"]
        )
    ledger.store(**datasets, **derived)
    return ledger[CHANGES_TABLE]


def apply_export(table_name: str, df: DataFrame, export: Tables) -> DataFrame:
    """Apply an export to the rows of the source table `table_name`. This operation is idempotent.

    Values and lines that the host has changed since the export was created are not overwritten.
    """
    if (export_table := f"{PREFIX}{table_name}_loaded") in export:
        df = df.unionByName(
            export[export_table].join(df, PRIMARY_KEYS[table_name], "left_anti")
        )
    if (export_table := f"{PREFIX}{table_name}_created") in export:
        df = df.unionByName(
            overlay.exclude_synced_rows(table_name, export[export_table], df)
        )
    if (export_table := f"{PREFIX}{table_name}_replaced") in export:
        df = overlay.apply_child_edits(table_name, df, export[export_table])
    if (export_table := f"{PREFIX}{table_name}_edits") in export:
        df = overlay.apply_edits(df, export[export_table], PRIMARY_KEYS[table_name])
    return df


def _build_change_index(diffs: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    for name, key_exprs in _DOCUMENT_KEYS.items():
        if (edits := diffs.get(f"{name}_edits")) is not None:
            fields = (
                _edited_field(edits, field)
                for field in overlay.edited_columns(edits, PRIMARY_KEYS[name])
            )
            yield edits.select(
                *map(F.expr, key_exprs), F.inline(F.array_compact(F.array(*fields)))
            )
        if (loaded := diffs.get(f"{name}_loaded")) is not None:
            yield loaded.select(*map(F.expr, key_exprs), *_change_columns("document"))
    claim_changes = {}
    if "receipt_line_created" in diffs:
        claim_changes["receipt"] = get_claim_lineage(diffs["receipt_line_created"])
    if "claim_line_replaced" in diffs:
        claim_changes["lines"] = diffs["claim_line_replaced"]
    for field, df in claim_changes.items():
        counts = df.groupBy("claim_id").count()
        yield counts.select(
            F.lit("claim"), "claim_id", *_change_columns(field, entries=F.col("count"))
        )


def _edited_field(edits: DataFrame, name: str) -> Column:
    old = F.col(name)["replaced"]
    new = F.col(name)["value"]
    if not isinstance(edits.schema[name].dataType["value"].dataType, ArrayType):
        return F.when(F.isnotnull(name), F.struct(*_change_columns(name, old, new)))
    return F.when(
        F.isnotnull(name),
        F.struct(*_change_columns(name, entries=count_changed_entries(old, new))),
    )


def _change_columns(
    name: str,
    old: Column | None = None,
    new: Column | None = None,
    entries: Column | None = None,
) -> list[Column]:
    return [
        F.lit(name).alias("field"),
        F.lit(old).cast("string").alias("old_value"),
        F.lit(new).cast("string").alias("new_value"),
        F.lit(entries).cast("bigint").alias("entries"),
    ]
