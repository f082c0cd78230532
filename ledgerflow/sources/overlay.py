"""Merge-on-read overlays that apply job changes to a source table.

Source tables are read live and never copied, so later host changes are visible immediately. Job changes are
stored in regular ledger tables and joined onto the source in this order:

- `<table>_loaded`: host rows loaded through another channel, used until their key appears in the source.
- `<table>_created`: job-created rows with generated ids, used until they are synced to the host.
- `<table>_replaced`: for each child row, the rows that replaced it when its parent was saved.
- `<table>_edits`: for each key, the columns updated by jobs. All other columns come from the source.

The last two use a three-way merge. Each change records what it replaced and is *active* only while the source still
matches that. A later host change therefore takes precedence per value or child row, leaving other job changes intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerflow.functions.rules import any_of
from ledgerflow.operators.ids import GENERATED_ID_OFFSET
from ledgerflow.operators.joins import is_unique_key, semi_join, lookup
from ledgerflow.operators.sizing import hint_shuffle_if_large
from ledgerflow.sources.schemas import SCHEMAS

PRIMARY_KEYS = {
    "bank_txn": ["txn_id"],
    "claim": ["claim_id"],
    "pay_bill": ["bill_type", "bill_id"],
    "purchase_order": ["po_id"],
    "receipt_line": ["line_id"],
}
# Parent id column, followed by the child id column.
CHILD_KEYS = {"claim_line": ["claim_id", "line_id"]}
MUTABLE_TABLES = (*PRIMARY_KEYS, *CHILD_KEYS)
# A host row and a created row are the same record if all these columns match. An id match alone is just a collision.
IDENTITY_COLUMNS = {
    "receipt_line": [
        "line_id",
        "receipt_id",
        "receipt_date",
        "section",
        "src_id",
        "amount",
    ]
}
# Optional struct column holding the values that the changed columns had when the job read them.
OLD = "_old"


def compute_edits(
    changes: DataFrame,
    base_df: DataFrame,
    key: Sequence[str],
    previous_edits: DataFrame | None,
) -> DataFrame:
    """Return the edits for keys that `changes` actually modifies, merged with their `previous_edits`.

    An edit is a struct of the new `value` and the `replaced` value from `base_df`. It is null when the two are equal,
    so reverting a value also clears the previous edit. Keys missing from `base_df` are ignored.

    The join to `base_df` is skipped when `changes` includes its `OLD` values, unless previous edits may have masked
    the host's values from the job or a key does not identify exactly one row.
    """
    key, columns = list(key), edited_columns(changes.drop(OLD), key)
    stored_df = hint_shuffle_if_large(base_df, changes).select(
        *key, F.struct(*columns).alias(OLD)
    )
    has_stored_values = (
        OLD in changes.columns
        and previous_edits is None
        and is_unique_key(base_df, key)
    )
    changes_with_old = (
        changes if has_stored_values else changes.drop(OLD).join(stored_df, key)
    )
    edits = changes_with_old.select(
        *key, *(_edit(F.col(name), F.col(OLD)[name]).alias(name) for name in columns)
    )
    if previous_edits is None:
        return edits.filter(any_of([F.isnotnull(name) for name in columns]))
    aliases = {
        name: f"_earlier_{name}" for name in columns if name in previous_edits.columns
    }
    changed_flags = [
        ~F.col(name).eqNullSafe(F.col(aliases[name]) if name in aliases else None)
        for name in columns
    ]
    previous_edits = hint_shuffle_if_large(previous_edits, changes).withColumnsRenamed(
        aliases
    )
    return (
        edits.join(previous_edits, key, "left")
        .filter(any_of(changed_flags))
        .drop(*aliases.values())
    )


def edited_columns(edits: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the names of the non-key columns."""
    return [name for name in edits.columns if name not in key]


def edits_schema(
    schema: StructType, key: Sequence[str], columns: Sequence[str]
) -> StructType:
    """Build the schema for reading edits, using the table's column types."""

    def to_edit_field(field: StructField) -> StructField:
        return StructField(
            field.name,
            StructType().add("value", field.dataType).add("replaced", field.dataType),
        )

    return StructType(
        [
            field if field.name in key else to_edit_field(field)
            for field in schema
            if field.name in columns
        ]
    )


def apply_edits(base_df: DataFrame, edits: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply the active edits to `base_df`."""
    values = {
        name: F.when(_is_edit_active(name), _edit_column(name)["value"])
        for name in edited_columns(edits, key)
    }
    merged_columns = {
        name: value.otherwise(F.col(name)) for name, value in values.items()
    }
    joined_df = base_df.join(
        _prefix_edit_columns(hint_shuffle_if_large(edits, base_df), key),
        list(key),
        "left",
    )
    return joined_df.withColumns(merged_columns).select(base_df.columns)


def filter_active_edits(
    base_df: DataFrame, edits: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the edits that still apply to `base_df`."""
    columns = edited_columns(edits, key)
    active_edits = (
        F.when(_is_edit_active(name), _edit_column(name)).alias(name)
        for name in columns
    )
    joined_df = base_df.join(_prefix_edit_columns(edits, key), list(key)).select(
        *key, *active_edits
    )
    return joined_df.filter(any_of([F.isnotnull(name) for name in columns]))


def compute_child_edits(
    table: str, children_by_parent: DataFrame, base_df: DataFrame
) -> DataFrame:
    """Compute the edits that replace each given parent's rows in `base_df` with its new children.

    Each changed child id gets a row with its `children` (empty for a delete) and a hash of the `replaced` row (null
    for an insert). Each parent also gets a marker row of nulls, so its previous edits are always superseded.
    """
    parent_key, child_key = key = CHILD_KEYS[table]
    children_by_parent = children_by_parent.toDF(parent_key, "children")
    new_df = children_by_parent.select(parent_key, F.inline("children")).to(
        SCHEMAS[table]
    )
    new_df = new_df.groupBy(key).agg(
        F.collect_list(_declared_columns_struct(table)).alias("children")
    )
    stored_df = semi_join(base_df, children_by_parent, parent_key, unique=True).select(
        *key, _declared_columns_struct(table).alias("row")
    )
    changed_df = new_df.join(stored_df, key, "full").filter(
        ~F.col("children").eqNullSafe(F.array("row"))
    )
    replaced_hash = F.when(F.isnotnull("row"), _digest(F.col("row"))).alias("replaced")
    edits = changed_df.select(
        parent_key,
        child_key,
        F.coalesce("children", F.array()).alias("children"),
        replaced_hash,
    )
    return edits.unionByName(
        children_by_parent.select(parent_key), allowMissingColumns=True
    )


def apply_child_edits(table: str, base_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the active child edits to `base_df`. Later host inserts, updates and deletes take precedence."""

    def align_to_schema(child: Column) -> Column:
        null_defaults = {
            field.name: F.lit(None).cast(field.dataType) for field in base_df.schema
        }
        values = null_defaults | {
            column: child[column] for column in SCHEMAS[table].names
        }
        return F.struct(*(value.alias(column) for column, value in values.items()))

    merged_rows = F.when(
        _is_child_edit_active(table), F.transform("_edit.children", align_to_schema)
    ).when(F.col("_stored"), F.array(F.struct(*base_df.columns)))
    return _join_child_edits(table, base_df, edits, "full").select(
        F.inline(merged_rows)
    )


def filter_active_child_edits(
    table: str, base_df: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the child edits that still apply to `base_df`."""
    return (
        _join_child_edits(table, base_df, edits, "right")
        .filter(_is_child_edit_active(table))
        .select(*CHILD_KEYS[table], "_edit.*")
    )


def exclude_synced_rows(
    table: str, created_df: DataFrame, host_df: DataFrame
) -> DataFrame:
    """Return the created rows that are not yet in `host_df`. Only files containing generated ids are scanned."""
    if table not in IDENTITY_COLUMNS:
        return created_df
    generated_id_rows = host_df.filter(
        F.col(IDENTITY_COLUMNS[table][0]) > GENERATED_ID_OFFSET
    ).select(IDENTITY_COLUMNS[table])
    return lookup(
        created_df,
        generated_id_rows,
        IDENTITY_COLUMNS[table],
        "left_anti",
        null_safe=True,
    )


def _edit(new_value: Column, old_value: Column) -> Column:
    return F.when(
        ~new_value.eqNullSafe(old_value),
        F.struct(new_value.alias("value"), old_value.alias("replaced")),
    )


def _prefix_edit_columns(edits: DataFrame, key: Sequence[str]) -> DataFrame:
    return edits.withColumnsRenamed(
        {name: f"_edit_{name}" for name in edited_columns(edits, key)}
    )


def _edit_column(name: str) -> Column:
    return F.col(f"_edit_{name}")


def _is_edit_active(name: str) -> Column:
    return _edit_column(name).isNotNull() & _edit_column(name)["replaced"].eqNullSafe(
        F.col(name)
    )


def _join_child_edits(
    table: str, base_df: DataFrame, edits: DataFrame, how: str
) -> DataFrame:
    key = CHILD_KEYS[table]
    edits = edits.filter(F.isnotnull("children")).select(
        *key, F.struct("children", "replaced").alias("_edit")
    )
    return base_df.withColumn("_stored", F.lit(True)).join(edits, key, how)


def _is_child_edit_active(table: str) -> Column:
    current_hash = F.when(F.col("_stored"), _digest(_declared_columns_struct(table)))
    return F.isnotnull("_edit") & F.col("_edit.replaced").eqNullSafe(current_hash)


def _declared_columns_struct(table: str) -> Column:
    return F.struct(*SCHEMAS[table].names)


def _digest(row: Column) -> Column:
    """Hash the row as JSON, because hashing the values directly does not capture which of them are null."""
    return F.xxhash64(F.to_json(row))
