"""Master data: organisations, accounts, users, materials and memo keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup
from ledgerflow.operators.sizing import broadcast_if_small
from ledgerflow.plans.codes import APPROVED, ENABLED
from ledgerflow.sources.tables import Tables


def get_master_records(tables: Tables, kind: str) -> DataFrame:
    """Return the master records of the given kind, including inactive ones."""
    return tables["master_data"].filter(F.col("kind") == kind)


def is_active() -> Column:
    """Return whether a master record is approved and enabled."""
    return (F.col("doc_status") == APPROVED) & (F.col("forbid_status") == ENABLED)


def local_name(locale_id: int) -> Column:
    """Return the first of a master record's names that matches the locale, or null."""
    return F.get(
        F.filter("local_names", lambda entry: entry["locale_id"] == locale_id), 0
    )["name"]


def with_master(
    df: DataFrame, tables: Tables, kind: str, **columns: Column
) -> DataFrame:
    """Join master data on `<kind>_id` and add the `columns` computed from it. Unmatched rows get nulls."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    records = get_master_records(tables, kind).select(
        F.col("master_id").alias(f"{kind}_id"), *aliased_columns
    )
    return lookup(df, broadcast_if_small(records), f"{kind}_id")
