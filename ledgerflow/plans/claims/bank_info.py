"""Derive a claim's bank fields from its first line, the one with the lowest `line_id`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import any_of, first_match
from ledgerflow.functions.text import empty_if_null
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.ranking import first_values
from ledgerflow.operators.sizing import broadcast_if_small
from ledgerflow.plans.master import (
    is_active,
    local_name,
    get_master_records,
    with_master,
)
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.overlay import OLD
from ledgerflow.sources.schemas import SCHEMAS
from ledgerflow.sources.tables import Tables

COUNTERPARTY_COLUMNS = ["cp_account", "cp_bank", "cp_name"]
_SYNCED_COLUMNS = ["settle_type_id", "account_id", *COUNTERPARTY_COLUMNS]


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each claim with its values unchanged."""
    first_value_aggs = first_values(
        "line_id",
        "bank_seq_no",
        "account_id",
        ["settle_type_id", *COUNTERPARTY_COLUMNS],
    )
    return lines.groupBy("claim_id").agg(
        F.min("line_id").alias("line_id"), *first_value_aggs
    )


def get_bank_info(tables: Tables, settings: Settings) -> DataFrame:
    """Return each claim's settlement type, own account (id, number and name) and counterparty.

    Nulls default to 0 or an empty string.
    """
    lines = with_master(
        get_first_lines(tables["claim_line"]),
        tables,
        "account",
        account_no=F.col("code"),
        account_name=local_name(settings.locale_id),
    )
    return lines.select(
        "claim_id",
        "line_id",
        *(zero_if_null(name).alias(name) for name in ("settle_type_id", "account_id")),
        *(
            empty_if_null(name).alias(name)
            for name in ("account_no", "account_name", *COUNTERPARTY_COLUMNS)
        ),
    )


def match_inner_accounts(tables: Tables, settings: Settings) -> DataFrame:
    """Match each claim's bank account to an active in-house account by number, name or id, taking the lowest id.

    One lookup per join key avoids the nested loop join that an OR condition would require.
    """
    inner_accounts = get_master_records(tables, "inner_account").filter(is_active())
    join_keys = {
        "account_no": F.col("code"),
        "account_name": local_name(settings.locale_id),
        "account_id": F.col("master_id"),
    }
    claims = get_bank_info(tables, settings)
    for name, key_expr in join_keys.items():
        min_ids = inner_accounts.groupBy(key_expr.alias(name)).agg(
            F.min("master_id").alias(f"by_{name}")
        )
        claims = lookup(claims, broadcast_if_small(min_ids), name)
    matched_id = F.least(*(f"by_{name}" for name in join_keys))
    no_account = F.col("account_id") <= 0
    return claims.select(
        "claim_id",
        "account_id",
        first_match(
            (no_account, "no_account"),
            (matched_id.isNull(), "unmatched"),
            default="matched",
        ).alias("outcome"),
        F.when(no_account, 0).otherwise(matched_id).alias("inner_id"),
    )


def with_synced_details(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `synced_details`: the claim's allocation rows, in order, with the bank fields of its `first_line`.

    Claims with no match in `lines` keep their existing rows. Fields missing from the stored schema are skipped.
    """
    fields = _detail_fields(claims)
    line = F.col("first_line")
    first_lines = get_first_lines(lines).select(
        "claim_id", F.struct(*_SYNCED_COLUMNS).alias("first_line")
    )
    synced = F.transform(
        "details",
        lambda row: F.struct(
            *(_synced_field(row, line, name).alias(name) for name in fields)
        ),
    )
    details = F.when(line.isNull(), F.col("details")).otherwise(synced)
    return claims.join(first_lines, "claim_id", "left").withColumn(
        "synced_details", details
    )


def sync_details(ledger: Ledger) -> DataFrame:
    """Refresh the allocation rows of all claims and return each row with a `changed` flag."""
    stored_claims = ledger.as_stored("claim")
    claims = with_synced_details(stored_claims, ledger["claim_line"])
    # Materialize the join because both the update and the result read it.
    claims = materialize(claims.select("claim_id", "details", "synced_details"))
    stale_claims = claims.filter("NOT details <=> synced_details")
    changes = stale_claims.selectExpr(
        "claim_id", f"struct(details) AS {OLD}", "synced_details AS details"
    )
    ledger.commit(added=ledger.write_update("claim", changes))
    fields = _detail_fields(stored_claims)
    before = F.col("row.details")
    after = F.col("row.synced_details")
    output_columns = (
        (
            after[field.name]
            if field.name in fields
            else F.lit(None).cast(field.dataType)
        ).alias(field.name)
        for field in SCHEMAS["claim"]["details"].dataType.elementType
    )
    changed = any_of(
        [
            ~before[name].eqNullSafe(after[name])
            for name in _SYNCED_COLUMNS
            if name in fields
        ]
    )
    rows = claims.select(
        "claim_id",
        F.posexplode(F.arrays_zip("details", "synced_details")).alias("index", "row"),
    )
    return rows.select(
        "claim_id",
        (F.col("index") + 1).alias("position"),
        *output_columns,
        changed.alias("changed"),
    )


def _detail_fields(claims: DataFrame) -> Sequence[str]:
    return claims.schema["details"].dataType.elementType.names


def _synced_field(row: Column, line: Column, name: str) -> Column:
    """Return the value of one allocation row field after syncing it from the claim line."""
    if name == "settle_type_id":
        return F.when(line[name] > 0, line[name]).otherwise(row[name])
    if name == "account_id":
        return zero_if_null(line[name])
    if name in COUNTERPARTY_COLUMNS:
        # Null and the empty string are equivalent, so neither overwrites the other.
        return F.when(
            empty_if_null(line[name]) == empty_if_null(row[name]), row[name]
        ).otherwise(empty_if_null(line[name]))
    return row[name]
