"""Referential integrity checks: count unset and dangling foreign keys across documents and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import decode, holds
from ledgerflow.operators.changes import union_tagged
from ledgerflow.plans.receipts.lineage import references_claim
from ledgerflow.sources.tables import Tables

# Maps each foreign key column to the table or master data kind it references.
FOREIGN_KEYS = {
    "bank_txn.org_id": "org",
    "bank_txn.payer_id": "payer",
    "claim.org_id": "org",
    "claim.payer_id": "payer",
    "claim_line.claim_id": "claim",
    "claim_line.account_id": "account",
    "receipt_line.src_id": "claim",
    "pay_bill.user_id": "user",
    "plan_staging.po_id": "purchase_order",
    "plan_staging.material_id": "material",
}
_PRIMARY_KEYS = {"payer": "payer_id", "claim": "claim_id", "purchase_order": "po_id"}


def count_dangling_references(tables: Tables) -> DataFrame:
    """Return one row per foreign key column with its counts of unset and dangling references.

    All columns are pre-aggregated by value and then checked in a single join.
    """
    master_kinds = sorted(set(FOREIGN_KEYS.values()) - set(_PRIMARY_KEYS))
    table_ids = union_tagged(
        "kind",
        {
            name: tables[name].selectExpr(f"{key} AS id")
            for name, key in _PRIMARY_KEYS.items()
        },
    )
    master_ids = (
        tables["master_data"]
        .filter(F.col("kind").isin(master_kinds))
        .selectExpr("master_id AS id", "kind")
    )
    known_ids = table_ids.unionByName(master_ids).withColumn("known", F.lit(True))
    value_counts = (
        _foreign_key_values(tables)
        .groupBy("reference", "id")
        .count()
        .withColumn("kind", decode("reference", FOREIGN_KEYS))
    )
    # An empty table has no values, but its foreign keys must still appear in the report.
    placeholders = known_ids.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FOREIGN_KEYS))).alias("reference")
    )
    is_set = holds(F.col("id") > 0)
    is_dangling = is_set & F.isnull("known")
    return (
        value_counts.join(known_ids, ["kind", "id"], "left")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("reference")
        .agg(
            zero_if_null(F.sum("count")).alias("checked"),
            zero_if_null(F.sum(F.when(~is_set, F.col("count")))).alias("unset"),
            zero_if_null(F.sum(F.when(is_dangling, F.col("count")))).alias("dangling"),
            F.count_if(is_dangling).alias("dangling_values"),
        )
    )


def _foreign_key_values(tables: Tables) -> DataFrame:
    """Unpivot all foreign key columns into (`reference`, `id`) rows, scanning each table once."""
    values_by_table = {}
    for table in dict.fromkeys(fk.split(".")[0] for fk in FOREIGN_KEYS):
        df = (
            tables[table].filter(references_claim())
            if table == "receipt_line"
            else tables[table]
        )
        table_fks = (fk for fk in FOREIGN_KEYS if fk.startswith(f"{table}."))
        fk_structs = (
            F.struct(F.lit(fk).alias("reference"), F.col(fk).alias("id"))
            for fk in table_fks
        )
        values_by_table[table] = df.alias(table).select(F.inline(F.array(*fk_structs)))
    return union_tagged("table", values_by_table)
