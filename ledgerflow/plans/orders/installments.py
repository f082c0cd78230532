"""Replace the payment plans of submitted orders with the rows staged by the workflow system.

A rebuilt plan is stored as a nested array on its order. It is also written to the `order_plan` table, which has
one row per instalment and includes the links to order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.text import empty_if_null
from ledgerflow.operators.changes import replace_children
from ledgerflow.operators.ids import get_max_ids, with_new_ids_for_copies
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.sizing import hint_shuffle_if_large
from ledgerflow.plans.master import local_name, with_master
from ledgerflow.sources.ledger import Dataset, Ledger
from ledgerflow.sources.tables import Tables

ORDER_PLAN_TABLE = "order_plan"
LINE_KEY = ["po_id", "material_id", "material_seq"]
_INSTALLMENT_COLUMNS = [
    "installment_id",
    "seq",
    "ratio",
    "amount",
    "is_prepayment",
    "remarks",
]
_ORDER_LINE_COLUMNS = [
    "material_seq",
    "order_line_id",
    "material_id",
    "qty",
    "price",
    "base_qty",
    "price_unit_id",
    "base_unit_id",
]
_NAME_COLUMNS = ["material_name", "po_no"]


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line, with the join key for staged rows. Split lines share the same key."""
    return orders.select("po_id", F.explode("order_lines").alias("line")).selectExpr(
        "po_id",
        "line.material_id",
        "line.seq AS material_seq",
        "line.line_id AS order_line_id",
        "line.price_unit_id",
        "line.base_unit_id",
    )


def current_installments(tables: Tables) -> DataFrame:
    """Return one row per instalment of each order's current plan."""
    return tables["purchase_order"].select("po_id", F.inline("installments"))


def enrich_staged_plans(
    tables: Tables, orders: DataFrame, settings: Settings
) -> DataFrame:
    """Enrich the given orders' staged rows with units and names, returning one row per matching order line.

    Rows with no matching line are kept. Nulls default to 0 or an empty string, and no unit conversion is applied.
    """
    staged = tables["plan_staging"]
    orders = hint_shuffle_if_large(orders, staged)
    staged = lookup(
        staged, orders.selectExpr("po_id", "bill_no AS po_no"), "po_id", "inner"
    )
    joined = lookup(
        staged.withColumn("base_qty", F.col("qty")), order_lines(orders), LINE_KEY
    )
    return with_master(
        joined, tables, "material", material_name=local_name(settings.locale_id)
    ).select(
        "po_id",
        *(
            zero_if_null(name).alias(name)
            for name in (
                "seq",
                "ratio",
                "amount",
                "is_prepayment",
                *_ORDER_LINE_COLUMNS,
            )
        ),
        *(empty_if_null(name).alias(name) for name in ("remarks", *_NAME_COLUMNS)),
    )


def write_new_plans(
    ledger: Ledger, po_ids: DataFrame, settings: Settings
) -> dict[str, Dataset]:
    """Write new plans for the given orders that have staged rows, and return the datasets to commit."""
    orders = ledger.received("purchase_order")
    existing_ids = orders.select(
        F.array_max("installments.installment_id").alias("installment_id")
    )
    if ORDER_PLAN_TABLE in ledger:
        existing_ids = existing_ids.union(
            ledger.with_superseded(ORDER_PLAN_TABLE).select("installment_id")
        )
    (max_id,) = get_max_ids(existing_ids, "installment_id")
    orders = orders.join(
        hint_shuffle_if_large(po_ids, orders).select("po_id").distinct(),
        "po_id",
        "left_semi",
    )
    plans = with_new_ids_for_copies(
        enrich_staged_plans(ledger, orders, settings), "installment_id", max_id
    )
    dataset = ledger.write(ORDER_PLAN_TABLE, plans, key=["po_id"])
    nested_plans = _nest_plans(
        ledger.read(dataset), ledger.received("purchase_order", as_stored=True)
    )
    return {ORDER_PLAN_TABLE: dataset} | ledger.write_update(
        "purchase_order", nested_plans
    )


def rebuild_plans(ledger: Ledger, po_ids: DataFrame, settings: Settings) -> DataFrame:
    """Rebuild the plan of each submitted order that has staged rows, and return the instalments of all orders."""
    existing = current_installments(ledger)
    datasets = write_new_plans(ledger, po_ids, settings)
    ledger.commit(added=datasets)
    plans = ledger.read(datasets[ORDER_PLAN_TABLE])
    old = existing.withColumn("is_new", F.lit(False))
    new = plans.withColumn("is_new", F.lit(True))
    merged = replace_children(old, new, plans.select("po_id").distinct(), "po_id")
    return merged.select(
        "po_id",
        _INSTALLMENT_COLUMNS[0],
        "is_new",
        *_INSTALLMENT_COLUMNS[1:],
        *_ORDER_LINE_COLUMNS,
        *_NAME_COLUMNS,
    )


def _nest_plans(plans: DataFrame, orders: DataFrame) -> DataFrame:
    """Collect each plan into an array of structs that matches the orders' `installments` schema."""
    entry = F.struct(
        *(
            (F.col(field.name) if field.name in plans.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in orders.schema["installments"].dataType.elementType
        )
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("seq", entry.alias("entry")))
    )["entry"]
    return plans.groupBy("po_id").agg(sorted_entries.alias("installments"))
