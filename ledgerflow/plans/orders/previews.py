"""Validate and preview staged payment plans before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    total,
    is_within_tolerance,
)
from ledgerflow.functions.rules import first_match, holds
from ledgerflow.operators.changes import union_tagged
from ledgerflow.operators.joins import semi_join, lookup
from ledgerflow.plans.orders.installments import (
    LINE_KEY,
    current_installments,
    order_lines,
)
from ledgerflow.sources.tables import Tables


def validate_staged_plans(tables: Tables, settings: Settings) -> DataFrame:
    """Check each staged plan's ratio and amount totals, sequence numbers, and that each row matches one order line."""
    orders = tables["purchase_order"]
    line_counts = order_lines(orders).groupBy(LINE_KEY).agg(F.count("*").alias("lines"))
    plans = (
        lookup(tables["plan_staging"], line_counts, LINE_KEY)
        .groupBy("po_id")
        .agg(
            F.count("*").alias("staged_rows"),
            total("ratio").alias("ratio_total"),
            total("amount").alias("amount_total"),
            F.count_if(F.isnull("lines")).alias("unmatched_rows"),
            F.count_if(F.col("lines") > 1).alias("ambiguous_rows"),
            (F.count_distinct("seq") < F.count("*")).alias("bad_seq"),
        )
    )
    line_sum = F.aggregate(
        "order_lines.amount",
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: (acc + zero_if_null(amount)).cast(TOTAL_TYPE),
    )
    order_totals = orders.select("po_id", zero_if_null(line_sum).alias("order_total"))
    is_valid = (
        is_within_tolerance("ratio_total", F.lit(100), settings.tolerance)
        & is_within_tolerance("amount_total", "order_total", settings.tolerance)
        & F.expr("unmatched_rows = 0 AND ambiguous_rows = 0 AND NOT bad_seq")
    )
    return plans.join(order_totals, "po_id", "left").select(
        "po_id",
        F.isnotnull("order_total").alias("order_exists"),
        "staged_rows",
        "ratio_total",
        "amount_total",
        "order_total",
        "unmatched_rows",
        "ambiguous_rows",
        "bad_seq",
        holds(is_valid).alias("ok"),
    )


def diff_plans(tables: Tables) -> DataFrame:
    """Return the instalments, by order and `seq`, that the staged plans would add, remove or change."""
    staged = tables["plan_staging"]
    sides = {
        "old": semi_join(current_installments(tables), staged, "po_id"),
        "new": semi_join(staged, tables["purchase_order"], "po_id", unique=True),
    }
    sums = (
        F.sum(F.when(F.col("side") == side, zero_if_null(name))).alias(f"{side}_{name}")
        for side in sides
        for name in ("ratio", "amount")
    )
    change_type = first_match(
        (F.isnull("old_ratio"), "added"),
        (F.isnull("new_ratio"), "removed"),
        (F.expr("old_ratio <> new_ratio OR old_amount <> new_amount"), "changed"),
    )
    return (
        union_tagged("side", sides)
        .groupBy("po_id", zero_if_null("seq").alias("seq"))
        .agg(*sums)
        .select(
            "po_id",
            "seq",
            change_type.alias("change"),
            "old_ratio",
            "old_amount",
            "new_ratio",
            "new_amount",
        )
        .filter(F.isnotnull("change"))
    )
