"""Ingest incremental loads of orders, claims and receipts, and run their downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import TOTAL_TYPE, zero_if_null, total
from ledgerflow.operators.changes import union_tagged
from ledgerflow.operators.joins import drop_matching, semi_join, with_match_flag
from ledgerflow.operators.sizing import hint_shuffle_if_large
from ledgerflow.plans.events import get_order_submissions
from ledgerflow.plans.orders.installments import (
    ORDER_PLAN_TABLE,
    current_installments,
    write_new_plans,
)
from ledgerflow.plans.receipts.conversion import convert_backlog
from ledgerflow.plans.receipts.corrections import resolve_id_collisions
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.schemas import check_schema
from ledgerflow.sources.tables import Tables

TABLES = ("purchase_order", "claim", "receipt_line")
STEPS_TABLE = "intake_step"
CONFLICTS_TABLE = "conversion_conflict"
_DOCUMENT_KEY = ["doc_type", "doc_id"]


def take_in(ledger: Ledger, load: Tables, load_number: int, settings: Settings) -> None:
    """Ingest each of `TABLES` from `load`, convert the claims that now balance, and build plans for new orders.

    Earlier changes are preserved, and re-ingesting a load is a no-op. If a claim was both converted by a job
    and booked by the host, it is recorded in `conversion_conflict` rather than rolled back.
    """
    for name in TABLES:
        check_schema(name, load[name].schema)
    written = (ledger.write_loaded(name, load[name]) for name in TABLES)
    ledger.commit(
        added={
            layer: dataset for layers in written for layer, dataset in layers.items()
        }
    )
    resolve_id_collisions(ledger)
    convert_backlog(ledger, settings)
    pending_orders = get_order_submissions(ledger["doc_event"])
    if ORDER_PLAN_TABLE in ledger:
        pending_orders = drop_matching(
            pending_orders,
            hint_shuffle_if_large(ledger[ORDER_PLAN_TABLE], pending_orders),
            "po_id",
        )
    ledger.commit(added=write_new_plans(ledger, pending_orders, settings))

    converted = get_claim_lineage(ledger.created("receipt_line"))
    docs_by_step = {
        "arrived": _union_documents(load["purchase_order"], load["claim"]),
        "done": _union_documents(ledger.with_superseded(ORDER_PLAN_TABLE), converted),
    }
    steps = union_tagged("step", docs_by_step).distinct()
    if STEPS_TABLE in ledger:
        steps = steps.join(
            hint_shuffle_if_large(ledger[STEPS_TABLE], steps),
            steps.columns,
            "left_anti",
        )
    conflicts = semi_join(
        converted,
        hint_shuffle_if_large(
            get_claim_lineage(ledger.received("receipt_line")), converted
        ),
        "claim_id",
    )
    ledger.commit(
        added={
            STEPS_TABLE: ledger.write(
                STEPS_TABLE, steps.withColumn("load", F.lit(load_number))
            )
        },
        replaced={CONFLICTS_TABLE: ledger.write(CONFLICTS_TABLE, conflicts)},
    )


def build_intake_report(ledger: Ledger) -> DataFrame:
    """Report the arrival and completion load, entry totals and conflict flag of each ingested order and claim."""
    first_loads = (
        F.min(F.when(F.col("step") == step, F.col("load"))).alias(f"{step}_in")
        for step in ("arrived", "done")
    )
    progress = (
        ledger[STEPS_TABLE]
        .groupBy(_DOCUMENT_KEY)
        .agg(*first_loads)
        .filter(F.isnotnull("arrived_in"))
    )
    entries = _union_documents(
        current_installments(ledger),
        get_claim_lineage(ledger["receipt_line"]),
        "amount",
    )
    totals = entries.groupBy(_DOCUMENT_KEY).agg(
        F.count("*").alias("entries"), total("amount").alias("amount")
    )
    report = progress.join(
        hint_shuffle_if_large(totals, progress), _DOCUMENT_KEY, "left"
    )
    report = report.withColumns(
        {
            "entries": zero_if_null("entries"),
            "amount": zero_if_null("amount").cast(TOTAL_TYPE),
        }
    )
    conflicts = ledger[CONFLICTS_TABLE].selectExpr(
        "'claim' AS doc_type", "claim_id AS doc_id"
    )
    return with_match_flag(report, conflicts, _DOCUMENT_KEY, "conflict")


def _union_documents(orders: DataFrame, claims: DataFrame, *columns: str) -> DataFrame:
    sources = {"order": (orders, "po_id"), "claim": (claims, "claim_id")}
    docs_by_type = {
        doc_type: df.select(F.col(key).alias("doc_id"), *columns)
        for doc_type, (df, key) in sources.items()
    }
    return union_tagged("doc_type", docs_by_type)
