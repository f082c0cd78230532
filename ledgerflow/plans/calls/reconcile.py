"""Reconcile documents with the call log and resend requests that were never accepted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.json_bodies import (
    has_object,
    parse_json_object,
    get_json_text,
)
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import explode_matches, holds
from ledgerflow.functions.text import non_blank, empty_if_null
from ledgerflow.operators.changes import union_tagged
from ledgerflow.operators.delivery import Gateway, Outbox
from ledgerflow.operators.joins import drop_matching, lookup
from ledgerflow.operators.ranking import first_values, last_values
from ledgerflow.plans.bank.feed import legacy_status
from ledgerflow.plans.bank.gates import deposits
from ledgerflow.plans.calls.history import (
    call_order,
    aggregate_calls,
    get_first_acceptances,
    filter_keyed_calls,
)
from ledgerflow.plans.calls.replies import collection_accepted
from ledgerflow.plans.codes import (
    COLLECTION,
    FAILED,
    PAID_BANK_STATUSES,
    SYNCED,
    WORKFLOW,
)
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import Tables

_RECORD_PATH = "$.data[0].mainTable"
# Logged fields compared with the statement line, as (request field, table column) pairs.
_AUDITED_FIELDS = {
    "amount": ("dffsesr", "credit_amount"),
    "serial": ("jylsh", "bank_seq_no"),
    "memo": ("zy", "memo"),
}


def find_status_mismatches(tables: Tables) -> DataFrame:
    """Find transactions and bills whose status is inconsistent with the call log or with `legacy_status`."""
    txns = tables["bank_txn"].select(
        F.lit("bank_txn").alias("doc_type"),
        F.col("txn_id").alias("doc_id"),
        F.col("bill_no").alias("log_key"),
        F.col("sync_status").alias("status"),
        (
            zero_if_null("legacy_status") != legacy_status(zero_if_null("sync_status"))
        ).alias("legacy_differs"),
    )
    bills = (
        tables["pay_bill"]
        .filter(F.col("bill_type").isin(*PAID_BANK_STATUSES))
        .selectExpr(
            "bill_type AS doc_type",
            "bill_id AS doc_id",
            "workflow_id AS log_key",
            "notify_status AS status",
        )
    )
    documents = union_tagged("channel", {COLLECTION: txns, WORKFLOW: bills})
    status = F.col("status")
    was_accepted = holds("accepted")
    mismatch_type = explode_matches(
        ((status == SYNCED) & ~was_accepted, "marked_without_proof"),
        (was_accepted & ~status.eqNullSafe(SYNCED), "accepted_not_marked"),
        ((status == FAILED) & F.isnull("calls"), "failed_without_call"),
        (F.col("legacy_differs"), "legacy_differs"),
    )
    call_stats = aggregate_calls(tables["sync_log"], COLLECTION, WORKFLOW)
    return lookup(documents, call_stats, ["channel", "log_key"]).select(
        "doc_type",
        "doc_id",
        mismatch_type.alias("problem"),
        "status",
        zero_if_null("calls").alias("calls"),
    )


def find_duplicate_deliveries(tables: Tables) -> DataFrame:
    """Find bank serial numbers accepted more than once, under one document number (resent) or several (reimported)."""
    delivery_stats = (
        filter_keyed_calls(tables["sync_log"], COLLECTION)
        .filter(collection_accepted())
        .groupBy(F.col("log_key").alias("bill_no"))
        .agg(
            F.count_distinct("log_id").alias("deliveries"),
            F.min("created_ts").alias("first_ts"),
            F.max("created_ts").alias("last_ts"),
        )
    )
    deposit_keys = (
        deposits(tables)
        .filter(non_blank("bank_seq_no"))
        .select("bank_seq_no", "bill_no")
    )
    return (
        lookup(deposit_keys, delivery_stats, "bill_no", "inner")
        .distinct()
        .groupBy("bank_seq_no")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sort_array(F.collect_list("bill_no")).alias("bill_nos"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .filter("deliveries > 1")
        .withColumn(
            "cause", F.when(F.size("bill_nos") == 1, "resent").otherwise("reimported")
        )
    )


def audit_requests(tables: Tables, settings: Settings) -> DataFrame:
    """Check each logged deposit request for a parseable body, a valid signature and later edits to its statement line."""
    log = tables["sync_log"]
    # Pass the secret through a local table, since a literal would be exposed in query plans and event logs.
    secret = log.sparkSession.createDataFrame(
        pa.table({"secret": [settings.secret]})
    ).scalar()
    requests = (
        log.filter(F.col("channel") == COLLECTION)
        .select(
            "log_id",
            F.col("log_key").alias("bill_no"),
            parse_json_object("request", _parse_request).alias("sent"),
        )
        .distinct()
    )
    statement_lines = (
        tables["bank_txn"]
        .filter(non_blank("bill_no"))
        .groupBy("bill_no")
        .agg(
            F.min("txn_id").alias("txn_id"),
            *first_values("txn_id", [column for _, column in _AUDITED_FIELDS.values()]),
        )
    )
    sent = F.col("sent")
    expected_md5 = F.md5(F.concat(sent["systemid"], secret, sent["currentDateTime"]))
    change_flags = (
        F.when(
            F.isnotnull("txn_id"),
            sent[field] != empty_if_null(F.col(column).cast("string")),
        ).alias(f"{name}_changed")
        for name, (field, column) in _AUDITED_FIELDS.items()
    )
    return lookup(requests, statement_lines, "bill_no").select(
        "log_id",
        "txn_id",
        sent.isNotNull().alias("readable"),
        (sent["Md5"] == expected_md5).alias("signature_ok"),
        *change_flags,
    )


def _parse_request(request: Column) -> Column:
    """Extract a request's header and audited fields, or return null if the header or record is missing."""
    paths = {
        name: f"$.header.{name}" for name in ("systemid", "currentDateTime", "Md5")
    }
    paths |= {field: f"{_RECORD_PATH}.{field}" for field, _ in _AUDITED_FIELDS.values()}
    values = F.struct(
        *(
            empty_if_null(get_json_text(request, path)).alias(name)
            for name, path in paths.items()
        )
    )
    return F.when(
        has_object(request, "$.header") & has_object(request, _RECORD_PATH), values
    )


def resend_unaccepted(ledger: Ledger, gateway: Gateway) -> DataFrame:
    """Resend the latest stored request of every deposit that was never accepted, and return the replies.

    Replies are persisted, so each logged call is resent only once across job runs. The idempotency key
    depends only on the document and the request, so it stays the same when a failed resend is itself resent.
    """
    log = ledger["sync_log"]
    acceptances = get_first_acceptances(log, COLLECTION)
    never_accepted = drop_matching(
        filter_keyed_calls(log, COLLECTION), acceptances, "log_key", unique=True
    )
    requests = materialize(
        never_accepted.groupBy("channel", "log_key")
        .agg(*last_values(call_order(), ["log_id", "request"]))
        .withColumn(
            "outbox_key",
            F.concat(F.lit("resend-"), F.md5(F.to_json(F.array("log_key", "request")))),
        )
        .selectExpr("*", "'sync_log' AS doc_type", "log_id AS doc_id")
    )
    replies = Outbox(ledger, "resend").send(requests, gateway, collection_accepted())
    return replies.join(requests, ["outbox_key", "doc_id"], "left_semi").selectExpr(
        "log_key", "doc_id AS log_id", "http_status", "response", "success"
    )
