"""Month-end reconciliation of bank deposits with booked receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.clock import start_of_month
from ledgerflow.functions.money import TOTAL_TYPE, difference, total
from ledgerflow.functions.text import is_blank, non_blank
from ledgerflow.operators.changes import union_tagged
from ledgerflow.operators.joins import salted_lookup
from ledgerflow.operators.ranking import first_values
from ledgerflow.plans.bank.gates import deposits
from ledgerflow.plans.claims.bank_info import get_first_lines
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables

_ACCOUNT_KEY = ["org_id", "currency"]


def reconcile_bank_to_book(tables: Tables) -> DataFrame:
    """Compute deposited and booked totals and the running unbooked balance per organisation, currency and month.

    Deposits are deduplicated by bank serial. A booking is matched to the deposit referenced by its claim's
    first line. Bookings with no such deposit are reported as `unmatched`, with a null organisation and currency.
    """
    columns = [*_ACCOUNT_KEY, "month", "amount"]
    all_deposits = deposits(tables).withColumns(
        {"month": start_of_month("txn_ts"), "amount": F.col("credit_amount")}
    )
    by_serial = (
        all_deposits.filter(non_blank("bank_seq_no"))
        .groupBy("bank_seq_no")
        .agg(*first_values("txn_id", columns))
    )
    by_serial = materialize(by_serial)
    unique_deposits = by_serial.select(columns).union(
        all_deposits.filter(is_blank("bank_seq_no")).select(columns)
    )

    bookings = get_claim_lineage(tables["receipt_line"]).select(
        "claim_id", start_of_month("receipt_date").alias("month"), "amount"
    )
    with_serial = salted_lookup(
        bookings,
        get_first_lines(tables["claim_line"]).select("claim_id", "bank_seq_no"),
        "claim_id",
    )
    with_account = salted_lookup(
        with_serial,
        by_serial.selectExpr("bank_seq_no", *_ACCOUNT_KEY, "true AS matched"),
        "bank_seq_no",
    )

    is_bank_side = F.col("side") == "bank"
    amount = F.col("amount")
    monthly_totals = (
        union_tagged("side", {"bank": unique_deposits, "book": with_account})
        .groupBy(*_ACCOUNT_KEY, "month")
        .agg(
            F.count_if(is_bank_side).alias("deposits"),
            total(F.when(is_bank_side, amount)).alias("deposited"),
            total(F.when(F.col("matched"), amount)).alias("booked"),
            total(F.when(~is_bank_side & F.isnull("matched"), amount)).alias(
                "unmatched"
            ),
        )
    )
    net_change = difference("deposited", "booked")
    closing = (
        F.sum(net_change)
        .over(Window.partitionBy(_ACCOUNT_KEY).orderBy("month"))
        .cast(TOTAL_TYPE)
    )
    opening = difference("closing", net_change).alias("opening")
    return monthly_totals.withColumn("closing", closing).select(
        *_ACCOUNT_KEY,
        "month",
        "deposits",
        opening,
        "deposited",
        "booked",
        "closing",
        "unmatched",
    )
