"""Pair deposits with the claim saves that reference them, regardless of arrival order.

Without a watermark, a stream-stream join would keep every deposit in the state store indefinitely and send
a hot `bank_seq_no` to a single task. Instead, rows are buffered in a table partitioned by period, and each
micro-batch is joined only to the partitions it can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.clock import to_calendar_date, seconds_between
from ledgerflow.functions.text import non_blank
from ledgerflow.operators.changes import union_tagged
from ledgerflow.operators.joins import lookup
from ledgerflow.plans.bank.gates import is_deposit
from ledgerflow.sources.ledger import Dataset, Ledger
from ledgerflow.streaming.runner import Changes, run_available_now

PENDING_TABLE = "deposit_claim_waiting"
PAIRS_TABLE = "deposit_claim_pair"
# Maximum number of days from a deposit to a matching claim. Also the length of each `period` partition.
PAIRING_WINDOW_DAYS = 30

_DEPOSIT_COLUMNS = ["txn_id", "bank_seq_no", "txn_ts", "credit_amount", "period"]
_CLAIM_REF_COLUMNS = [
    "event_id",
    "bank_seq_no",
    "event_ts",
    "claim_id",
    "claimed_amount",
    "period",
]


def pair_deposits_with_claims(
    ledger: Ledger, txns: DataFrame, events: DataFrame
) -> DataFrame:
    """Process both streams, append each new pair to `deposit_claim_pair` exactly once, and return that table."""
    deposits = txns.filter(is_deposit() & F.isnotnull("txn_ts")).withColumn(
        "period", _time_bucket("txn_ts")
    )
    claim_refs = (
        events.filter(F.col("operation") == "claim_save")
        .withColumn("bank_seq_no", F.explode("saved_lines.bank_seq_no"))
        .withColumn("period", _time_bucket("event_ts"))
    )
    combined = union_tagged(
        "side",
        {
            "deposit": deposits.select(_DEPOSIT_COLUMNS),
            "citation": claim_refs.select(_CLAIM_REF_COLUMNS),
        },
    )
    with_join_key = combined.filter(non_blank("bank_seq_no"))
    run_available_now(
        with_join_key,
        ledger,
        PENDING_TABLE,
        lambda micro_batch: _process_micro_batch(ledger, micro_batch),
        partition_by=["period"],
    )
    return ledger[PAIRS_TABLE]


def _process_micro_batch(ledger: Ledger, micro_batch: Dataset) -> Changes:
    batch_df = ledger.read(micro_batch)
    deposits, claim_refs = _split_by_side(batch_df)
    if PENDING_TABLE in ledger:
        # Safe to collect: there are only about twelve periods per year, regardless of batch size.
        candidate_periods = {
            row.period + offset
            for row in batch_df.select("period").distinct().collect()
            for offset in (-1, 0, 1)
        }
        buffered_deposits, buffered_refs = _split_by_side(
            ledger[PENDING_TABLE].filter(F.col("period").isin(candidate_periods))
        )
        claim_refs = claim_refs.join(
            buffered_refs, ["event_id", "bank_seq_no"], "left_anti"
        )
        pairs = _join_within_window(
            deposits.unionByName(buffered_deposits), claim_refs
        ).unionByName(_join_within_window(deposits, buffered_refs))
    else:
        pairs = _join_within_window(deposits, claim_refs)
    return Changes(
        added={
            PENDING_TABLE: micro_batch,
            PAIRS_TABLE: ledger.write(PAIRS_TABLE, pairs),
        }
    )


def _split_by_side(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    claim_refs = df.filter("side = 'citation'").select(_CLAIM_REF_COLUMNS).distinct()
    return df.filter("side = 'deposit'").select(_DEPOSIT_COLUMNS), claim_refs


def _join_within_window(deposits: DataFrame, claim_refs: DataFrame) -> DataFrame:
    exploded_refs = claim_refs.withColumn(
        "period", F.explode(F.array(F.col("period") - 1, "period"))
    )
    window_end = F.col("txn_ts") + F.make_dt_interval(F.lit(PAIRING_WINDOW_DAYS))
    delay = seconds_between("txn_ts", "event_ts").alias("delay_seconds")
    return (
        lookup(deposits, exploded_refs, ["bank_seq_no", "period"], "inner")
        .filter(F.col("event_ts").between(F.col("txn_ts"), window_end))
        .select(
            "txn_id", "event_id", "claim_id", "credit_amount", "claimed_amount", delay
        )
    )


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(F.unix_date(to_calendar_date(timestamp_col)) / PAIRING_WINDOW_DAYS)
