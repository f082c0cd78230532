"""Helpers to build small test tables, query them with DuckDB and compare results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerflow import Ledger
from ledgerflow.sources.schemas import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2026, 7, 1, 9, 30)


def write_tables(data_dir, **rows):
    """Write every table as a Parquet dataset. Tables with no rows provided are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, rows.pop(name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def add_file(data_dir, name, rows):
    """Append rows to a table as a single new Parquet file."""
    dataset = Path(data_dir) / f"{name}.parquet"
    dataset.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
        dataset / f"{uuid.uuid4().hex}.parquet",
    )


def replace_host_tables(ledger, **rows):
    """Reopen the ledger as if the host system had overwritten the named source tables with these rows."""
    tables = {
        name: read_table_rows(ledger.sources.data_dir, name) for name in SCHEMAS
    } | rows
    return Ledger(
        ledger.spark,
        write_tables(f"{ledger.work_dir}-{uuid.uuid4().hex}", **tables),
        ledger.work_dir,
    )


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return the result rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()


def as_dicts(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(map(_hashable, as_dicts(rows))) for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def _hashable(value):
    if isinstance(value, dict):
        return tuple((name, _hashable(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_hashable, value))
    return f"{value:.10g}" if isinstance(value, float) else value


def index_by_key(rows, key, *columns):
    """Map each key to its column value, or to a tuple of values for multiple columns. Keys must be unique."""
    rows = as_dicts(rows)
    values = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(values) == len(rows), f"{key} repeats"
    return values


def get_physical_plan(rows):
    """Return the physical plan as printed by `explain("formatted")`."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def reopen_ledger(ledger):
    """Return a new ledger over the same directories to simulate a job restart."""
    return Ledger(ledger.spark, ledger.sources.data_dir, ledger.work_dir)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def crash_before_commit(ledger, table):
    """Return a reopened ledger that raises `Stopped` just before committing `table`."""
    failing_ledger = reopen_ledger(ledger)
    original_commit = failing_ledger.commit

    def commit_or_crash(**changes):
        if table in {**changes.get("replaced", {}), **changes.get("added", {})}:
            raise Stopped(table)
        original_commit(**changes)

    failing_ledger.commit = commit_or_crash
    return failing_ledger


@contextmanager
def session_conf(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def written_plans():
    """Yield a list that captures the physical plan of each DataFrame written to Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def money(amount):
    return None if amount is None else Decimal(str(amount))


def master(kind, master_id, code, name=None, **other):
    names = [{"locale_id": 2052, "name": name}]
    row = {"kind": kind, "master_id": master_id, "code": code, "local_names": names}
    return {**row, "doc_status": "C", "forbid_status": "A", **other}


ORG_AND_KEYWORD = [master("org", 1, "102", "North"), master("keyword", 1, "goods")]


def deposit(txn_id, amount=100, **other):
    """Build a transaction that passes every eligibility check with `ORG_AND_KEYWORD` as master data."""
    row = {
        "txn_id": txn_id,
        "bill_no": f"B{txn_id}",
        "bank_seq_no": f"S{txn_id}",
        "org_id": 1,
        "txn_ts": DEFAULT_TIMESTAMP,
    }
    statuses = {"doc_status": "C", "sync_status": 0, "legacy_status": 0}
    return {
        **row,
        **statuses,
        "credit_amount": money(amount),
        "memo": "for goods",
        **other,
    }


def claim(claim_id, share, of=100, **other):
    amounts = {"claimed_amount": money(share), "received_amount": money(of)}
    return {
        "claim_id": claim_id,
        **amounts,
        "payer_id": 1,
        "org_id": 1,
        "doc_status": "C",
        **other,
    }


def claim_line(claim_id, serial="S1", **other):
    row = {"line_id": claim_id, "claim_id": claim_id, "bank_seq_no": serial}
    return {**row, "account_id": 5, "settle_type_id": 1, **other}


def claim_save(event_id, run_id, claim_id, share, of=100, serial="S1", **other):
    event = {
        "event_id": event_id,
        "run_id": run_id,
        "event_ts": DEFAULT_TIMESTAMP,
        "operation": "claim_save",
    }
    return {
        **event,
        **claim(claim_id, share, of),
        "saved_lines": [claim_line(claim_id, serial)],
        **other,
    }


def make_lineage_row(line_id, receipt_id, claim_id, amount=100, **other):
    row = {
        "line_id": line_id,
        "receipt_id": receipt_id,
        "section": "source",
        "src_type": "CLAIM",
    }
    return {**row, "src_id": claim_id, "amount": money(amount), **other}


def call(log_id, log_key, response, channel="collection", **other):
    row = {
        "log_id": log_id,
        "channel": channel,
        "log_key": log_key,
        "response": response,
    }
    return {**row, "http_status": 200, "created_ts": DEFAULT_TIMESTAMP, **other}
