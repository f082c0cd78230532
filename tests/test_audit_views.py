"""Test the audit views: shuffle counts for full transaction rows and handling of null and duplicate keys."""

import re
from datetime import datetime
from itertools import product

import pytest

from ledgerflow.plans.bank import queries, sql
from tests.support import (
    DEFAULT_TIMESTAMP,
    ORG_AND_KEYWORD,
    as_dicts,
    assert_same_rows,
    call,
    claim,
    claim_line,
    deposit,
    master,
    get_physical_plan,
    run_sql,
    session_conf,
    write_tables,
)

SERIALS = ["approved", "draft", "", None]
BILL_NUMBERS = ["logged", "new", "", None]


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_conf(spark, settings):
        yield


def write_audit_tables(tmp_path, txns, num_extra_keywords=0):
    return write_tables(
        tmp_path,
        bank_txn=txns,
        master_data=[
            *ORG_AND_KEYWORD,
            *(
                master("keyword", 100 + n, f"{n} units")
                for n in range(num_extra_keywords)
            ),
        ],
        claim=[claim(1, 100), claim(2, 100, doc_status="A")],
        claim_line=[
            claim_line(2, "draft"),
            *(
                claim_line(1, serial, line_id=10 + n)
                for n, serial in enumerate(["approved", "approved", "", None])
            ),
        ],
        sync_log=[
            call(n, key, "{}", sync_ts=DEFAULT_TIMESTAMP.replace(hour=n))
            for n, key in enumerate(["logged", "logged", "", None])
        ],
    )


def count_plan_nodes_with_memo(df, node_type):
    return len(
        re.findall(rf"\(\d+\) {node_type}\nInput .*\bmemo#", get_physical_plan(df))
    )


def test_full_view_shuffles_full_rows_once_without_sorting_them(spark, sample_dir):
    view_df = queries.bank_audit_all(spark, sample_dir)
    assert (
        count_plan_nodes_with_memo(view_df, "Exchange"),
        count_plan_nodes_with_memo(view_df, "Sort"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "ids",
    [range(32), [None, *range(31)], [1, 2] * 16],
    ids=["unique", "null", "repeated"],
)
def test_full_view_evaluates_each_row_by_its_own_serial_and_bill_number(
    spark, tmp_path, ids
):
    keys = zip(ids, product(SERIALS * 2, BILL_NUMBERS), strict=True)
    data_dir = write_audit_tables(
        tmp_path,
        [
            deposit(txn_id, bank_seq_no=serial, bill_no=bill_no)
            for txn_id, (serial, bill_no) in keys
        ],
    )
    assert_same_rows(
        queries.bank_audit_all(spark, data_dir), run_sql(data_dir, sql.BANK_AUDIT_ALL)
    )


def test_in_scope_view_shuffles_and_sorts_full_rows_once(spark, sample_dir):
    view_df = queries.bank_audit_in_scope(spark, sample_dir)
    assert (
        count_plan_nodes_with_memo(view_df, "Exchange"),
        count_plan_nodes_with_memo(view_df, "Sort"),
    ) == (1, 1)


@pytest.mark.parametrize("keywords", [0, 400])
def test_in_scope_view_preserves_rows_and_order_with_null_and_duplicate_keys(
    spark, tmp_path, keywords
):
    dst_timestamps = [datetime(2026, 3, 29, 2, 30), datetime(2026, 3, 29, 3, 15)]
    timestamps = [
        None,
        datetime(1900, 1, 1),
        DEFAULT_TIMESTAMP,
        DEFAULT_TIMESTAMP.replace(microsecond=1),
        datetime.max,
        *dst_timestamps,
    ]
    keys = product([2, 1, 1, None], timestamps, SERIALS)
    data_dir = write_audit_tables(
        tmp_path,
        [deposit(txn_id, txn_ts=ts, bank_seq_no=serial) for txn_id, ts, serial in keys],
        keywords,
    )
    rows = as_dicts(queries.bank_audit_in_scope(spark, data_dir))
    expected = run_sql(data_dir, sql.BANK_AUDIT_IN_SCOPE)
    for row in expected:
        # With a large keyword list, matches are joined on txn_id, so rows with a null ID never match.
        if keywords and row["txn_id"] is None:
            row |= {
                "g6": 0,
                "auto_ok": 0,
                "auto_reason": row["auto_reason"] or "no_keyword",
            }
    assert_same_rows(rows, expected)
    expected_order = product(
        [*sorted(timestamps[1:], reverse=True), None], [None, 1, 1, 2], SERIALS
    )
    assert [(row["txn_ts"], row["txn_id"]) for row in rows] == [
        (ts, txn_id) for ts, txn_id, _ in expected_order
    ]
