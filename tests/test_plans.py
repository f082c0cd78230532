"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from ledgerflow import SAMPLE_SETTINGS, TableFolder
from ledgerflow.operators.joins import drop_matching, lookup, salted_lookup
from ledgerflow.operators.sizing import broadcast_if_small
from ledgerflow.plans.bank import queries as bank
from ledgerflow.plans.bank.records import build_signed_requests
from ledgerflow.plans.calls.queries import logged_request_audit
from ledgerflow.plans.claims.queries import claim_batch_balance
from ledgerflow.plans.deposits.queries import top_unclaimed_deposits
from tests.support import assert_same_rows, get_physical_plan, session_conf

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
TINY_PARTITIONS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.mark.parametrize("join", [lookup, drop_matching])
def test_skew_join_applies_between_aggregations_on_join_key(spark, join):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with session_conf(spark, NO_BROADCAST | TINY_PARTITIONS):
        joined_df = (
            join(
                skewed_df, skewed_df.filter("key % 2 = 0").groupBy("key").count(), "key"
            )
            .groupBy("key")
            .max()
        )
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salting_splits_a_hot_key_without_adaptive_execution(spark, hot):
    skewed_df = spark.range(0, 9_000, 1, 16).selectExpr(
        f"IF(id % 3 = 0, {hot}, id) AS key", "id AS salt"
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr("int(id) AS key", "-id AS value")
    with session_conf(
        spark,
        NO_BROADCAST
        | {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False},
    ):
        joined_df = salted_lookup(skewed_df, lookup_df, "key")
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task", "value")
            .groupBy("task")
            .count()
            .collect()
        )
        assert max(row["count"] for row in partition_sizes) < 1_000
        assert_same_rows(joined_df, lookup(skewed_df, lookup_df, "key"))


def test_small_lookup_table_is_salted_when_shuffle_is_forced(spark):
    skewed_df = spark.range(0, 9_000, 1, 16).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    with session_conf(
        spark, {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = salted_lookup(
            skewed_df,
            spark.range(10).selectExpr("id AS key", "-id AS value"),
            "key",
            shuffle=True,
        )
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task", "value")
            .groupBy("task")
            .count()
            .collect()
        )
        assert "ShuffledHashJoin" in get_physical_plan(joined_df)
        assert (
            sum(row["count"] for row in partition_sizes) == 9_000
            and max(row["count"] for row in partition_sizes) < 1_000
        )


def test_broadcasts_only_tables_within_size_limit(spark, sample_dir):
    tables = TableFolder(spark, sample_dir)
    with session_conf(spark, NO_BROADCAST):
        under_limit_plan, over_limit_plan = (
            get_physical_plan(
                lookup(
                    tables["bank_txn"],
                    broadcast_if_small(tables["payer"], limit),
                    "payer_id",
                )
            )
            for limit in (10**6, 10**3)
        )
    assert (
        "BroadcastHashJoin" in under_limit_plan and "Broadcast" not in over_limit_plan
    )


def test_sweep_filters_are_pushed_down_to_scan(spark, sample_dir):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*",
            get_physical_plan(bank.bank_sweep_preview(spark, sample_dir)),
        )
    )
    expected_filters = [
        "EqualTo(sync_status,0)",
        "EqualTo(doc_status,C)",
        "GreaterThan(credit_amount",
        "ThanOrEqual(txn_ts",
    ]
    assert [
        predicate for predicate in expected_filters if predicate not in pushed_filters
    ] == []


def test_claim_batch_balance_prunes_unused_columns(spark, sample_dir):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*", get_physical_plan(claim_batch_balance(spark, sample_dir))
        )
    )
    assert not re.search("cp_|memo|details|bill_no", read_schemas)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(top_unclaimed_deposits(spark, sample_dir)),
    )


def test_secret_is_not_exposed_in_query_plans(spark, sample_dir, capsys):
    tables = TableFolder(spark, sample_dir)
    build_signed_requests(tables["bank_txn"], tables, SAMPLE_SETTINGS).explain(
        extended=True
    )
    logged_request_audit(spark, sample_dir).explain(extended=True)
    assert SAMPLE_SETTINGS.secret not in capsys.readouterr().out + repr(SAMPLE_SETTINGS)
