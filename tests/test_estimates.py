"""Validate sketches, fuzzy matching and payer grouping against exact reference results."""

from collections import defaultdict

from ledgerflow.plans.deposits import queries as deposit_queries
from ledgerflow.plans.deposits import sql
from ledgerflow.plans.payers import queries as payer_queries
from tests.brute_force import edit_distance, groups_by_token, is_blank
from tests.support import index_by_key, run_sql, read_table_rows


def read_deposits(data_dir):
    return [
        txn
        for txn in read_table_rows(data_dir, "bank_txn")
        if (txn["credit_amount"] or 0) > 0
    ]


def test_approx_counterparty_counts_are_within_tolerance_at_all_grouping_levels(
    spark, data_dir
):
    rows = deposit_queries.approx_distinct_counterparties(spark, data_dir).collect()
    estimates = {tuple(row[:4]): row.counterparties for row in rows}
    exact_rows = run_sql(data_dir, sql.EXACT_DISTINCT_COUNTERPARTIES)
    exact = {tuple(row.values())[:4]: row["counterparties"] for row in exact_rows}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[group] - count) <= max(2, 0.05 * count)
        for group, count in exact.items()
    )


def test_approx_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    delays = defaultdict(list)
    for row in run_sql(data_dir, sql.DELIVERY_DELAYS):
        delays[row["org_id"]].append(row["seconds"])
    estimates = deposit_queries.approx_delivery_delay_quantiles(
        spark, data_dir
    ).collect()
    assert {row.org_id: (row.deposits, row.max_seconds) for row in estimates} == {
        org_id: (len(seconds), max(seconds)) for org_id, seconds in delays.items()
    }
    for row in estimates:
        seconds = delays[row.org_id]
        for quantile, estimate in (
            (0.5, row.p50_seconds),
            (0.9, row.p90_seconds),
            (0.99, row.p99_seconds),
        ):
            assert estimate in seconds
            assert sum(delay < estimate for delay in seconds) <= (
                quantile + 0.005
            ) * len(seconds)
            assert sum(delay <= estimate for delay in seconds) >= (
                quantile - 0.005
            ) * len(seconds)


def test_fuzzy_match_returns_nearest_payer_by_edit_distance(spark, data_dir):
    def normalize_name(name):
        half_width = (
            chr(ord(char) - 0xFEE0) if "！" <= char <= "～" else char for char in name
        )
        return "".join(
            char.lower() if char.isascii() else char
            for char in half_width
            if not char.isspace()
        )

    payers = index_by_key(read_table_rows(data_dir, "payer"), "payer_id", "payer_name")
    payer_names = {
        payer_id: normalize_name(name)
        for payer_id, name in payers.items()
        if not is_blank(name)
    }
    expected = {}
    for name in {
        txn["cp_name"]
        for txn in read_deposits(data_dir)
        if txn["payer_id"] not in payers
    }:
        query = normalize_name(name or "")
        candidates = [
            payer_id
            for payer_id, payer_name in payer_names.items()
            if query and abs(len(payer_name) - len(query)) <= 2
        ]
        nearest = min(
            (
                (edit_distance(query, payer_names[payer_id]), payer_id)
                for payer_id in candidates
            ),
            default=(3,),
        )
        if nearest[0] <= 2:
            expected[name] = nearest
    assert (
        index_by_key(
            payer_queries.fuzzy_payer_match(spark, data_dir),
            "cp_name",
            "distance",
            "payer_id",
        )
        == expected
    )


def test_payer_groups_match_brute_force_connected_components(spark, data_dir):
    payers = {payer["payer_id"] for payer in read_table_rows(data_dir, "payer")}
    edges = [(payer_id, None) for payer_id in payers] + [
        (txn["payer_id"], txn["cp_account"])
        for txn in read_deposits(data_dir)
        if txn["payer_id"] in payers
        and txn["payer_id"] > 0
        and not is_blank(txn["cp_account"])
    ]
    groups = payer_queries.payer_account_groups(spark, data_dir)
    assert index_by_key(
        groups, "payer_id", "group_id", "payers", "accounts"
    ) == groups_by_token(edges)
