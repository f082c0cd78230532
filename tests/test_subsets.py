"""Tests for splitting batches into covering groups, checked against brute force and known solutions."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, combinations_with_replacement, pairwise

import pytest

from ledgerflow import SAMPLE_SETTINGS
from ledgerflow.plans.claims import (
    batches,
    partial_sums,
    queries,
    subset_search,
    subsets,
)
from ledgerflow.plans.claims.batches import BATCH_KEY
from ledgerflow.plans.claims.effort import SearchBudget
from ledgerflow.plans.claims.partial_sums import covering_sets
from ledgerflow.plans.sql_terms import ELIGIBLE_CLAIMS
from tests.support import as_dicts, index_by_key, claim, claim_line, run_sql

CENT = Decimal("0.01")


def most_groups(amounts, deposit, tolerance):
    """Return the maximum number of disjoint covering groups, computed by brute force."""
    if not amounts:
        return 0
    first, *rest = amounts
    best = most_groups(rest, deposit, tolerance)
    for size in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), size):
            if abs(first + sum(rest[index] for index in chosen) - deposit) <= tolerance:
                remaining = [
                    amount for index, amount in enumerate(rest) if index not in chosen
                ]
                best = max(best, 1 + most_groups(remaining, deposit, tolerance))
    return best


def solve_and_validate(ledger_of, cases, budget=SearchBudget()):
    """Solve each (shares, deposit) case, given in cents, and validate the resulting groups. Yield a tuple of
    (group count, whether the count is proven optimal, unmatched shares) per case."""
    claim_specs = [
        (case, share, deposit)
        for case, (shares, deposit) in enumerate(cases)
        for share in shares
    ]
    claims = [
        claim(n, share * CENT, deposit * CENT, payer_id=case)
        for n, (case, share, deposit) in enumerate(claim_specs)
    ]
    claims_df = ledger_of(claim=claims)["claim"].selectExpr(
        "*", "1L account_id", "1L settle_type_id", "'S' bank_seq_no"
    )
    groups = defaultdict(lambda: defaultdict(list))
    is_optimal = {}
    for row in as_dicts(subsets.split_batches(claims_df, CENT, budget)):
        groups[row["payer_id"]][row["group_id"]].append(
            int(row["claimed_amount"] / CENT)
        )
        is_optimal[row["payer_id"]] = row["is_optimal"]
    for case, (shares, deposit) in enumerate(cases):
        assert Counter(
            share for group in groups[case].values() for share in group
        ) == Counter(shares)
        unmatched = groups[case].pop(None, [])
        assert all(abs(sum(group) - deposit) <= 1 for group in groups[case].values())
        yield len(groups[case]), is_optimal.get(case, True), unmatched


def generate_solvable_shares(seed, num_groups, group_size, deposit):
    """Randomly split `num_groups` deposits into `group_size` shares each and return the shares as a flat list."""
    rng = random.Random(seed)
    split_points = (
        [0, *sorted(rng.sample(range(1, deposit), group_size - 1)), deposit]
        for _ in range(num_groups)
    )
    return [high - low for points in split_points for low, high in pairwise(points)]


def test_small_batches_are_packed_optimally(ledger_of):
    rng = random.Random(7)
    cases = [
        (rng.choices([-10, 0, 20, 30, 49, 50, 70, 80, 101], k=rng.randrange(9)), 100)
        for _ in range(300)
    ]
    assert [result[:2] for result in solve_and_validate(ledger_of, cases)] == [
        (most_groups(*case, 1), True) for case in cases
    ]


def test_unmatched_claims_contain_no_covering_group(ledger_of):
    rng = random.Random(9)
    deposits = [0, 300, 5_000, 9_000, 12_000] * 20
    cases = [
        ([rng.randrange(-40, 1_000) for _ in range(20)], deposit)
        for deposit in deposits
    ]
    for deposit, (_, _, unmatched) in zip(
        deposits, solve_and_validate(ledger_of, cases), strict=True
    ):
        subset_sums = set()
        for cents in unmatched:
            subset_sums |= {cents, *(subtotal + cents for subtotal in subset_sums)}
        assert subset_sums.isdisjoint(range(deposit - 1, deposit + 2))


def test_large_random_batch_yields_groups_not_marked_optimal(ledger_of):
    rng = random.Random(1)
    shares = [int(5_000_000 * rng.random() ** 1.5) + 1 for _ in range(512)]
    ((num_groups, is_optimal, _),) = solve_and_validate(
        ledger_of, [(shares, 5_000_000)]
    )
    assert num_groups >= 80 and not is_optimal


def test_finds_large_groups_and_max_amount_groups_on_single_serial(ledger_of):
    large_group = generate_solvable_shares(2, 1, 40, 10**9)
    max_cents = 10**18 - 1
    cases = [
        (generate_solvable_shares(1, 100, 5, 10**9), 10**9),
        (large_group + large_group[:3], 10**9),
        ([max_cents - 5, 5, 5, -max_cents] * 12, max_cents),
    ]
    assert [result[0] for result in solve_and_validate(ledger_of, cases)] == [
        100,
        1,
        12,
    ]


def test_hot_batch_is_searched_in_bounded_chunks_from_first_pass(
    ledger_of, monkeypatch
):
    chunk_sizes = []
    budget = SearchBudget(partial_sums=2**19)

    def record_chunk_sizes(chunks_df, *args):
        chunk_sizes.append([len(row.amounts) for row in chunks_df.collect()])
        return covering_sets(chunks_df, *args)

    monkeypatch.setattr(subset_search, "covering_sets", record_chunk_sizes)
    shares = generate_solvable_shares(3, 4_000, 2, 10**12) + generate_solvable_shares(
        4, 400, 3, 10**12
    )
    assert next(solve_and_validate(ledger_of, [(shares, 10**12)], budget)) == (
        4_400,
        True,
        [],
    )
    assert len(chunk_sizes[0]) >= 9 and max(
        max(sizes, default=0) for sizes in chunk_sizes
    ) <= budget.amounts_per_hand(2)


def test_large_chunk_yields_all_covering_sets_and_shuffles_few_pairs(
    spark, monkeypatch
):
    amounts = sorted(random.Random(4).sample(range(-9_000, 10**6), 900))
    deposit = 10**6
    original_meet = partial_sums._meet
    join_input_counts = []

    def record_join_input_count(lower_df, *args):
        join_input_counts.append(lower_df.count())
        return original_meet(lower_df, *args)

    monkeypatch.setattr(partial_sums, "_meet", record_join_input_count)
    schema = "hand bigint, amounts array<struct<cents bigint, copies int>>, complete boolean, targets array<bigint>"
    chunk_df = spark.createDataFrame(
        [(0, [(cents, 1) for cents in amounts], False, [deposit])], schema
    )
    actual = [
        tuple(row.members)
        for row in covering_sets(chunk_df, 1, SearchBudget()).collect()
    ]
    amount_set = set(amounts)
    prefixes = (
        prefix
        for size in range(3)
        for prefix in combinations_with_replacement(amounts, size)
    )
    candidates = (
        (*prefix, deposit + offset - sum(prefix))
        for prefix in prefixes
        for offset in (-1, 0, 1)
    )
    assert sorted(actual) == sorted(
        members
        for members in candidates
        if members[-1] in amount_set and members[-1] == max(members)
    )
    assert len(actual) > 100 and join_input_counts[0] < 5_000


def test_exact_search_finds_groups_beyond_default_budget(ledger_of):
    rng = random.Random(5)
    small_cases = [([rng.randrange(-5, 70) for _ in range(11)], 100) for _ in range(20)]
    results = solve_and_validate(
        ledger_of,
        [(generate_solvable_shares(5, 2, 15, 10**12), 10**12), *small_cases],
        SearchBudget.exact(),
    )
    assert [result[:2] for result in results] == [
        (2, True),
        *((most_groups(*case, 1), True) for case in small_cases),
    ]


def test_every_batch_gets_groups_and_upper_bound_without_distinct_serials(ledger_of):
    rng = random.Random(2)
    split_points = (sorted(rng.sample(range(1, 10_000), 2)) for _ in range(100))
    shares = {
        1: [27, 2, 39, 64, 67, 89, 2, 3, 18, 17, 55, 9, 58, 16, 34],
        2: [
            Decimal(cents) / 100
            for low, high in split_points
            for cents in (low, high - low, 10_000 - high)
        ],
        3: [70, 70, 70, None],
        4: [60] * 5_000 + [20] * 10_001,
    }
    claim_specs = [(payer, share) for payer in shares for share in shares[payer]]
    claims = [
        claim(claim_id, share, payer_id=payer)
        for claim_id, (payer, share) in enumerate(claim_specs)
    ]
    ledger = ledger_of(
        claim=claims,
        claim_line=[claim_line(claim_id) for claim_id in range(len(claims))],
    )
    rows = as_dicts(subsets.find_covering_groups(ledger, SAMPLE_SETTINGS))
    assert len(index_by_key(rows, "claim_id", "group_id")) == len(claims)
    assert all(
        row["group_id"] is None or abs(row["group_total"] - 100) <= CENT for row in rows
    )
    results = {
        row["payer_id"]: (row["batch_groups"], row["most_groups"], row["is_optimal"])
        for row in rows
    }
    num_triples = results[2][0]
    assert results == {
        1: (5, 5, True),
        2: (num_triples, 100, num_triples == 100),
        3: (0, 0, True),
        4: (5_000, 5_000, True),
    }
    assert num_triples >= 98


def test_single_serial_group_is_split_only_to_increase_group_count(ledger_of):
    claim_specs = [(1, 10, "A"), (1, 20, "A"), (1, 70, "A"), (1, 90, "B"), (1, 80, "C")]
    claim_specs += [
        (2, 50, "A"),
        (2, 50, "B"),
        (2, 50, "A"),
        (2, 50, "B"),
        (2, 50, "C"),
    ]
    ledger = ledger_of(
        claim=[
            claim(claim_id, share, payer_id=payer)
            for claim_id, (payer, share, _) in enumerate(claim_specs)
        ],
        claim_line=[
            claim_line(claim_id, serial)
            for claim_id, (*_, serial) in enumerate(claim_specs)
        ],
    )
    groups = index_by_key(
        subsets.find_covering_groups(ledger, SAMPLE_SETTINGS), "claim_id", "group_id"
    )
    assert groups == dict(enumerate([0, 1, None, 0, 1, 5, 6, 5, 6, None]))


def count_batch_groups(ledger_of, claim_specs, deposit):
    """Group the (share, serial) pairs, assert that each group covers the deposit, and return the group count."""
    ledger = ledger_of(
        claim=[
            claim(claim_id, share, of=deposit)
            for claim_id, (share, _) in enumerate(claim_specs)
        ],
        claim_line=[
            claim_line(claim_id, serial)
            for claim_id, (_, serial) in enumerate(claim_specs)
        ],
    )
    rows = as_dicts(subsets.find_covering_groups(ledger, SAMPLE_SETTINGS))
    totals = defaultdict(Decimal)
    assert sorted(row["claim_id"] for row in rows) == list(range(len(claim_specs)))
    for row in rows:
        totals[row["group_id"]] += row["claimed_amount"]
    totals.pop(None, None)
    assert all(abs(total - deposit) <= CENT for total in totals.values())
    assert all(row["batch_groups"] == len(totals) <= row["most_groups"] for row in rows)
    return len(totals)


@pytest.mark.parametrize("partners", [1_000, 400])
def test_hot_batch_groups_are_split_while_complementary_claims_remain(
    ledger_of, partners
):
    claim_specs = [
        (share, f"S{index}") for index in range(1_000) for share in (10, 20, 70)
    ]
    claim_specs += [
        (share, f"T{share}-{index}") for index in range(partners) for share in (90, 80)
    ]
    assert count_batch_groups(ledger_of, claim_specs, 100) == 1_000 + partners


def test_hot_batch_groups_are_regrouped_with_their_unique_complements(ledger_of):
    deposit, claim_specs = 10**9, []
    shares = random.Random(3).sample(range(10**8, 3 * 10**8), 1_200)
    for first, second in zip(shares[::2], shares[1::2]):
        claim_specs += [
            (share, f"S{first}") for share in (first, second, deposit - first - second)
        ]
        claim_specs += [(deposit - share, f"T{share}") for share in (first, second)]
    assert count_batch_groups(ledger_of, claim_specs, deposit) == 1_200


def test_groups_cover_their_deposit_and_small_batches_are_optimal(spark, data_dir):
    eligible = {row["claim_id"]: row for row in run_sql(data_dir, ELIGIBLE_CLAIMS)}
    assignments = index_by_key(
        queries.claim_subset_matching(spark, data_dir), "claim_id", "group_id"
    )
    assert assignments.keys() <= eligible.keys()
    by_batch = defaultdict(list)
    for row in eligible.values():
        by_batch[tuple(row[name] for name in BATCH_KEY)].append(row)
    num_checked = 0
    for (deposit, *_), claims in by_batch.items():
        groups = defaultdict(list)
        for row in claims:
            groups[assignments.get(row["claim_id"])].append(row["claimed_amount"])
        groups.pop(None, None)
        assert all(abs(sum(amounts) - deposit) <= CENT for amounts in groups.values())
        amounts = [
            row["claimed_amount"] for row in claims if row["claimed_amount"] is not None
        ]
        if len(amounts) <= 10 and (
            sum(amounts) > deposit + CENT
            or len({row["bank_seq_no"] for row in claims}) > 1
        ):
            assert len(groups) == most_groups(amounts, deposit, CENT)
            num_checked += 1
    assert num_checked


def test_recovers_nearly_all_known_groups_in_large_batch(ledger_of):
    rng, claim_specs = random.Random(8), []
    for group in range(200):
        split_points = sorted(rng.sample(range(1, 5_000_000), rng.choice([0, 1, 2, 4])))
        shares = [
            Decimal(high - low) / 100
            for low, high in zip([0, *split_points], [*split_points, 5_000_000])
        ]
        duplicates = shares[:1] if group % 5 == 0 and split_points else []
        claim_specs += [(share, f"S{group}") for share in shares + duplicates]
    ledger = ledger_of(
        claim=[
            claim(claim_id, share, of=50_000)
            for claim_id, (share, _) in enumerate(claim_specs)
        ],
        claim_line=[
            claim_line(claim_id, serial)
            for claim_id, (_, serial) in enumerate(claim_specs)
        ],
    )
    assignments_df = subsets.split_batches(
        batches.get_eligible_claims(ledger, SAMPLE_SETTINGS), CENT
    )
    totals = defaultdict(Decimal)
    for claim_id, group_id in index_by_key(
        assignments_df.filter("group_id IS NOT NULL"), "claim_id", "group_id"
    ).items():
        totals[group_id] += claim_specs[claim_id][0]
    assert all(abs(total - 50_000) <= CENT for total in totals.values())
    assert len(totals) >= 198
