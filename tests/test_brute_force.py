"""Tests comparing jobs that are hard to express in SQL against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from feeledger.audits.values import cluster_head_spellings, find_unknown_branches
from feeledger.models.bundles import find_head_bundles
from feeledger.reports.networks import find_linked_accounts, find_reachable_accounts
from tests.support import (
    assert_same_rows,
    connected_components,
    make_staging_line,
    make_staging_df,
    table,
    collect_sorted,
)


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_linked_accounts_match_brute_force(spark, either_size):
    rng = random.Random(1)
    roll_numbers = [f"N{n}" for n in range(70)] + ["HUB", "", None] * 12
    account_roll_pairs = [
        (f"A{rng.randrange(90)}", rng.choice(roll_numbers)) for _ in range(140)
    ]
    account_roll_pairs += [("", "N1"), (None, "N2"), ("", "N3")]
    lines = [
        make_staging_line(
            admno=admno, rollno=rollno, due_amount=3, paid_amount=1, refund_amount=None
        )
        for admno, rollno in account_roll_pairs
    ]
    counts = Counter(admno for admno, _ in account_roll_pairs if admno)
    edges = [
        (a, b)
        for (a, rollno_a), (b, rollno_b) in combinations(account_roll_pairs, 2)
        if a and b and rollno_a and rollno_a == rollno_b
    ]
    expected = [
        (
            admno,
            min(component),
            len(component),
            2 * sum(counts[member] for member in component),
        )
        for admno, component in connected_components(counts, edges).items()
    ]
    assert_same_rows(
        find_linked_accounts(make_staging_df(spark, lines)).collect(), expected
    )


def make_transfer_lines(legs) -> list[dict]:
    return [
        make_staging_line(
            entrymode="Fundtransfer",
            voucherno=voucher,
            admno=admno,
            fund_transfer_amount=amount,
        )
        for voucher, admno, amount in legs
    ]


def test_reachable_accounts_match_brute_force(spark, either_size):
    rng = random.Random(2)
    accounts = ["SUSPENSE", "", None, *[f"A{n}" for n in range(40)]]
    amounts = [-5, -5, 5, 5, None]
    legs = [
        (
            rng.choice([f"V{n // 4}"] * 9 + [""]),
            rng.choice(accounts),
            rng.choice(amounts),
        )
        for n in range(300)
    ]
    legs += [(voucher, "SUSPENSE", -50) for voucher in ("V1", "V2", "V3")]
    net_amounts: dict = defaultdict(int)
    for voucher, admno, amount in legs:
        net_amounts[voucher, admno] += amount if voucher and admno and amount else 0
    edges = [
        (a, b)
        for (voucher_a, a), net_a in net_amounts.items()
        for (voucher_b, b), net_b in net_amounts.items()
        if voucher_a == voucher_b and net_a < 0 < net_b
    ]
    distances, expected = {"SUSPENSE": 0}, []
    for hops in range(1, len(accounts)):
        for src, dst in sorted(edges):
            if distances.get(src) == hops - 1 and dst not in distances:
                distances[dst] = hops
                expected.append((dst, hops, src))
    assert max(distances.values()) > 2
    assert_same_rows(
        find_reachable_accounts(
            make_staging_df(spark, make_transfer_lines(legs))
        ).collect(),
        expected,
    )


def test_reachability_traverses_long_cycle(spark):
    path = ["SUSPENSE", *[f"A{n:02}" for n in range(1, 21)], "A03"]
    legs = [
        leg
        for n in range(len(path) - 1)
        for leg in ((f"V{n}", path[n], -1), (f"V{n}", path[n + 1], 1))
    ]
    assert collect_sorted(
        find_reachable_accounts(make_staging_df(spark, make_transfer_lines(legs)))
    ) == [(path[n], n, path[n - 1]) for n in range(1, 21)]


def test_head_spelling_clusters_match_brute_force(spark, either_size):
    rng = random.Random(3)
    names = [
        "".join(rng.choices("abcÉé😀 \xa0", k=rng.randint(3, 7))) for _ in range(150)
    ]
    names += ["xyz", "yxz", "xyz", " ", "\u2003", "q", "L" * 300, "l" * 301]
    counts = Counter(names)
    normalized = {name: "".join(name.lower().split()) for name in counts}
    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if edit_distance(normalized[a], normalized[b]) <= 1
    ]
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for name, cluster in connected_components(counts, edges).items()
    ]
    lines = [make_staging_line(f_name=name) for name in [*names, "", None]]
    assert_same_rows(
        cluster_head_spellings(make_staging_df(spark, lines)).collect(), expected
    )


def test_long_head_names_are_compared_without_truncation(spark):
    text = "Fee" * 30_000
    names = [text + "a" + text, text + text, text + "bb" + text]
    clusters_df = cluster_head_spellings(
        make_staging_df(spark, [make_staging_line(f_name=name) for name in names])
    )
    assert collect_sorted(
        clusters_df.selectExpr("length(f_name) - 180000", "spellings")
    ) == [(0, 2), (1, 2), (2, 1)]


def test_unknown_branches_match_brute_force(spark, either_size):
    branches = [
        (1, "North"),
        (7, "North"),
        (3, "Forth"),
        (4, "ÉCOLE 😀"),
        (9, ""),
        (10, None),
    ]
    names = ["north", "Worth", "école", " ", "x" * 300, "north"]
    expected = [("", 2, 4, None, None, None)]
    for name, count in Counter(names).items():
        distance, negated_id, nearest_name = min(
            (edit_distance(name.lower(), branch.lower()), -branch_id, branch)
            for branch_id, branch in branches
            if branch
        )
        expected.append((name, count, 2 * count, -negated_id, nearest_name, distance))
    staging_df = make_staging_df(
        spark,
        [
            make_staging_line(branch_name=name, due_amount=2)
            for name in [*names, "North", "", None]
        ],
    )
    assert_same_rows(
        find_unknown_branches(staging_df, table(spark, "branches", branches)).collect(),
        expected,
    )
    assert (
        find_unknown_branches(staging_df, table(spark, "branches", branches[-2:]))
        .dropna(subset="distance")
        .isEmpty()
    )


@pytest.mark.parametrize("bills", [1, 30, 700])
def test_head_bundles_match_brute_force(spark, bills):
    rng = random.Random(bills)
    heads = ["Tuition", "exam", "Émile", "Mess", "Lab", "Bus", "Rare"]
    weights = [20, 12, 8, 4, 2, 1, 0.1]
    baskets = [rng.choices(heads, weights, k=rng.randint(1, 6)) for _ in range(bills)]
    voucher_head_pairs = [
        (f"V{n}" if n else None, head)
        for n, basket in enumerate(baskets)
        for head in basket
    ]
    lines = [
        make_staging_line(entrymode="DUE", voucherno=voucher, f_name=head)
        for voucher, head in voucher_head_pairs
    ]
    lines += [
        make_staging_line(entrymode="DUE", voucherno="blank", f_name=""),
        make_staging_line(entrymode="RCPT", f_name="Lab"),
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 7)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = [
        (itemset, n, n / bills)
        for itemset, n in counts.items()
        if n >= 2 and 100 * n >= bills
    ]
    assert_same_rows(
        find_head_bundles(make_staging_df(spark, lines)).collect(), expected
    )
