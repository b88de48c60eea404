"""Test operators designed to avoid large groups against naive reference implementations."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberline.functions.money import to_money, rounded_ratio
from emberline.operators.hierarchy import find_chain_roots, compute_hierarchy_totals
from emberline.operators.quantiles import compute_exact_quantiles
from emberline.plans.accounts import pooled_drawdown
from emberline.plans.spend_sql import CONTRACTS_CTE, PRICED_CTES
from tests.billing import contract, parse_date, usage, values, write_tables
from tests.comparison import run_sql


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_ratios_avoid_double_rounding(spark):
    rng = Random(0)
    pairs = [("1.005", "1"), ("-1.005", "1"), ("1", "-8"), ("1", "0"), ("0", "3")]
    pairs += [
        ("4999999999.99999999", "1000000000000"),
        ("10000000000000000", "0.00000003"),
    ]
    pairs += [
        (str(rng.randint(-999, 999)), str(rng.randint(1, 400))) for _ in range(300)
    ]
    numerators, denominators = zip(*pairs, strict=True)
    ratios_df = create_df(spark, top=numerators, bottom=denominators).withColumn(
        "ratio", rounded_ratio(to_money("top"), to_money("bottom"), 2)
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for numerator, denominator, ratio in ratios_df.collect():
            assert ratio == (
                None
                if denominator == "0"
                else round(Decimal(numerator) / Decimal(denominator), 2)
            )


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        "one": [4.0],
        "two far apart": [-1e9, 1e-9],
        "mostly zero": [0.0] * 500 + list(rng.normal(size=200)),
        "one band": list(100 + rng.random(333) / 1000),
        "wide": list(rng.standard_cauchy(2000)),
    }
    df = create_df(
        spark,
        name=[name for name, numbers in groups.items() for _ in numbers],
        number=[number for numbers in groups.values() for number in numbers],
    )
    probabilities = {"lowest": 0.0, "p25": 0.25, "p90": 0.9, "highest": 1.0}
    actual = compute_exact_quantiles(df, ["name"], "number", probabilities).collect()
    assert len(actual) == len(groups)
    for name, count, *quantiles in actual:
        assert count == len(groups[name])
        assert quantiles == pytest.approx(
            np.quantile(groups[name], [*probabilities.values()]), 1e-12
        )


def trace_ancestor_path(node, parents):
    path = {}
    while node is not None and node not in path:
        path[node] = None
        node = parents[node]
    return list(path), node is None


def generate_cyclic_graph(seed):
    """Build a parent map with cycles of several sizes, a long chain and randomly attached nodes."""
    rng = Random(seed)
    nodes = rng.sample(range(-1000, 1000), 400)
    parents, start = {}, 0
    for size in (1, 2, 3, 4, 16, 21):
        cycle = nodes[start : start + size]
        parents |= zip(cycle, cycle[1:] + cycle[:1], strict=True)
        start += size
    chain = nodes[start : start + 70]
    parents |= zip(chain, [*chain[1:], rng.choice((None, nodes[4]))], strict=True)
    for node in nodes[start + 70 :]:
        parents[node] = rng.choice([None, chain[0], *parents])
    return parents


@pytest.mark.parametrize(
    "parents",
    [
        generate_cyclic_graph(0),
        generate_cyclic_graph(1),
        {n: (n + 1) % 8 for n in range(8)},
        {1: None, 2: 1},
    ],
    ids=["tangle", "another tangle", "bare loop", "pair"],
)
def test_hierarchy_totals_match_naive_traversal(spark, parents):
    nodes_df = create_df(spark, node=list(parents), parent=list(parents.values()))
    descendants, roots = defaultdict(list), {}
    for node in parents:
        path, has_root = trace_ancestor_path(node, parents)
        roots[node] = path[-1] if has_root else None
        for ancestor in path:
            descendants[ancestor].append(node)
    assert values(
        compute_hierarchy_totals(nodes_df.withColumn("own", to_money(F.col("node"))))
    ) == [
        (node, roots[node], len(descendants[node]), node, sum(descendants[node]))
        for node in sorted(parents)
    ]


def test_finds_roots_of_long_chains(spark):
    parents = {n: n - 1 if n % 150 else None for n in range(310)}
    roots_df = find_chain_roots(
        create_df(spark, node=list(parents), parent=list(parents.values()))
    )
    assert values(roots_df, "node", "head") == [(n, n - n % 150) for n in parents]


def test_drawdown_uses_earliest_expiring_pool_first(spark, tmp_path):
    spend = {
        "2024-12-31": 7,
        "2025-03-01": 30,
        "2025-03-02": -5,
        "2025-03-03": 30,
        "2026-06-01": 5,
    }
    data = write_tables(
        tmp_path,
        usage_records=[usage(day, quantity) for day, quantity in spend.items()],
        contract_terms=[
            contract(1, "2025-01-01", 100, contract_years=3),
            contract(2, "2025-03-01", 30),
            contract(3, "2025-03-01", 40),
        ],
    )
    assert values(pooled_drawdown(spark, data)) == [
        (1, None, 7, None),
        (1, 1, 5, None),
        (1, 2, 30, parse_date("2025-03-01")),
        (1, 3, 30, None),
    ]


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_drawdown_matches_sequential_contract_allocation(spark, request, tables):
    data = request.getfixturevalue(tables)
    daily_spend = run_sql(
        f"""WITH {PRICED_CTES} SELECT account_id, usage_date, sum(cost) AS open FROM discounted
        GROUP BY ALL HAVING open > 0 ORDER BY usage_date""",
        data,
    ).to_pylist()
    expected, unallocated = {}, defaultdict(Decimal)
    contracts_query = (
        f"WITH {CONTRACTS_CTE} FROM contracts ORDER BY contract_end, contract_id"
    )
    for terms in run_sql(contracts_query, data).to_pylist():
        balance, depleted_on = terms["pool"], None
        for spend in daily_spend:
            in_term = (
                terms["contract_start"] <= spend["usage_date"] <= terms["contract_end"]
            )
            if balance and in_term and spend["account_id"] == terms["account_id"]:
                allocated = min(balance, spend["open"])
                balance, spend["open"] = balance - allocated, spend["open"] - allocated
                depleted_on = None if balance else spend["usage_date"]
        expected[terms["account_id"], terms["contract_id"]] = (
            float(terms["pool"] - balance),
            depleted_on,
        )
    for spend in daily_spend:
        unallocated[spend["account_id"]] += spend["open"]
    expected |= {
        (account, None): (float(amount), None)
        for account, amount in unallocated.items()
        if amount
    }

    actual = values(pooled_drawdown(spark, data))
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected
