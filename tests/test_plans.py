"""Verify that physical plans have the properties needed to scale to large tables."""

import math
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from emberline.commands import COMMANDS
from emberline.operators import sizes
from emberline.operators.contracts import join_by_month, with_discount_lists
from emberline.plans import spend
from emberline.sources.tables import BillingTables
from tests.billing import add_file, contract, to_decimal, price, usage, write_tables


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def find_table_scan(plan, table):
    (scan,) = [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]
    return scan


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\),", plan)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_query_plan(COMMANDS["kpis"](spark, sample))
    scan = find_table_scan(plan, "usage_records")
    assert "Output [5]" in scan
    assert "EqualTo(usage_unit,DBU)" in scan
    assert "GreaterThanOrEqual(usage_date,2025-01-01)" in scan
    assert "LessThanOrEqual(usage_date,2028-01-01)" in scan
    assert "effective_list" not in find_table_scan(plan, "list_prices")


@pytest.mark.parametrize(
    "name", ["cum_long", "portfolio_cumulative", "prepaid_liability"]
)
def test_scan_filters_out_future_dates(spark, sample, name):
    scan = find_table_scan(
        get_query_plan(COMMANDS[name](spark, sample)), "usage_records"
    )
    assert "LessThanOrEqual(usage_date,2027-06-30)" in scan


def test_date_partitioned_usage_uses_partition_pruning(spark, tmp_path):
    usage_rows = [usage(day, 5) for day in ("2024-12-31", "2025-01-01", "2025-01-02")]
    unpartitioned_dir = write_tables(tmp_path / "flat", usage_records=usage_rows)
    usage_df = spark.read.parquet(f"{unpartitioned_dir}/usage_records.parquet")
    usage_df.write.partitionBy("usage_date").parquet(
        f"{tmp_path}/usage_records.parquet"
    )
    add_file(tmp_path, "list_prices", [price()])
    add_file(tmp_path, "group_discounts", [])

    kpis_df = COMMANDS["kpis"](spark, str(tmp_path))
    partition_filters = (
        get_query_plan(kpis_df).partition("PartitionFilters: ")[2].splitlines()[0]
    )
    assert ">= 2025-01-01" in partition_filters and "<= 2028-01-01" in partition_filters
    assert kpis_df.first().spent_to_date_usd == 10
    assert (
        COMMANDS["sampled_spend_estimate"](spark, str(tmp_path)).first().estimated_usd
        == 10
    )
    assert COMMANDS["stream_priced_usage"](spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "portfolio_refresh",
        "top_resources_per_contract",
        "portfolio_monthly",
        "portfolio_detail_top100",
        "monthly_invoice_lines",
        "portfolio_by_product_group",
        "portfolio_burn_status",
        "portfolio_cumulative",
        "portfolio_kpis",
        "stream_contract_balance",
        "billing_cycle_run",
        "prepaid_liability",
        "overrun_risk",
        "spend_anomaly_explanations",
    ],
)
def test_contracts_exploded_by_month_are_never_broadcast(
    spark, tmp_path, monkeypatch, name
):
    """Treat contracts as too large to broadcast, even though Spark sees a small shuffle size."""
    join_strategies = set()

    def spy_join_by_month(rollup_df, contracts_df):
        joined_df = join_by_month(rollup_df, contracts_df)
        joined_df.collect()
        final_plan = strip_initial_plans(get_query_plan(joined_df, "simple"))
        join_strategies.update(
            re.findall(r"(\w+Join) \[account_id#\w+, running_in", final_plan)
        )
        return joined_df

    monkeypatch.setattr(sizes, "BROADCAST_MARGIN", math.inf)
    monkeypatch.setattr(spend, "join_by_month", spy_join_by_month)
    data_dir = write_tables(
        tmp_path,
        usage_records=[usage("2025-03-01")],
        contract_terms=[contract(1, "2025-01-01")],
    )
    COMMANDS[name](spark, data_dir)
    assert join_strategies == {"SortMergeJoin"}


def test_discount_lists_are_joined_to_contracts_without_broadcast(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        contract_terms=[contract(1, "2025-01-01"), contract(2, "2025-01-01")],
        contract_discounts=[
            {
                "contract_id": contract_id,
                "product_group": "BATCH",
                "discount_pct": to_decimal(0.2),
            }
            for contract_id in (1, 3)
        ],
    )
    tables = BillingTables(spark, data_dir)
    contracts_df = spend.read_valid_contracts(tables)
    joined_df = with_discount_lists(contracts_df, tables.read("contract_discounts"))

    discounts_by_contract = {
        row.contract_id: row.discounts for row in joined_df.collect()
    }
    assert discounts_by_contract == {1: {"BATCH": to_decimal(0.2)}, 2: None}
    final_plan = strip_initial_plans(get_query_plan(joined_df, "simple"))
    assert re.findall(r"\w+Join", final_plan) == ["SortMergeJoin"]


@pytest.mark.parametrize(
    "name",
    ["top_monthly_movers", "top_resources_per_contract", "portfolio_detail_top100"],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample, name):
    plan = get_query_plan(COMMANDS[name](spark, sample), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "cum_long",
        "feed_charts",
        "spend_as_known",
        "spend_subtotals",
        "price_revision_impact",
        "team_chargeback",
        "approx_top_resources",
        "audit_contract_overlap",
    ],
)
def test_plan_scans_usage_once_and_uses_equi_joins(spark, sample, name):
    result_df = COMMANDS[name](spark, sample)
    result_df.collect()
    final_plan = strip_initial_plans(get_query_plan(result_df, "simple"))
    assert len(re.findall(r"FileScan parquet \[[^\]]*usage_quantity", final_plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", final_plan)


def strip_initial_plans(plan):
    """Remove the initial plan that AQE prints below each final plan, including in subqueries."""
    output_lines, skip_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        output_lines.append(line)
    return "\n".join(output_lines)
