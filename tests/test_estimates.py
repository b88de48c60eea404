"""Test that estimates match exact results within their stated error bounds."""

import math

import pytest

from emberline.plans import estimates, estimates_sql
from tests.billing import add_file, usage, values, write_tables
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "messy"])
def data(request, samples, messy):
    return messy if request.param == "messy" else str(samples / "sf0.1")


def index_by_keys(rows, *keys):
    return {tuple(row[key] for key in keys): row for row in rows}


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    keys = ("product_group", "month")
    exact = index_by_keys(
        run_sql(estimates_sql.EXACT_ACTIVE_RESOURCES, data).to_pylist(), *keys
    )
    approx = index_by_keys(
        estimates.approx_active_resources(spark, data).collect(), *keys
    )
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        assert row.usage_rows == exact[key]["usage_rows"]
        for name in ("resources", "workspaces"):
            assert row[name] == pytest.approx(exact[key][name], rel=0.05)


def test_reordered_duplicates_do_not_change_distinct_counts(spark, tmp_path):
    rows = [
        usage("2025-01-01", resource_id=n, workspace_id=None) for n in range(40_000)
    ]
    data = write_tables(tmp_path, usage_records=rows)
    before = values(
        estimates.approx_active_resources(spark, data), "resources", "workspaces"
    )
    assert before[0] == (pytest.approx(40_000, rel=0.05), 0)
    add_file(data, "usage_records", rows[::-3])
    after = values(
        estimates.approx_active_resources(spark, data), "resources", "workspaces"
    )
    assert after == before


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data):
    exact = index_by_keys(
        run_sql(estimates_sql.DAILY_WORKSPACE_SPEND, data).to_pylist(), "product_group"
    )
    approx = index_by_keys(
        estimates.approx_cost_quantiles(spark, data).collect(), "product_group"
    )
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        sorted_spend = [float(spend) for spend in exact[key]["ascending"]]
        count = len(sorted_spend)
        assert row.observations == count
        for name, probability in estimates.COST_QUANTILES.items():
            ranks = [
                rank for rank, spend in enumerate(sorted_spend, 1) if spend == row[name]
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def assert_sample_is_unbiased(spark, data):
    exact = index_by_keys(
        run_sql(estimates_sql.SAMPLED_POPULATION, data).to_pylist(), "product_group"
    )
    approx = index_by_keys(
        estimates.sampled_spend_estimate(spark, data).collect(), "product_group"
    )
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        assert row.usage_rows == exact[key]["usage_rows"]
        sampling_rate = min(1, 2000 / row.usage_rows)
        std_error = math.sqrt(
            (1 - sampling_rate) / sampling_rate * exact[key]["squares"]
        )
        assert abs(row.sampled_rows - row.usage_rows * sampling_rate) <= 250
        assert row.estimated_usd == pytest.approx(
            exact[key]["spend"], rel=1e-12, abs=5 * std_error
        )
        assert std_error / 4 <= row.std_error_usd <= std_error * 4
    return approx


def test_sampled_spend_is_within_error_bounds(spark, data):
    assert_sample_is_unbiased(spark, data)


def test_duplicate_records_are_sampled_independently_and_deterministically(
    spark, tmp_path
):
    rows = [usage("2025-01-01", 3, record_id=0)] * 5_000
    rows += [usage("2025-01-02", record_id=n) for n in range(1, 10_000)]
    data = write_tables(tmp_path, usage_records=rows)
    assert assert_sample_is_unbiased(spark, data) == assert_sample_is_unbiased(
        spark, data
    )
