"""Test pricing and dashboard rules on datasets small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from emberline import Contract
from emberline.jobs.refresh import priced_daily_rollup
from emberline.plans import dashboard
from emberline.plans.dashboard import Dashboard
from emberline.sources.store import Store
from emberline.terms import EXAMPLE_CONTRACT
from tests.billing import parse_date, to_decimal, price, usage, values, write_tables
from tests.comparison import assert_same_rows

LEAP_YEAR_CONTRACT = Contract(date(2024, 1, 1), 1, 365.0, 365.0)


def test_contract_window_uses_365_day_years_and_inclusive_bounds(spark, tmp_path):
    days = ["2023-12-31", "2024-01-01", "2024-12-31", "2025-01-01"]
    data = write_tables(tmp_path, usage_records=[usage(day) for day in days])
    burndown_df = dashboard.base_burndown(spark, data, LEAP_YEAR_CONTRACT)
    assert values(burndown_df, "usage_date", "contract_end") == [
        (parse_date("2024-01-01"), parse_date("2024-12-31")),
        (parse_date("2024-12-31"), parse_date("2024-12-31")),
    ]


def test_price_versions_apply_at_utc_day_granularity(spark, tmp_path):
    data = write_tables(
        tmp_path,
        usage_records=[usage(f"2025-01-0{n}", n) for n in range(1, 7)],
        list_prices=[
            price(1, "2025-01-01", "2025-01-02 12:00"),
            price(2, "2025-01-02 12:00", "2025-01-03"),
            price(9, "2025-01-04 01:00", "2025-01-04 23:00"),
            price(3, "2025-01-05"),
            price(4, "2025-01-06"),
        ],
    )
    priced_df = dashboard.priced_usage(spark, data)
    assert values(priced_df, "dbus", "list_price_usd") == [
        (1, 1),
        (2, 2),
        (5, 3),
        (6, 3),
        (6, 4),
    ]


def test_product_groups_and_units_require_exact_match(spark, tmp_path):
    data = write_tables(
        tmp_path,
        usage_records=[
            usage("2025-01-01", 8, group=g) for g in ("BATCH", "batch", "BATCH ", None)
        ]
        + [usage("2025-01-01", usage_unit=unit) for unit in ("dbu", "GB", None)],
        group_discounts=[{"product_group": "BATCH", "discount_pct": to_decimal(0.25)}],
    )
    assert values(
        dashboard.priced_usage(spark, data), "product_group", "contract_cost_usd"
    ) == [
        (None, 8),
        ("BATCH", 6),
        ("BATCH ", 8),
        ("batch", 8),
    ]


def test_contract_can_override_unit_and_discounts(spark, tmp_path):
    rows = [usage("2025-01-01", 10, usage_unit="GB"), usage("2025-01-01", 99)]
    data = write_tables(tmp_path, usage_records=rows)
    terms = replace(
        EXAMPLE_CONTRACT, unit="GB", discount_by="sku_name", discounts={"NODE": 0.3}
    )
    assert values(dashboard.priced_usage(spark, data, terms), "contract_cost_usd") == [
        (7,)
    ]
    undiscounted_df = dashboard.priced_usage(spark, data, replace(terms, discounts={}))
    assert values(undiscounted_df, "contract_cost_usd") == [(10,)]


def test_duplicate_discount_fails_the_job(spark, tmp_path):
    duplicates = [{"product_group": "BATCH", "discount_pct": to_decimal(0.1)}] * 2
    data = write_tables(
        tmp_path, usage_records=[usage("2025-01-01")], group_discounts=duplicates
    )
    with pytest.raises(Exception, match="more than one entry for BATCH"):
        dashboard.kpis(spark, data).collect()


def test_null_cost_rows_extend_burn_period(spark, tmp_path):
    rows = [
        usage("2024-01-01", 100),
        usage("2024-01-05", -27),
        usage("2024-01-10", None),
    ]
    kpis = dashboard.kpis(
        spark, write_tables(tmp_path, usage_records=rows), LEAP_YEAR_CONTRACT
    ).first()
    assert (kpis.spent_to_date_usd, kpis.remaining_usd, kpis.pct_consumed) == (
        73,
        292,
        20,
    )
    assert kpis.avg_monthly_burn_usd == 219


def test_spend_and_remaining_balance_are_null_without_usage(spark, empty):
    (kpis,) = dashboard.kpis(spark, empty).collect()
    assert kpis.contract_amount_usd == 3_000_000
    assert (
        kpis.spent_to_date_usd is kpis.remaining_usd is kpis.latest_usage_date is None
    )


def test_curve_fills_missing_dates_and_today_cutoff_does_not_affect_kpis(
    spark, tmp_path
):
    rows = [usage("2024-01-02", 5), usage("2024-01-04", -2), usage("2024-02-01", 100)]
    data = write_tables(tmp_path, usage_records=rows)
    contract_dashboard = Dashboard.read(
        spark, data, LEAP_YEAR_CONTRACT, parse_date("2024-01-05")
    )
    assert values(contract_dashboard.curve(), "expected_spend", "cumulative_spend") == [
        (0, 0),
        (1, 5),
        (2, 5),
        (3, 3),
        (4, 3),
    ]
    assert contract_dashboard.kpis().first().spent_to_date_usd == 103
    status_df = dashboard.burn_status(
        spark, data, LEAP_YEAR_CONTRACT, parse_date("2024-01-05")
    )
    assert values(status_df) == [(2, False, None, False)]


def test_curve_is_empty_before_contract_start(spark, messy):
    day_before = parse_date("2024-12-31")
    assert dashboard.cum_long(spark, messy, today=day_before).collect() == []
    assert values(dashboard.burn_status(spark, messy, today=day_before)) == [
        (0, False, None, False)
    ]


@pytest.mark.parametrize(
    ("overrun_on", "needed"), [("2024-12-30", True), ("2024-12-31", False)]
)
def test_top_up_is_needed_only_for_overrun_before_last_day(
    spark, tmp_path, overrun_on, needed
):
    data = write_tables(
        tmp_path, usage_records=[usage("2024-12-01", 365), usage(overrun_on, 0.01)]
    )
    status_df = dashboard.burn_status(spark, data, LEAP_YEAR_CONTRACT)
    assert values(status_df, "first_over_budget", "top_up_needed") == [
        (parse_date(overrun_on), needed)
    ]


def test_rounds_half_away_from_zero_and_percentage_of_zero_total_is_null(
    spark, tmp_path
):
    rows = [usage("2025-01-01", 0.25, group="A"), usage("2025-01-01", -0.25, group="B")]
    data = write_tables(tmp_path, usage_records=rows, list_prices=[price(4.02)])
    groups_df = dashboard.by_product_group(spark, data)
    assert groups_df.select("dbus", "contract_cost_usd", "pct_of_total").collect() == [
        (0.3, 1.01, None),
        (-0.3, -1.01, None),
    ]


def test_detail_ranks_by_rounded_cost_and_breaks_ties_by_name(spark, tmp_path):
    rows = [usage("2025-01-01", (1000 + n) / 100, group=f"G{n:03}") for n in range(120)]
    rows.append(usage("2025-01-01", 10, group=None))
    data = write_tables(tmp_path, usage_records=rows, list_prices=[price(0.001)])
    ranked_groups = [
        row.product_group for row in dashboard.detail_top100(spark, data).collect()
    ]
    assert ranked_groups == [None] + [f"G{n:03}" for n in range(99)]


def test_average_list_price_is_not_weighted_by_quantity(spark, tmp_path):
    data = write_tables(
        tmp_path,
        usage_records=[
            usage("2025-01-01", 1000),
            *[usage("2025-02-01", q) for q in (1, 1, None)],
        ],
        list_prices=[price(1, end="2025-02-01"), price(2, "2025-02-01")],
    )
    assert dashboard.detail_top100(spark, data).first().avg_list_price == 1.75


def test_monthly_and_product_group_datasets_are_sorted(spark, messy):
    months = [row.month for row in dashboard.monthly(spark, messy).collect()]
    costs = [
        row.contract_cost_usd
        for row in dashboard.by_product_group(spark, messy).collect()
    ]
    assert months == sorted(months)
    assert costs == sorted(costs, reverse=True)


def test_stored_rollup_produces_same_datasets_as_raw_usage(spark, messy, output):
    priced_daily_rollup(spark, messy, output)
    rebuilt = Dashboard(
        Store(spark, output).table("rollup").read(), EXAMPLE_CONTRACT
    ).datasets()
    for name, dataset in (
        Dashboard.read(spark, messy, EXAMPLE_CONTRACT).datasets().items()
    ):
        assert_same_rows(rebuilt[name].toArrow(), dataset.toArrow())
