"""Tests for multi-contract reports, using datasets small enough to verify by hand."""

from datetime import timedelta

import pytest

from emberline.jobs.loads import contract_terms_validation
from emberline.models.forecasts import exhaustion_trend_forecast
from emberline.plans import accounts, breakdowns, portfolio
from tests.billing import contract, parse_date, to_decimal, usage, values, write_tables


def test_overlapping_contracts_each_count_usage_at_their_own_discount(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        usage_records=[usage("2026-01-01", 100)],
        contract_terms=[contract(n, f"202{4 + n}-01-01") for n in (1, 2, 3)],
        contract_discounts=[
            {
                "contract_id": 2,
                "product_group": "BATCH",
                "discount_pct": to_decimal(0.3),
            }
        ],
    )
    kpis_df = portfolio.portfolio_kpis(spark, data_dir)
    assert values(kpis_df, "contract_id", "remaining_usd") == [
        (1, 900),
        (2, 930),
        (3, None),
    ]
    overlap_df = accounts.audit_contract_overlap(spark, data_dir)
    assert values(overlap_df, "contract_id", "shared_days", "list_cost_usd") == [
        (1, 1, 100),
        (2, 1, 0),
    ]


def test_validation_lists_all_invalid_terms_and_leap_days_do_not_extend_contracts(
    spark, tmp_path
):
    terms = [
        contract(1, "2028-01-01"),
        contract(2, None, 0, expected_annual_dbu_usd=-1),
    ]
    validation_df = contract_terms_validation(
        spark, write_tables(tmp_path, contract_terms=terms)
    )
    assert values(validation_df) == [
        (1, True, "", parse_date("2028-12-31"), 366),
        (
            2,
            False,
            "contract_start,contract_amount_usd,expected_annual_dbu_usd",
            None,
            None,
        ),
    ]


def test_uncovered_usage_is_classified_by_coverage_gap(spark, tmp_path):
    days = ("2024-12-31", "2026-01-01", "2026-01-02", "2028-01-02")
    data_dir = write_tables(
        tmp_path,
        usage_records=[*map(usage, days), usage("2025-06-01", account_id=2)],
        contract_terms=[contract(1, "2025-01-01"), contract(2, "2027-01-01")],
    )
    assert [row[2:] for row in values(accounts.uncovered_usage(spark, data_dir))] == [
        (reason, 1, 1)
        for reason in ("before_first", "between", "after_last", "no_contract")
    ]


def test_forecast_extrapolates_trend_and_clamps_at_zero(spark, tmp_path):
    start = parse_date("2027-06-01")
    data_dir = write_tables(
        tmp_path,
        usage_records=[
            usage(start + timedelta(days=day_offset), quantity, account_id=account_id)
            for day_offset in range(30)
            for account_id, quantity in ((1, 10), (2, 40 - day_offset))
        ],
        contract_terms=[contract(n, start, account_id=n) for n in (1, 2)],
    )
    assert values(exhaustion_trend_forecast(spark, data_dir)) == [
        (1, 10, 0, 3660, start + timedelta(days=100)),
        (2, pytest.approx(40), pytest.approx(-1), pytest.approx(820), None),
    ]


def test_spike_detection_ignores_constant_spend_but_flags_one_cent_increase(
    spark, tmp_path
):
    days = [parse_date("2025-01-01") + timedelta(days=n) for n in range(41)]
    rows = [usage(day, 0.1) for day in days] + [usage(days[27], 0.01, account_id=2)]
    data_dir = write_tables(tmp_path, usage_records=[*rows, usage(days[40], 0.01)])
    spikes_df = breakdowns.daily_spend_spikes(spark, data_dir)
    assert values(spikes_df) == [(1, days[40], 0.11, pytest.approx(0.1), 0)]


def test_untagged_spend_is_allocated_to_teams_with_positive_spend(spark, tmp_path):
    def make_row(quantity, team):
        return usage(
            "2025-01-01", quantity, custom_tags=[{"key": "team", "value": team}]
        )

    rows = [
        make_row(30, " ÄRZTE "),
        make_row(10, "core"),
        make_row(-5, "refund"),
        make_row(20, " "),
    ]
    chargeback_df = breakdowns.team_chargeback(
        spark, write_tables(tmp_path, usage_records=rows)
    )
    assert values(chargeback_df, "team", "charged_usd") == [
        (None, 0),
        ("core", 15),
        ("refund", -5),
        ("ärzte", 45),
    ]
