"""Test that extreme positive contract and top-up amounts are used as is and cause no failures."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from emberline.commands import COMMANDS
from tests.billing import contract, parse_date, usage, values, write_tables


def make_top_up(top_up_id, contract_id, amount):
    purchase = {"top_up_id": top_up_id, "purchased_on": parse_date("2027-03-01")}
    return purchase | {"contract_id": contract_id, "amount_usd": amount}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        usage_records=[usage("2027-02-01", 1024)],
        contract_terms=[
            contract(1, "2027-01-01", 1e18, expected_annual_dbu_usd=1e300),
            contract(2, "2027-01-01", 1e-9, expected_annual_dbu_usd=1e-300),
            contract(3, "2027-01-01", 1000),
            contract(4, "2028-01-02", 1e19, renews_contract_id=1),
        ],
        top_ups=[
            make_top_up(1, 3, 1e19),
            make_top_up(2, 77, 1e19),
            make_top_up(3, 2, float("nan")),
        ],
    )


def test_portfolio_kpis_include_all_contracts(spark, data):
    kpis_df = COMMANDS["portfolio_kpis"](spark, data)
    assert values(kpis_df, "contract_id", "remaining_usd", "pct_consumed") == [
        (1, 1e18 - 1024, 0),
        (2, pytest.approx(-1024), pytest.approx(1.024e14)),
        (3, -24, 102.4),
        (4, None, None),
    ]


def test_balance_reports_handle_extreme_amounts(spark, data):
    names = """contract_year_vs_plan monthly_balance_statement overage_records run_rate_projection
        burn_curve_benchmark portfolio_burn_status pooled_drawdown overrun_risk renewal_sizing
        stream_contract_balance stream_budget_alerts""".split()
    with ThreadPoolExecutor(4) as executor:
        assert all(
            executor.map(lambda name: COMMANDS[name](spark, data).collect(), names)
        )
