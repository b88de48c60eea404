import pytest

from emberline.cli import main
from emberline.sources.store import Store
from tests.billing import contract, usage, values, write_tables

CONTRACT_ENV_VARS = {
    "EMBERLINE_CONTRACT_START": "2025-01-01",
    "EMBERLINE_CONTRACT_YEARS": "1",
    "EMBERLINE_CONTRACT_AMOUNT_USD": "100",
    "EMBERLINE_EXPECTED_ANNUAL_DBU_USD": "100",
}


@pytest.fixture
def data(tmp_path):
    terms = [contract(1, "2025-01-01"), contract(2, None)]
    return write_tables(
        tmp_path, usage_records=[usage("2025-01-02", 40)], contract_terms=terms
    )


@pytest.fixture
def terms_in_environment(monkeypatch):
    for name, value in CONTRACT_ENV_VARS.items():
        monkeypatch.setenv(name, value)


def test_cli_arguments_override_environment_variables(
    spark, data, output, terms_in_environment, monkeypatch, capsys
):
    monkeypatch.setenv("EMBERLINE_OUTPUT", output)
    overrides = ["--contract-amount-usd", "200", "--discount", "BATCH", "0.5"]
    main(["dashboard_refresh", "--data", data, "--today", "2025-01-03", *overrides])

    store = Store(spark, output)
    assert values(
        store.table("kpis").read(), "contract_amount_usd", "pct_consumed"
    ) == [(200, 10)]
    assert store.table("cum").read().count() == 9
    stdout = capsys.readouterr().out
    assert all(
        name in stdout for name in ("kpis", "cum", "monthly", "by_sku", "detail")
    )


def test_reports_all_config_errors_before_reading_data(capsys):
    with pytest.raises(SystemExit):
        main(["dashboard_refresh", "--data", "nowhere", "--contract-years", "0"])
    stderr = capsys.readouterr().err
    for name in (
        "--output",
        "contract_start",
        "contract_years",
        "contract_amount_usd",
        "expected",
    ):
        assert name in stderr


def test_rejects_duplicate_discount_arguments(terms_in_environment, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "kpis",
                "--data",
                "nowhere",
                "--discount",
                "A",
                "0.1",
                "--discount",
                "A",
                "0.2",
            ]
        )
    assert "more than once" in capsys.readouterr().err


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["portfolio_kpis", "--data", str(tmp_path)])
    assert "contract_terms.parquet does not exist" in capsys.readouterr().err


def test_portfolio_refresh_respects_today_and_quarantines_invalid_contracts(
    spark, data, output
):
    main(
        [
            "portfolio_refresh",
            "--data",
            data,
            "--output",
            output,
            "--today",
            "2025-01-10",
        ]
    )
    store = Store(spark, output)
    assert store.table("cum").read().count() == 10
    rejects_df = store.table("rejects").read()
    assert values(rejects_df, "contract_id", "problems") == [(2, "contract_start")]
