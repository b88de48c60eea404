from datetime import date

import pytest

from emberline import Contract, InvalidTerms


def test_parses_terms_from_strings():
    contract = Contract.parse("2028-01-01", "1", "2500.50", "1e3")
    assert contract == Contract(date(2028, 1, 1), 1, 2500.5, 1000.0)
    assert contract.end == date(2028, 12, 31)


def test_error_lists_all_invalid_terms():
    with pytest.raises(InvalidTerms) as exc_info:
        Contract.parse("2025-02-30", "0", None, "-5")
    assert str(exc_info.value).split(": ")[1].split("; ") == [
        "contract_start must be a date (YYYY-MM-DD), not '2025-02-30'",
        "contract_years must be a positive whole number of years, not 0",
        "contract_amount_usd is missing",
        "expected_annual_dbu_usd must be positive, not -5.0",
    ]


def test_accepts_extreme_positive_values():
    assert Contract.parse("2025-01-01", "9000", "1e18", "1e-9").end == date.max


@pytest.mark.parametrize(
    ("years", "amount"), [("1.5", "1"), ("1", "nan"), ("1", "inf"), ("1", "lots")]
)
def test_rejects_invalid_numeric_terms(years, amount):
    with pytest.raises(InvalidTerms):
        Contract.parse("2025-01-01", years, amount, "1")


@pytest.mark.parametrize("fraction", [12, -0.1, "0.125", "half", float("nan")])
def test_discount_must_be_a_fraction_in_whole_percent_increments(fraction):
    with pytest.raises(InvalidTerms, match="discount for BATCH"):
        Contract(date(2025, 1, 1), 1, 1.0, 1.0, discounts={"BATCH": fraction})
