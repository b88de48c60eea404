"""The terms of a single prepaid contract, validated once and bound to queries as literals."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal, InvalidOperation
from typing import Any

# Contract years and burn months have fixed lengths. Only one usage unit draws down the balance.
DAYS_PER_YEAR = 365
DAYS_PER_BURN_MONTH = 30
CONTRACT_UNIT = "DBU"

# Maps each list price type to its nested field in the price list.
PRICE_FIELDS = {
    "published": "pricing.default",
    "promotional": "pricing.effective_list.default",
}

# Maps each supported discount key column to its lookup table.
DISCOUNT_TABLES = {"product_group": "group_discounts", "sku_name": "sku_discounts"}


class InvalidTerms(ValueError):
    """One or more contract terms are missing or invalid. The message lists all of them."""


@dataclass(frozen=True)
class Contract:
    """A prepaid balance, drawn down by usage from ``start`` through ``end``.

    ``discounts`` maps product groups (or SKUs, see ``discount_by``) to fractions, so that 0.20
    is 20% off. If omitted, the discount table stored with the billing tables is used.
    """

    start: date
    years: int
    amount_usd: float
    expected_annual_usd: float
    unit: str = CONTRACT_UNIT
    price: str = "published"
    discount_by: str = "product_group"
    discounts: Mapping[str, Decimal | float | str] | None = None

    def __post_init__(self) -> None:
        errors = self._problems()
        if errors:
            raise InvalidTerms("Unusable contract terms: " + "; ".join(errors))

    @classmethod
    def parse(
        cls,
        start: str | None,
        years: str | None,
        amount_usd: str | None,
        expected_annual_usd: str | None,
        **options: Any,
    ) -> "Contract":
        """Build a contract from strings, such as CLI arguments or environment variables."""
        return cls(
            _try_convert(start, date.fromisoformat),
            _try_convert(years, int),
            _try_convert(amount_usd, float),
            _try_convert(expected_annual_usd, float),
            **options,
        )

    @property
    def end(self) -> date:
        """The inclusive end date. A contract year has 365 days, regardless of leap years.

        The result is capped at ``date.max``.
        """
        days = min(DAYS_PER_YEAR * self.years, (date.max - self.start).days)
        return self.start + timedelta(days=days)

    @property
    def pricing_basis(self) -> str:
        """The terms that determine usage cost. Rows priced on different terms must not be mixed."""
        sorted_discounts = sorted(
            (key, float(value)) for key, value in (self.discounts or {}).items()
        )
        return (
            f"for {self.unit} from {self.start} through {self.end} at {self.price} prices less "
            f"{'stored discounts' if self.discounts is None else sorted_discounts} by {self.discount_by}"
        )

    def _problems(self) -> list[str]:
        has_valid_start = type(self.start) is date
        has_valid_years = type(self.years) is int and self.years > 0
        checks = [
            ("contract_start", self.start, has_valid_start, "a date (YYYY-MM-DD)"),
            (
                "contract_years",
                self.years,
                has_valid_years,
                "a positive whole number of years",
            ),
            (
                "contract_amount_usd",
                self.amount_usd,
                _is_valid_amount(self.amount_usd),
                "positive",
            ),
            (
                "expected_annual_dbu_usd",
                self.expected_annual_usd,
                _is_valid_amount(self.expected_annual_usd),
                "positive",
            ),
            (
                "price",
                self.price,
                self.price in PRICE_FIELDS,
                " or ".join(PRICE_FIELDS),
            ),
            (
                "discount_by",
                self.discount_by,
                self.discount_by in DISCOUNT_TABLES,
                " or ".join(DISCOUNT_TABLES),
            ),
        ]
        checks += [
            (
                f"discount for {key}",
                value,
                _is_valid_fraction(value),
                "0 to 1, with two places at most",
            )
            for key, value in (self.discounts or {}).items()
        ]
        return [
            (
                f"{name} is missing"
                if value is None
                else f"{name} must be {expected}, not {value!r}"
            )
            for name, value, is_valid, expected in checks
            if not is_valid
        ]


def _try_convert(text: str | None, convert: Callable[[str], Any]) -> Any:
    """Convert ``text``, or return it unchanged on failure so validation can report all errors."""
    if not text:
        return None
    try:
        return convert(text)
    except ValueError:
        return text


def _is_valid_amount(value: Any) -> bool:
    is_number = isinstance(value, int | float | Decimal) and not isinstance(value, bool)
    return is_number and 0 < float(value) < math.inf


def _is_valid_fraction(value: Any) -> bool:
    try:
        fraction = Decimal(str(value))
        return 0 <= fraction <= 1 and fraction == round(fraction, 2)
    except InvalidOperation:
        return False


# Defaults for reports called without contract terms. The CLI never falls back to these.
EXAMPLE_CONTRACT = Contract(date(2025, 1, 1), 3, 3_000_000.0, 1_000_000.0)
EXAMPLE_TODAY = date(2027, 6, 30)
