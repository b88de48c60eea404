"""Shared fragments of the reference SQL (DuckDB dialect) that defines the expected report output.

The SQL prices row by row and fills calendars day by day, with none of the optimizations in the
Spark code that the tests compare against it. It is written for the example contract and date.
"""

from emberline.terms import EXAMPLE_CONTRACT, EXAMPLE_TODAY

START = f"DATE '{EXAMPLE_CONTRACT.start}'"
END = f"DATE '{EXAMPLE_CONTRACT.end}'"
TODAY = f"DATE '{EXAMPLE_TODAY}'"
AMOUNT = int(EXAMPLE_CONTRACT.amount_usd)
EXPECTED_ANNUAL = int(EXAMPLE_CONTRACT.expected_annual_usd)
TERM_DAYS = (EXAMPLE_CONTRACT.end - EXAMPLE_CONTRACT.start).days
MONTH = "date_trunc('month', usage_date)::DATE"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build a rounded ratio with integer arithmetic, because DuckDB divides decimals as doubles."""
    int_template = "(({})::DECIMAL(28,8) * 100000000)::HUGEINT"
    dividend = int_template.format(numerator)
    divisor = int_template.format(denominator)
    quotient = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"((sign({dividend}) * sign({divisor}) * ({quotient}))::DECIMAL(24,0) * {10**-scale:.{scale}f})"


def price_versions_cte(prices: str = "list_prices", name: str = "versions") -> str:
    return f"""
{name} AS (
    SELECT sku_name,
           {utc_day("price_start_time")} AS from_day,
           coalesce({utc_day("price_end_time")}, 'infinity'::DATE) AS to_day,
           pricing['default'] AS published,
           pricing['effective_list']['default'] AS promotional
    FROM {prices})"""


def priced(
    usage: str = "usage_records",
    prices: str = "list_prices",
    price: str = "published",
    discounts: str = "group_discounts",
) -> str:
    """Build the pricing CTEs.

    ``listed`` is billable usage of any date at list price; ``priced`` is the discounted usage
    within the contract term.
    """
    join_key = "sku_name" if discounts == "sku_discounts" else "product_group"
    return f"""{price_versions_cte(prices)},
listed AS (
    SELECT metered.*, billing_origin_product AS product_group, usage_quantity AS dbus,
           {price} AS price, promotional, usage_quantity::DECIMAL(20,2) * {price} AS list_cost
    FROM {usage} AS metered JOIN versions USING (sku_name)
    WHERE usage_unit = 'DBU' AND from_day <= usage_date AND usage_date < to_day),
discounted AS (
    SELECT * EXCLUDE (discount_pct), ifnull(discount_pct, 0) AS fraction,
           (list_cost * (1 - fraction))::DECIMAL(30,8) AS cost
    FROM listed LEFT JOIN {discounts} USING ({join_key})),
priced AS (FROM discounted WHERE usage_date BETWEEN {START} AND {END})"""


def calendar_cte(last_day: str, first_day: str = START) -> str:
    return f"""
calendar AS (
    SELECT {first_day} + n::INT AS usage_date, n AS age
    FROM (SELECT unnest(range({last_day} - {first_day} + 1)) AS n))"""


PRICED_CTES = priced()

CONTRACTS_CTE = """
contracts AS (
    SELECT *, contract_start + 365 * contract_years AS contract_end,
           contract_amount_usd::DECIMAL(26,8) AS pool
    FROM contract_terms
    WHERE contract_start IS NOT NULL AND contract_years > 0
      AND isfinite(contract_amount_usd) AND contract_amount_usd > 0
      AND isfinite(expected_annual_dbu_usd) AND expected_annual_dbu_usd > 0)"""

# ``charged`` has one row per valid contract and priced row; ``curves`` one per contract and day.
CHARGES_CTES = f"""{CONTRACTS_CTE},
covered AS (
    FROM listed JOIN contracts USING (account_id)
    WHERE usage_date BETWEEN contract_start AND contract_end),
charged AS (
    SELECT * EXCLUDE (discount_pct), ifnull(discount_pct, 0) AS fraction,
           (list_cost * (1 - fraction))::DECIMAL(30,8) AS cost
    FROM covered LEFT JOIN contract_discounts USING (contract_id, product_group)),
contract_days AS (
    SELECT *, contract_start + age::INT AS usage_date
    FROM (SELECT *, unnest(range(365 * contract_years + 1)) AS age FROM contracts)),
curves AS (
    SELECT * EXCLUDE (cost), ifnull(cost, 0) AS spend,
           sum(ifnull(cost, 0)) OVER (PARTITION BY contract_id ORDER BY usage_date) AS spent
    FROM contract_days
    LEFT JOIN (SELECT contract_id, usage_date, sum(cost) AS cost FROM charged GROUP BY ALL)
    USING (contract_id, usage_date))"""

PRICED_CHARGES_CTES = f"{PRICED_CTES}, {CHARGES_CTES}"

# The price list with all updates applied.
REVISED_PRICES_CTES = """
winning_updates AS (
    FROM price_updates
    QUALIFY row_number() OVER (
        PARTITION BY sku_name, price_start_time ORDER BY published_at DESC, update_id DESC) = 1),
revised_prices AS (
    SELECT sku_name, price_start_time, price_end_time, pricing, update_id FROM winning_updates
    UNION ALL
    SELECT sku_name, price_start_time, price_end_time, pricing, NULL
    FROM list_prices ANTI JOIN winning_updates USING (sku_name, price_start_time))"""
