"""SQL implementations of the single-contract reports."""

from emberline.plans.spend_sql import (
    AMOUNT,
    END,
    EXPECTED_ANNUAL,
    MONTH,
    PRICED_CTES,
    START,
    TERM_DAYS,
    TODAY,
    calendar_cte,
    priced,
    rounded_ratio,
)

PRICED_COLUMNS = """
    usage_date, product_group, sku_name, dbus::DOUBLE AS dbus, price::DOUBLE AS list_price_usd,
    fraction::DOUBLE AS discount_pct, list_cost::DOUBLE AS list_cost_usd,
    cost::DOUBLE AS contract_cost_usd"""

UNITS = "round(sum(dbus), 1)::DOUBLE AS dbus"
LIST_COST = "round(sum(list_cost), 2)::DOUBLE AS list_cost_usd"
CONTRACT_COST = "round(sum(cost), 2)::DOUBLE AS contract_cost_usd"
MEAN_DISCOUNT = f"{rounded_ratio('100 * sum(fraction)', 'count(*)', 1)}::DOUBLE"
MEAN_PRICE = f"{rounded_ratio('sum(price)', 'count(price)', 4)}::DOUBLE"
_ACTIVE_DAYS = "max(usage_date) - min(usage_date) + 1"
MONTHLY_BURN = f"{rounded_ratio('30 * sum(cost)', _ACTIVE_DAYS, 2)}::DOUBLE"

PRICED_USAGE = f"WITH {PRICED_CTES} SELECT {PRICED_COLUMNS} FROM priced"

PRICED_USAGE_SKU_DISCOUNT = f"""
WITH {priced(discounts="sku_discounts")} SELECT {PRICED_COLUMNS} FROM priced"""

PRICED_USAGE_EFFECTIVE_LIST = f"""
WITH {priced(price="promotional")} SELECT {PRICED_COLUMNS} FROM priced"""

BASE_BURNDOWN = f"""
SELECT *, {AMOUNT}::DOUBLE AS contract_amount_usd, {TERM_DAYS // 365} AS contract_years,
       {EXPECTED_ANNUAL}::DOUBLE AS expected_annual_dbu_usd, {START} AS contract_start,
       {END} AS contract_end
FROM ({PRICED_USAGE})"""

KPIS = f"""
WITH {PRICED_CTES}
SELECT {AMOUNT}::DOUBLE AS contract_amount_usd, {END} AS contract_end, {START} AS contract_start,
       {EXPECTED_ANNUAL}::DOUBLE AS expected_annual_dbu_usd,
       sum(cost)::DOUBLE AS spent_to_date_usd, sum(list_cost)::DOUBLE AS list_cost_to_date_usd,
       ({AMOUNT} - sum(cost))::DOUBLE AS remaining_usd,
       {rounded_ratio("100 * sum(cost)", str(AMOUNT), 2)}::DOUBLE AS pct_consumed,
       {MONTHLY_BURN} AS avg_monthly_burn_usd,
       max(usage_date) AS latest_usage_date, min(usage_date) AS earliest_usage_date
FROM priced"""


def curve(end_date: str) -> str:
    return f"""{PRICED_CTES}, {calendar_cte(end_date)},
curve AS (
    SELECT usage_date, age, ifnull(sum(cost), 0) AS spend,
           sum(ifnull(sum(cost), 0)) OVER (ORDER BY age) AS spent
    FROM calendar LEFT JOIN priced USING (usage_date)
    GROUP BY usage_date, age)"""


CUMULATIVE = f"""
WITH {curve(TODAY)}
SELECT usage_date, spend::DOUBLE AS daily_spend, spent::DOUBLE AS cumulative_spend,
       {AMOUNT} * age / {TERM_DAYS} AS expected_spend, {AMOUNT}::DOUBLE AS contract_amount
FROM curve"""

CUM_LONG = f"""
SELECT usage_date,
       unnest(['Actual contract spend', 'Expected linear burn', 'Contract budget']) AS series,
       unnest([cumulative_spend, expected_spend, contract_amount]) AS value_usd
FROM ({CUMULATIVE})"""

MONTHLY = f"""
WITH {PRICED_CTES}
SELECT {MONTH} AS month, product_group, {CONTRACT_COST}, {UNITS}
FROM priced GROUP BY ALL ORDER BY month"""

BY_PRODUCT_GROUP = f"""
WITH {PRICED_CTES}
SELECT product_group, {UNITS}, {LIST_COST}, {CONTRACT_COST}, {MEAN_DISCOUNT} AS avg_discount_pct,
       {rounded_ratio("100 * sum(cost)", "SELECT sum(cost) FROM priced", 2)}::DOUBLE AS pct_of_total
FROM priced GROUP BY product_group ORDER BY contract_cost_usd DESC NULLS LAST"""

DETAIL_TOP100 = f"""
WITH {PRICED_CTES}
SELECT product_group, sku_name, {UNITS}, {MEAN_PRICE} AS avg_list_price,
       {MEAN_DISCOUNT} AS discount_pct, {LIST_COST}, {CONTRACT_COST}
FROM priced GROUP BY product_group, sku_name
ORDER BY contract_cost_usd DESC NULLS LAST, product_group NULLS FIRST, sku_name
LIMIT 100"""

FEED_KPI_TILES = f"""
SELECT tile, value
FROM ({KPIS}) UNPIVOT INCLUDE NULLS (value FOR tile IN (
    contract_amount_usd, spent_to_date_usd, remaining_usd, pct_consumed, avg_monthly_burn_usd,
    list_cost_to_date_usd))"""

FEED_CHARTS = f"""
SELECT 'line' AS chart, usage_date AS day, series, value_usd FROM ({CUM_LONG})
UNION ALL SELECT 'monthly_bar', month, product_group, contract_cost_usd FROM ({MONTHLY})
UNION ALL SELECT 'group_bar', NULL, product_group, contract_cost_usd FROM ({BY_PRODUCT_GROUP})"""

BURN_STATUS = f"""
WITH {curve(TODAY)},
judged AS (SELECT *, spent * {TERM_DAYS} > {AMOUNT} * age AS ahead FROM curve)
SELECT count(*) FILTER (ahead) AS days_over_pace,
       bool_or(ahead AND usage_date = {TODAY}) AS over_pace_now,
       min(usage_date) FILTER (spent > {AMOUNT}) AS first_over_budget,
       ifnull(first_over_budget < {END}, false) AS top_up_needed
FROM judged"""
