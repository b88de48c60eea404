"""Reference SQL for the portfolio reports."""

from emberline.plans.dashboard_sql import (
    CONTRACT_COST,
    LIST_COST,
    MEAN_DISCOUNT,
    MEAN_PRICE,
    MONTHLY_BURN,
    UNITS,
)
from emberline.plans.spend_sql import PRICED_CHARGES_CTES, MONTH, TODAY, rounded_ratio

PORTFOLIO_KPIS = f"""
WITH {PRICED_CHARGES_CTES}
SELECT contract_id, c.contract_end, sum(cost)::DOUBLE AS spent_to_date_usd,
       sum(list_cost)::DOUBLE AS list_cost_to_date_usd,
       (c.pool - sum(cost))::DOUBLE AS remaining_usd,
       {rounded_ratio("100 * sum(cost)", "c.pool", 2)}::DOUBLE AS pct_consumed,
       {MONTHLY_BURN} AS avg_monthly_burn_usd,
       min(usage_date) AS earliest_usage_date, max(usage_date) AS latest_usage_date
FROM contracts c LEFT JOIN charged USING (contract_id)
GROUP BY contract_id, c.contract_end, c.pool"""

PORTFOLIO_CUMULATIVE = f"""
WITH {PRICED_CHARGES_CTES}
SELECT contract_id, usage_date, spend::DOUBLE AS daily_spend, spent::DOUBLE AS cumulative_spend,
       contract_amount_usd * age / (365 * contract_years) AS expected_spend,
       contract_amount_usd AS contract_amount
FROM curves WHERE usage_date <= {TODAY}"""

PORTFOLIO_MONTHLY = f"""
WITH {PRICED_CHARGES_CTES}
SELECT contract_id, {MONTH} AS month, product_group, {CONTRACT_COST}, {UNITS}
FROM charged GROUP BY ALL"""

PORTFOLIO_BY_PRODUCT_GROUP = f"""
WITH {PRICED_CHARGES_CTES},
wholes AS (SELECT contract_id, sum(cost) AS whole FROM charged GROUP BY ALL)
SELECT contract_id, product_group, {UNITS}, {LIST_COST}, {CONTRACT_COST},
       {MEAN_DISCOUNT} AS avg_discount_pct,
       {rounded_ratio("100 * sum(cost)", "whole", 2)}::DOUBLE AS pct_of_total
FROM charged JOIN wholes USING (contract_id)
GROUP BY contract_id, product_group, whole"""

PORTFOLIO_DETAIL_TOP100 = f"""
WITH {PRICED_CHARGES_CTES},
pairs AS (
    SELECT contract_id, product_group, sku_name, {UNITS}, {MEAN_PRICE} AS avg_list_price,
           {MEAN_DISCOUNT} AS discount_pct, {LIST_COST}, {CONTRACT_COST}
    FROM charged GROUP BY contract_id, product_group, sku_name)
SELECT contract_id,
       row_number() OVER (
           PARTITION BY contract_id
           ORDER BY contract_cost_usd DESC NULLS LAST, product_group NULLS FIRST, sku_name
       )::INT AS position,
       * EXCLUDE (contract_id)
FROM pairs QUALIFY position <= 100"""

PORTFOLIO_BURN_STATUS = f"""
WITH {PRICED_CHARGES_CTES}
SELECT contract_id,
       count(*) FILTER (usage_date <= {TODAY} AND spent * 365 * contract_years > pool * age)
           AS days_over_pace,
       min(usage_date) FILTER (usage_date <= {TODAY} AND spent > pool) AS first_over_budget,
       ifnull(first_over_budget < contract_end, false) AS top_up_needed
FROM curves GROUP BY contract_id, contract_end"""
