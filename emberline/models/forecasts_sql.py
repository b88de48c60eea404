"""SQL implementation of the exhaustion trend forecast."""

from emberline.plans.spend_sql import PRICED_CHARGES_CTES, TODAY

EXHAUSTION_TREND_FORECAST = f"""
WITH {PRICED_CHARGES_CTES},
lines AS (
    SELECT contract_id, regr_intercept(spend, age) AS intercept_usd,
           regr_slope(spend, age) AS slope_usd
    FROM curves WHERE usage_date <= {TODAY} AND contract_end >= {TODAY}
    GROUP BY contract_id HAVING count(*) >= 28),
outlook AS (
    SELECT *, sum(if(usage_date <= {TODAY}, spend, 0)) OVER days
              + sum(if(usage_date <= {TODAY}, 0, greatest(0, intercept_usd + slope_usd * age)))
                OVER days AS running
    FROM curves JOIN lines USING (contract_id)
    WINDOW days AS (PARTITION BY contract_id ORDER BY usage_date))
SELECT contract_id, intercept_usd, slope_usd, arg_max(running, usage_date) AS projected_total_usd,
       min(usage_date) FILTER (running > contract_amount_usd) AS exhaustion_date
FROM outlook GROUP BY ALL"""
