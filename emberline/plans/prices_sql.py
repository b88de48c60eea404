"""Reference SQL for the price reports."""

from emberline.plans.spend_sql import (
    END,
    MONTH,
    PRICED_CTES,
    REVISED_PRICES_CTES,
    START,
    priced,
    rounded_ratio,
    price_versions_cte,
)

PRICE_COVERAGE_TIMELINE = f"""
WITH {price_versions_cte()},
applying AS (FROM versions WHERE from_day < to_day),
cuts AS (
    SELECT sku_name, from_day AS cut FROM applying
    UNION SELECT sku_name, to_day FROM applying WHERE isfinite(to_day))
SELECT cuts.sku_name, cut AS from_day,
       lead(cut) OVER (PARTITION BY cuts.sku_name ORDER BY cut) AS to_day,
       count(v.sku_name) AS versions,
       min(published)::DOUBLE AS min_price, max(published)::DOUBLE AS max_price
FROM cuts LEFT JOIN applying v
  ON v.sku_name = cuts.sku_name AND v.from_day <= cut AND cut < v.to_day
GROUP BY cuts.sku_name, cut"""

PRICING_BASIS_COMPARISON = f"""
WITH {PRICED_CTES},
choices AS (
    SELECT *, dbus::DECIMAL(20,2) * promotional AS promo_cost, ifnull(discount_pct, 0) AS by_sku
    FROM priced LEFT JOIN sku_discounts USING (sku_name))
SELECT product_group,
       ifnull(sum(cost), 0)::DOUBLE AS published_group_usd,
       ifnull(sum(list_cost * (1 - by_sku)), 0)::DOUBLE AS published_sku_usd,
       ifnull(sum(promo_cost * (1 - fraction)), 0)::DOUBLE AS promo_group_usd,
       ifnull(sum(promo_cost * (1 - by_sku)), 0)::DOUBLE AS promo_sku_usd,
       count(*) - count(promotional) AS promo_missing_rows
FROM choices GROUP BY product_group"""

PRICE_LOCK_SAVINGS = f"""
WITH {PRICED_CTES},
locks AS (
    SELECT sku_name, min(published) AS frozen FROM versions
    WHERE from_day <= {START} AND {START} < to_day GROUP BY ALL),
sums AS (
    SELECT sku_name, frozen, sum(cost) AS actual,
           sum(ifnull(dbus::DECIMAL(20,2) * frozen * (1 - fraction), cost)) AS if_frozen
    FROM priced LEFT JOIN locks USING (sku_name) WHERE cost IS NOT NULL GROUP BY ALL)
SELECT sku_name, frozen::DOUBLE AS locked_price, actual::DOUBLE AS actual_usd,
       if_frozen::DOUBLE AS locked_usd, (actual - if_frozen)::DOUBLE AS savings_usd
FROM sums"""

PRICE_VOLUME_VARIANCE = f"""
WITH {PRICED_CTES},
costed AS (SELECT *, {MONTH} AS month FROM priced WHERE cost IS NOT NULL),
pairs AS (
    SELECT month, product_group, sku_name,
           sum(q0) AS q0, sum(c0) AS c0, sum(q1) AS q1, sum(c1) AS c1
    FROM (SELECT month, product_group, sku_name, 0 AS q0, 0 AS c0, dbus AS q1, cost AS c1
          FROM costed
          UNION ALL
          SELECT (month + INTERVAL 1 MONTH)::DATE, product_group, sku_name, dbus, cost, 0, 0
          FROM costed)
    WHERE month > {START} AND month <= {END} GROUP BY ALL),
rated AS (
    SELECT *, CASE WHEN q0 > 0 AND q1 > 0 THEN {rounded_ratio("c0", "q0", 6)} END AS r FROM pairs)
SELECT month, product_group,
       ifnull(sum(q1 * r - c0), 0)::DOUBLE AS volume_usd,
       ifnull(sum(c1 - q1 * r), 0)::DOUBLE AS price_usd,
       ifnull(sum(c1 - c0) FILTER (r IS NULL), 0)::DOUBLE AS other_usd,
       sum(c1 - c0)::DOUBLE AS change_usd
FROM rated GROUP BY ALL"""

_MONTHLY_COST = f"SELECT {MONTH} AS month, product_group, cost FROM priced"

PRICE_REVISION_IMPACT = f"""
WITH {REVISED_PRICES_CTES}
SELECT month, product_group, ifnull(sum(old_cost), 0)::DOUBLE AS before_usd,
       ifnull(sum(new_cost), 0)::DOUBLE AS after_usd,
       (ifnull(sum(new_cost), 0) - ifnull(sum(old_cost), 0))::DOUBLE AS change_usd
FROM (SELECT *, cost AS old_cost FROM (WITH {PRICED_CTES} {_MONTHLY_COST})
      UNION ALL BY NAME
      SELECT *, cost AS new_cost FROM (WITH {priced(prices="revised_prices")} {_MONTHLY_COST}))
GROUP BY ALL"""
