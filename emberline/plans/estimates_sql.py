"""SQL queries that compute exact reference values for the approximate reports."""

from emberline.plans.spend_sql import END, MONTH, PRICED_CTES, START

_BILLABLE_CTE = f"""
billable AS (
    SELECT *, billing_origin_product AS product_group, {MONTH} AS month FROM usage_records
    WHERE usage_unit = 'DBU' AND usage_date BETWEEN {START} AND {END})"""

EXACT_ACTIVE_RESOURCES = f"""
WITH {_BILLABLE_CTE}
SELECT product_group, month, count(*) AS usage_rows, count(DISTINCT resource_id) AS resources,
       count(DISTINCT workspace_id) AS workspaces
FROM billable GROUP BY product_group, ROLLUP (month)"""

DAILY_WORKSPACE_SPEND = f"""
WITH {PRICED_CTES}
SELECT product_group, list(spend ORDER BY spend) AS ascending
FROM (SELECT product_group, workspace_id, usage_date, sum(cost) AS spend FROM priced
      WHERE cost IS NOT NULL AND workspace_id IS NOT NULL GROUP BY ALL)
GROUP BY product_group"""

HEAVY_RESOURCES = f"""
WITH {PRICED_CTES}
SELECT resource_id, sum(cost)::DOUBLE AS estimated_usd,
       (sum(sum(cost)) OVER ())::DOUBLE AS total_usd
FROM priced WHERE cost > 0 AND resource_id IS NOT NULL GROUP BY resource_id
QUALIFY 1000 * sum(cost) >= sum(sum(cost)) OVER ()"""

SAMPLED_POPULATION = f"""
WITH {PRICED_CTES}, {_BILLABLE_CTE},
records AS (SELECT record_id, product_group, count(*) AS copies FROM billable GROUP BY ALL),
costs AS (SELECT record_id, sum(cost) AS all_copies FROM priced GROUP BY ALL)
SELECT product_group, sum(copies)::BIGINT AS usage_rows,
       ifnull(sum(all_copies), 0)::DOUBLE AS spend,
       ifnull(sum(copies * (all_copies / copies) ** 2), 0) AS squares
FROM records LEFT JOIN costs USING (record_id) GROUP BY ALL"""
