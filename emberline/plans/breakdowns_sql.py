"""SQL implementations of the spend breakdowns."""

from emberline.plans.spend_sql import (
    PRICED_CHARGES_CTES,
    END,
    MONTH,
    PRICED_CTES,
    START,
    calendar_cte,
)

SPEND_SUBTOTALS = f"""
WITH {PRICED_CTES}
SELECT CASE grouping(month, product_group, sku_name)
           WHEN 7 THEN 'total' WHEN 3 THEN 'month' WHEN 5 THEN 'group' WHEN 1 THEN 'month_group'
           WHEN 4 THEN 'group_sku' ELSE 'month_group_sku' END AS level,
       month, product_group, sku_name, count(*) AS priced_rows,
       ifnull(sum(dbus), 0)::DOUBLE AS dbus, ifnull(sum(list_cost), 0)::DOUBLE AS list_cost_usd,
       ifnull(sum(cost), 0)::DOUBLE AS contract_cost_usd
FROM (SELECT *, {MONTH} AS month FROM priced)
GROUP BY GROUPING SETS ((), (month), (product_group), (month, product_group),
                        (product_group, sku_name), (month, product_group, sku_name))"""

TOP_MONTHLY_MOVERS = f"""
WITH {PRICED_CTES},
moves AS (
    SELECT month, workspace_id, product_group,
           ifnull(sum(cost), 0) AS cost, ifnull(sum(previous), 0) AS previous
    FROM (SELECT {MONTH} AS month, workspace_id, product_group, cost, 0 AS previous FROM priced
          UNION ALL
          SELECT ({MONTH} + INTERVAL 1 MONTH)::DATE, workspace_id, product_group, 0, cost
          FROM priced)
    WHERE month > {START} AND month <= {END} GROUP BY ALL)
SELECT month,
       row_number() OVER (
           PARTITION BY month
           ORDER BY abs(cost - previous) DESC, workspace_id NULLS FIRST, product_group NULLS FIRST
       )::INT AS position,
       workspace_id, product_group, cost::DOUBLE AS cost_usd, previous::DOUBLE AS previous_usd,
       (cost - previous)::DOUBLE AS change_usd
FROM moves WHERE cost <> previous QUALIFY position <= 10"""

TEAM_CHARGEBACK = f"""
WITH {PRICED_CTES},
teams AS (
    SELECT account_id, {MONTH} AS month,
           nullif(lower(trim([tag.value FOR tag IN custom_tags IF tag.key = 'team'][1], ' ')), '')
               AS team,
           ifnull(sum(cost), 0) AS direct
    FROM priced GROUP BY ALL),
pots AS (
    SELECT *, ifnull(sum(direct) FILTER (team IS NULL) OVER account_month, 0) AS untagged,
           sum(direct) FILTER (team IS NOT NULL AND direct > 0) OVER account_month AS base
    FROM teams WINDOW account_month AS (PARTITION BY account_id, month))
SELECT account_id, month, team, direct::DOUBLE AS direct_usd,
       CASE WHEN base IS NULL THEN direct_usd
            WHEN team IS NULL THEN 0
            ELSE direct_usd + untagged::DOUBLE * greatest(direct_usd, 0) / base END AS charged_usd
FROM pots"""

TOP_RESOURCES_PER_CONTRACT = f"""
WITH {PRICED_CHARGES_CTES},
resources AS (
    SELECT contract_id, resource_id, ifnull(sum(cost), 0) AS drawn,
           count(DISTINCT usage_date) AS active_days,
           sum(sum(cost)) OVER (PARTITION BY contract_id) AS whole
    FROM charged GROUP BY contract_id, resource_id)
SELECT contract_id,
       row_number() OVER (PARTITION BY contract_id ORDER BY drawn DESC, resource_id)::INT
           AS position,
       resource_id, drawn::DOUBLE AS cost_usd, active_days,
       100 * drawn / nullif(whole, 0) AS pct_of_spend
FROM resources WHERE resource_id IS NOT NULL QUALIFY position <= 10"""

DAILY_SPEND_SPIKES = f"""
WITH {PRICED_CTES}, {calendar_cte(END)},
account_days AS (
    SELECT account_id, unnest((SELECT list(usage_date) FROM calendar)) AS usage_date
    FROM (SELECT DISTINCT account_id FROM priced)),
days AS (
    SELECT account_id, usage_date, ifnull(sum(cost), 0) AS spend
    FROM account_days LEFT JOIN priced USING (account_id, usage_date) GROUP BY ALL)
SELECT account_id, usage_date, spend::DOUBLE AS spend_usd, avg(spend) OVER recent AS baseline_usd,
       stddev_samp(spend) OVER recent AS stddev_usd
FROM days
WINDOW recent AS (
    PARTITION BY account_id ORDER BY usage_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 28 AND count(*) FILTER (spend > 0) OVER recent >= 7
    AND (28 * spend - sum(spend) OVER recent) / 28 > 3 * stddev_usd"""
