"""Plain SQL equivalents of the batch jobs' first-run results."""

from emberline.plans import dashboard_sql
from emberline.plans.spend_sql import (
    PRICED_CHARGES_CTES,
    CHARGES_CTES,
    CONTRACTS_CTE,
    END,
    MONTH,
    PRICED_CTES,
    REVISED_PRICES_CTES,
    START,
    TODAY,
    priced,
    utc_day,
)
from emberline.sources.feed_sql import LATEST_LINES_CTE, LINES_CTE, RECORD_COLUMNS_SQL

_DATASET_TOTALS = "count(*), sum(contract_cost_usd::DECIMAL(20,2))::DOUBLE"

DASHBOARD_REFRESH = f"""
SELECT 'kpis' AS dataset, count(*) AS row_count, max(spent_to_date_usd) AS total_usd
FROM ({dashboard_sql.KPIS})
UNION ALL SELECT 'cum', 3 * count(*), arg_max(cumulative_spend, usage_date)
FROM ({dashboard_sql.CUMULATIVE})
UNION ALL SELECT 'monthly', {_DATASET_TOTALS} FROM ({dashboard_sql.MONTHLY})
UNION ALL SELECT 'by_sku', {_DATASET_TOTALS} FROM ({dashboard_sql.BY_PRODUCT_GROUP})
UNION ALL SELECT 'detail', {_DATASET_TOTALS} FROM ({dashboard_sql.DETAIL_TOP100})"""

PORTFOLIO_REFRESH = f"""
WITH {PRICED_CHARGES_CTES},
used AS (
    SELECT contract_id, sum(cost) AS spent, count(DISTINCT row({MONTH}, product_group)) AS months,
           count(DISTINCT row(product_group)) AS products,
           count(DISTINCT row(product_group, sku_name)) AS pairs
    FROM charged GROUP BY contract_id)
SELECT contract_id, spent::DOUBLE AS spent_usd,
       greatest(0, least(contract_end, {TODAY}) - contract_start + 1) AS cum_rows,
       ifnull(months, 0) AS monthly_rows, ifnull(products, 0) AS group_rows,
       least(ifnull(pairs, 0), 100) AS detail_rows
FROM contracts LEFT JOIN used USING (contract_id)"""

PRICED_DAILY_ROLLUP = f"""
WITH {PRICED_CTES}
SELECT usage_date, product_group, sku_name, count(*) AS priced_rows,
       count(price) AS rows_with_price, sum(price)::DOUBLE AS price_sum,
       fraction::DOUBLE AS discount_pct, sum(dbus)::DOUBLE AS dbus,
       sum(list_cost)::DOUBLE AS list_cost_usd, sum(cost)::DOUBLE AS contract_cost_usd
FROM priced GROUP BY ALL"""

PORTFOLIO_PRICED_USAGE = f"""
WITH {PRICED_CHARGES_CTES} SELECT contract_id, record_id, {dashboard_sql.PRICED_COLUMNS} FROM charged"""

CONTRACT_TERMS_VALIDATION = f"""
WITH {CONTRACTS_CTE}
SELECT contract_id, contract_end IS NOT NULL AS valid,
       concat_ws(',', if(t.contract_start IS NULL, 'contract_start', NULL),
           if(t.contract_years > 0, NULL, 'contract_years'),
           if(isfinite(t.contract_amount_usd) AND t.contract_amount_usd > 0,
              NULL, 'contract_amount_usd'),
           if(isfinite(t.expected_annual_dbu_usd) AND t.expected_annual_dbu_usd > 0,
              NULL, 'expected_annual_dbu_usd')) AS problems,
       contract_end, (contract_end - t.contract_start + 1)::INT AS window_days
FROM contract_terms t LEFT JOIN contracts USING (contract_id)"""

USAGE_TABLE_LOAD = """
SELECT usage_date, count(*) AS row_count, count(DISTINCT record_id) AS records,
       count(DISTINCT account_id) AS accounts,
       ifnull(sum(usage_quantity) FILTER (usage_unit = 'DBU'), 0)::DOUBLE AS dbus,
       max(ingested_at) AS last_ingested_at
FROM usage_records GROUP BY usage_date"""

USAGE_FEED_MERGE = f"""
WITH {LINES_CTE}, {LATEST_LINES_CTE},
stored AS (SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM usage_records),
changed AS (FROM latest_lines EXCEPT FROM stored)
SELECT *, if(record_id IN (SELECT record_id FROM stored), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN changed USING (record_id)"""

PRICE_LIST_MERGE = f"""
WITH {REVISED_PRICES_CTES}
SELECT sku_name, price_start_time, price_end_time, pricing['default'] AS list_price_usd,
       pricing['effective_list']['default'] AS effective_price_usd, update_id
FROM revised_prices"""

INCREMENTAL_DAILY_REFRESH = f"""
WITH {PRICED_CTES}
SELECT usage_date, product_group, count(*) AS priced_rows,
       ifnull(sum(cost), 0)::DOUBLE AS contract_cost_usd,
       CASE WHEN {utc_day("max(ingested_at)")} < DATE '2027-07-01' THEN 1
            WHEN {utc_day("max(ingested_at)")} < DATE '2027-10-01' THEN 2 ELSE 3 END AS last_load
FROM priced GROUP BY usage_date, product_group"""

PRICED_USAGE_BACKFILL = f"""
WITH {PRICED_CTES}
SELECT {MONTH} AS month, count(*) AS priced_rows, ifnull(sum(cost), 0)::DOUBLE AS contract_cost_usd,
       if(year(month) = 2025, 1, 2) AS written_by_run
FROM priced GROUP BY month"""

DASHBOARD_PUBLISH = f"""
WITH {PRICED_CTES},
refreshes(refresh, today, everything) AS (
    VALUES (1, {TODAY}, false), (2, {TODAY}, false), (3, {END}, true)),
shown AS (
    SELECT refresh, sum(cost)::DOUBLE AS spent_usd, 1::BIGINT AS kpis,
           3 * (today - {START} + 1) AS cum,
           count(DISTINCT row({MONTH}, product_group)) FILTER (sku_name IS NOT NULL) AS monthly,
           count(DISTINCT row(product_group)) FILTER (sku_name IS NOT NULL) AS by_sku,
           least(100, count(DISTINCT row(product_group, sku_name)) FILTER (sku_name IS NOT NULL))
               AS detail
    FROM refreshes LEFT JOIN priced ON everything OR {utc_day("ingested_at")} <= today
    GROUP BY refresh, today)
SELECT refresh, dataset, row_count, spent_usd
FROM shown UNPIVOT (row_count FOR dataset IN (kpis, cum, monthly, by_sku, detail))"""

BILLING_CYCLE_RUN = f"""
WITH {LINES_CTE}, {LATEST_LINES_CTE}, {REVISED_PRICES_CTES},
merged AS (
    FROM latest_lines
    UNION ALL SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM usage_records ANTI JOIN latest_lines USING (record_id)),
{priced("merged", "revised_prices")}, {CHARGES_CTES},
used AS (SELECT contract_id, count(*) AS pairs, sum(cost) AS cost FROM charged GROUP BY ALL)
SELECT contract_id, ifnull(pairs, 0) AS priced_rows, ifnull(cost, 0)::DOUBLE AS spent_usd,
       (pool - ifnull(cost, 0))::DOUBLE AS remaining_usd
FROM contracts LEFT JOIN used USING (contract_id)"""
