"""The audits as plain SQL."""

from string import ascii_lowercase, ascii_uppercase

from emberline.plans.spend_sql import (
    PRICED_CHARGES_CTES,
    END,
    MONTH,
    PRICED_CTES,
    START,
    price_versions_cte,
)

# Join each usage row, without fan-out, to a summary of the prices effective for its SKU and date.
_MATCHED = f"""{price_versions_cte()},
in_force AS (
    SELECT sku_name, usage_date, count(*) AS matches, sum(published) AS summed_price,
           max(published) AS highest_price
    FROM (SELECT DISTINCT sku_name, usage_date FROM usage_records) JOIN versions USING (sku_name)
    WHERE from_day <= usage_date AND usage_date < to_day GROUP BY ALL),
matched AS (FROM usage_records LEFT JOIN in_force USING (sku_name, usage_date)),
billable AS (FROM matched WHERE usage_unit = 'DBU' AND usage_date BETWEEN {START} AND {END})"""


def _normalize_name_sql(name: str) -> str:
    return f"translate(trim({name}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


AUDIT_USAGE_FUNNEL = f"""
WITH {_MATCHED}
SELECT {MONTH} AS month,
       CASE WHEN usage_unit IS DISTINCT FROM 'DBU' THEN 'other_unit'
            WHEN usage_date < {START} THEN 'before_contract'
            WHEN usage_date > {END} THEN 'after_contract'
            WHEN matches IS NULL THEN 'no_price'
            WHEN matches > 1 THEN 'multiplied'
            WHEN usage_quantity IS NULL OR highest_price IS NULL THEN 'null_cost'
            ELSE 'counted' END AS outcome,
       count(*) AS usage_rows, ifnull(sum(usage_quantity), 0)::DOUBLE AS quantity
FROM matched GROUP BY ALL"""

AUDIT_UNPRICED = f"""
WITH {_MATCHED},
unpriced AS (
    SELECT sku_name,
           CASE WHEN sku_name NOT IN (SELECT sku_name FROM list_prices) THEN 'unknown_sku'
                WHEN matches IS NULL THEN 'no_version' ELSE 'null_price' END AS reason,
           usage_quantity, usage_date
    FROM billable WHERE highest_price IS NULL)
SELECT sku_name, reason, count(*) AS usage_rows, ifnull(sum(usage_quantity), 0)::DOUBLE AS dbus,
       min(usage_date) AS first_date, max(usage_date) AS last_date,
       (SELECT min(p.sku_name) FROM list_prices p
        WHERE reason = 'unknown_sku'
          AND {_normalize_name_sql("p.sku_name")} = {_normalize_name_sql("unpriced.sku_name")}) AS likely_sku
FROM unpriced GROUP BY sku_name, reason"""

AUDIT_PRICE_OVERLAP = f"""
WITH {_MATCHED}
SELECT sku_name, usage_date, matches AS versions, count(*) AS usage_rows,
       ifnull(sum(usage_quantity), 0)::DOUBLE AS dbus,
       ifnull(sum(usage_quantity * summed_price), 0)::DOUBLE AS charged_list_usd,
       ifnull(sum(usage_quantity * (summed_price - highest_price)), 0)::DOUBLE AS excess_list_usd
FROM billable WHERE matches > 1 GROUP BY ALL"""

AUDIT_REPEATED_RECORDS = f"""
WITH {PRICED_CTES},
deliveries AS (SELECT record_id, count(*) AS copies FROM usage_records GROUP BY ALL),
charges AS (
    SELECT account_id, {MONTH} AS month, record_id, copies, ifnull(cost, 0) AS cost, count(*) AS n
    FROM priced JOIN deliveries USING (record_id) GROUP BY ALL),
records AS (
    SELECT account_id, month, record_id, copies, sum(cost * n) AS reported,
           sum(cost * (n // copies)) AS taken_once
    FROM charges GROUP BY ALL)
SELECT account_id, month, count(*) FILTER (copies > 1) AS repeated_records,
       sum(copies - 1)::BIGINT AS surplus_rows, sum(reported)::DOUBLE AS reported_usd,
       sum(taken_once)::DOUBLE AS deduplicated_usd,
       sum(reported - taken_once)::DOUBLE AS overstated_usd
FROM records GROUP BY account_id, month HAVING max(copies) > 1"""

AUDIT_DISCOUNT_COVERAGE = f"""
WITH {PRICED_CTES},
used AS (
    SELECT product_group, count(*) AS n, ifnull(sum(list_cost), 0) AS list_cost
    FROM priced GROUP BY ALL),
sides AS (
    SELECT coalesce(used.product_group, d.product_group) AS name, n, list_cost,
           d.product_group IS NOT NULL AS is_listed
    FROM used FULL JOIN group_discounts d ON used.product_group = d.product_group),
guessed AS (
    SELECT *, (SELECT min(product_group) FROM group_discounts
               WHERE NOT is_listed AND {_normalize_name_sql("product_group")} = {_normalize_name_sql("name")}) AS guess
    FROM sides)
SELECT name AS product_group,
       CASE WHEN is_listed THEN if(n IS NULL, 'unused', 'listed')
            ELSE if(guess IS NULL, 'unlisted', 'near_miss') END AS status,
       guess AS likely_group, ifnull(n, 0) AS priced_rows,
       ifnull(list_cost, 0)::DOUBLE AS list_cost_usd,
       ifnull(list_cost * discount_pct, 0)::DOUBLE AS missed_discount_usd
FROM guessed LEFT JOIN group_discounts d ON d.product_group = guess"""

AUDIT_CONTRACT_DISCOUNTS = f"""
WITH {PRICED_CHARGES_CTES}
SELECT contract_id, product_group,
       CASE WHEN t.account_id IS NULL THEN 'unknown_contract'
            WHEN d.discount_pct IS NULL THEN 'null_fraction'
            WHEN d.discount_pct < 0 OR d.discount_pct > 1 THEN 'out_of_range' END AS problem,
       d.discount_pct::DOUBLE AS discount_pct, ifnull(touched, 0)::DOUBLE AS affected_list_usd
FROM contract_discounts d
LEFT JOIN contract_terms t USING (contract_id)
LEFT JOIN (SELECT contract_id, product_group, sum(list_cost) AS touched FROM charged GROUP BY ALL)
USING (contract_id, product_group)
WHERE problem IS NOT NULL"""
