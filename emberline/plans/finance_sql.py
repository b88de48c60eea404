"""Reference SQL for the finance reports."""

from emberline.plans.spend_sql import (
    PRICED_CHARGES_CTES,
    MONTH,
    PRICED_CTES,
    TODAY,
    calendar_cte,
    utc_day,
)

PREPAID_LIABILITY = f"""
WITH {PRICED_CHARGES_CTES},
purchases AS (
    SELECT contract_id, purchased_on AS usage_date, sum(amount_usd::DECIMAL(26,8)) AS added
    FROM (SELECT DISTINCT ON (top_up_id) * FROM top_ups) GROUP BY ALL),
days AS (
    SELECT *, ifnull(added, 0) AS topped_up,
           pool - spent + sum(topped_up) OVER (PARTITION BY contract_id ORDER BY age) AS balance,
           greatest(0, -balance) - greatest(0, topped_up - spend - balance) AS overage
    FROM curves LEFT JOIN purchases USING (contract_id, usage_date) WHERE usage_date <= {TODAY}),
months AS (
    SELECT {MONTH} AS month, sum(if(age = 0, pool, 0)) AS signed, sum(topped_up) AS topped_up,
           sum(spend - overage) AS consumed, sum(overage) AS overage,
           sum(if(usage_date = contract_end, greatest(0, balance), 0)) AS expired
    FROM days GROUP BY month),
rolled AS (
    SELECT *, signed + topped_up - consumed - expired AS net,
           sum(net) OVER (ORDER BY month) AS closing
    FROM months)
SELECT month, (closing - net)::DOUBLE AS opening_usd, signed::DOUBLE AS signed_usd,
       topped_up::DOUBLE AS topped_up_usd, consumed::DOUBLE AS consumed_usd,
       expired::DOUBLE AS expired_usd, closing::DOUBLE AS closing_usd,
       overage::DOUBLE AS overage_usd
FROM rolled"""

MONTHLY_INVOICE_LINES = f"""
WITH {PRICED_CHARGES_CTES},
lines AS (
    SELECT contract_id, {MONTH} AS month, product_group, ifnull(sum(cost), 0) AS exact,
           100 * exact AS cents
    FROM charged GROUP BY contract_id, month, product_group),
ranked AS (
    SELECT *, round(sum(cents) OVER invoice) AS due, sum(floor(cents)) OVER invoice AS covered,
           row_number() OVER (invoice ORDER BY cents - floor(cents) DESC, product_group NULLS FIRST)
               AS turn
    FROM lines WINDOW invoice AS (PARTITION BY contract_id, month))
SELECT contract_id, month, product_group, exact::DOUBLE AS exact_usd,
       (floor(cents) + if(turn <= due - covered, 1, 0)) / 100 AS invoiced_usd,
       due / 100 AS invoice_total_usd
FROM ranked"""

LATE_USAGE_ACCRUAL = f"""
WITH {PRICED_CTES}, {calendar_cte(TODAY, f"({TODAY} - 89)")},
arrived AS (
    SELECT usage_date AS used_on, {utc_day("ingested_at")} AS arrived_on, sum(cost) AS cost
    FROM priced WHERE arrived_on <= {TODAY} GROUP BY ALL),
complete AS (FROM arrived WHERE used_on <= {TODAY} - 90),
open_days AS (
    SELECT usage_date,
           (SELECT ifnull(sum(cost), 0)::DOUBLE FROM arrived WHERE used_on = usage_date)
               AS known_usd,
           (SELECT ifnull(sum(cost), 0) FROM complete
            WHERE arrived_on - used_on <= {TODAY} - usage_date)
           / (SELECT nullif(sum(cost), 0) FROM complete) AS expected_share
    FROM calendar)
SELECT *, sum(known_usd) OVER () / nullif(sum(expected_share) OVER (), 0) * (1 - expected_share)
           AS accrued_usd
FROM open_days"""
