"""SQL implementations of the reports on late-arriving and corrected usage."""

from emberline.plans.spend_sql import END, MONTH, PRICED_CTES, calendar_cte, utc_day

_CORRECTS = "record_type IN ('RETRACTION', 'RESTATEMENT')"

NET_CORRECTED_USAGE = f"""
SELECT account_id, resource_id, sku_name, usage_unit, usage_start_time,
       ifnull(sum(usage_quantity) FILTER (NOT {_CORRECTS}), 0)::DOUBLE AS original_quantity,
       ifnull(sum(usage_quantity), 0)::DOUBLE AS net_quantity,
       count(*) FILTER ({_CORRECTS}) AS corrections,
       max(ingested_at) FILTER ({_CORRECTS}) AS last_corrected_at,
       ifnull(sum(usage_quantity), 0) = 0 AS cancelled
FROM (SELECT DISTINCT ON (record_id) * FROM usage_records)
GROUP BY ALL HAVING corrections > 0"""

MONTH_CLOSE_RESTATEMENT = f"""
WITH {PRICED_CTES},
timed AS (
    SELECT *, {MONTH} AS month,
           {utc_day("ingested_at")} < month + INTERVAL 1 MONTH + INTERVAL 4 DAY AS in_time
    FROM priced)
SELECT month, product_group,
       ifnull(sum(cost) FILTER (in_time), 0)::DOUBLE AS closed_usd,
       ifnull(sum(cost) FILTER (NOT in_time AND NOT {_CORRECTS}), 0)::DOUBLE AS late_usd,
       ifnull(sum(cost) FILTER (NOT in_time AND {_CORRECTS}), 0)::DOUBLE AS corrections_usd,
       ifnull(sum(cost), 0)::DOUBLE AS final_usd,
       count(*) FILTER (NOT in_time) AS rows_after_close
FROM timed GROUP BY ALL"""

SPEND_AS_KNOWN = f"""
WITH {PRICED_CTES}, {calendar_cte(END)},
arrivals AS (
    SELECT usage_date AS used_on, {utc_day("ingested_at")} AS arrived_on,
           sum(cost) AS cost, count(*) AS n
    FROM priced GROUP BY ALL)
SELECT usage_date AS report_date,
       ifnull(sum(cost) FILTER (arrived_on <= usage_date), 0)::DOUBLE AS known_usd,
       ifnull(sum(cost), 0)::DOUBLE AS final_usd,
       ifnull(sum(cost) FILTER (arrived_on > usage_date), 0)::DOUBLE AS pending_usd,
       ifnull(sum(n) FILTER (arrived_on > usage_date), 0)::BIGINT AS pending_rows
FROM calendar LEFT JOIN arrivals ON used_on <= usage_date
GROUP BY usage_date"""
