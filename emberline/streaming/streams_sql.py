"""Reference SQL for the expected contents of each streaming table after all input is processed."""

from emberline.plans.dashboard_sql import PRICED_COLUMNS, curve
from emberline.plans.spend_sql import (
    AMOUNT,
    PRICED_CHARGES_CTES,
    PRICED_CTES,
    REVISED_PRICES_CTES,
    TERM_DAYS,
    priced,
)
from emberline.sources.feed_sql import LATEST_LINES_CTE, LINES_CTE

_EACH_RECORD_ONCE = "(SELECT DISTINCT ON (record_id) * FROM usage_records)"
_ROWS_AND_COST = (
    "count(*) AS priced_rows, ifnull(sum(cost), 0)::DOUBLE AS contract_cost_usd"
)

STREAM_PRICED_USAGE = f"""
WITH {priced(usage=_EACH_RECORD_ONCE)}
SELECT * EXCLUDE (list_cost_usd) FROM (SELECT record_id, {PRICED_COLUMNS} FROM priced)"""

STREAM_DAILY_BURN = f"""
WITH {curve("(SELECT max(usage_date) FROM priced)")}
SELECT usage_date, spend::DOUBLE AS daily_spend, spent::DOUBLE AS cumulative_spend,
       ({AMOUNT} - spent)::DOUBLE AS remaining_usd,
       spent * {TERM_DAYS} > {AMOUNT} * age AS over_pace
FROM curve"""

STREAM_CONTRACT_BALANCE = f"""
WITH {PRICED_CHARGES_CTES}
SELECT contract_id, count(*) AS priced_rows, ifnull(sum(cost), 0)::DOUBLE AS spent_usd,
       (pool - ifnull(sum(cost), 0))::DOUBLE AS remaining_usd,
       max(usage_date) AS latest_usage_date, max(ingested_at) AS last_ingested_at
FROM charged GROUP BY contract_id, pool"""

STREAM_BUDGET_ALERTS = f"""
WITH {PRICED_CHARGES_CTES},
instants AS (
    SELECT contract_id, pool, ingested_at,
           sum(ifnull(cost, 0)) OVER (PARTITION BY contract_id ORDER BY ingested_at) AS known
    FROM charged)
SELECT contract_id, threshold_pct, min(ingested_at) AS alerted_at,
       arg_min(known, ingested_at)::DOUBLE AS spent_usd
FROM (SELECT *, unnest([50, 80, 100]) AS threshold_pct FROM instants)
WHERE 100 * known >= threshold_pct * pool GROUP BY ALL"""

STREAM_FEED_TO_SPEND = f"""
WITH {LINES_CTE}, {LATEST_LINES_CTE}, {priced(usage="latest_lines")}
SELECT usage_date, {_ROWS_AND_COST} FROM priced GROUP BY ALL"""

STREAM_LATE_PRICE_REPRICING = f"""
WITH {REVISED_PRICES_CTES}, {priced(prices="revised_prices")}
SELECT sku_name, {_ROWS_AND_COST} FROM priced GROUP BY ALL"""

STREAM_SLIDING_BURN = f"""
WITH {PRICED_CTES}
SELECT account_id, to_timestamp(21600 * (floor(epoch(usage_start_time) / 21600) - back))
           AS period_start,
       count(*) AS priced_rows, ifnull(sum(list_cost), 0)::DOUBLE AS list_cost_usd
FROM (SELECT *, unnest(range(4)) AS back FROM listed) GROUP BY ALL"""

# A run continues while at least one interval is open; on timestamp ties, starts sort before ends.
STREAM_LONG_RUNS = f"""
WITH edges AS (
    SELECT account_id, resource_id, record_id,
           unnest([usage_start_time, usage_end_time]) AS instant, unnest([1, -1]) AS step,
           unnest([usage_quantity, 0]) AS quantity
    FROM {_EACH_RECORD_ONCE}
    WHERE usage_unit = 'DBU' AND record_type = 'ORIGINAL' AND resource_id IS NOT NULL
      AND usage_end_time > usage_start_time),
counted AS (
    SELECT *, row_number() OVER in_order AS n, step = 1 AND sum(step) OVER in_order = 1 AS opens
    FROM edges
    WINDOW in_order AS (
        PARTITION BY account_id, resource_id ORDER BY instant, step DESC, record_id)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_id, resource_id ORDER BY n) AS run
    FROM counted)
SELECT account_id, resource_id, min(instant) AS run_start, max(instant) AS run_end,
       count(*) // 2 AS records, sum(quantity)::DOUBLE AS dbus
FROM numbered GROUP BY account_id, resource_id, run
HAVING epoch_us(run_end) - epoch_us(run_start) >= 12 * 3600000000"""
