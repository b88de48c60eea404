"""SQL implementations of the balance reports."""

from emberline.plans.spend_sql import PRICED_CHARGES_CTES, MONTH, TODAY

CONTRACT_YEAR_VS_PLAN = f"""
WITH {PRICED_CHARGES_CTES}
SELECT contract_id, least(age // 365 + 1, contract_years)::INT AS contract_year,
       min(usage_date) AS year_start, sum(spend)::DOUBLE AS spent_usd,
       (sum(spend) - expected_annual_dbu_usd::DECIMAL(26,8))::DOUBLE AS variance_usd,
       100 * sum(spend) / expected_annual_dbu_usd AS pct_of_plan
FROM curves GROUP BY contract_id, contract_year, expected_annual_dbu_usd"""

MONTHLY_BALANCE_STATEMENT = f"""
WITH {PRICED_CHARGES_CTES},
months AS (
    SELECT contract_id, {MONTH} AS month, arg_min(pool - spent + spend, usage_date) AS opening,
           sum(spend) AS drawn, arg_max(pool - spent, usage_date) AS closing
    FROM curves GROUP BY ALL)
SELECT contract_id, month, opening::DOUBLE AS opening_usd, drawn::DOUBLE AS drawn_usd,
       closing::DOUBLE AS closing_usd,
       (greatest(0, -closing) - greatest(0, -opening))::DOUBLE AS overage_usd
FROM months"""

TOP_UP_BALANCE = f"""
WITH {PRICED_CHARGES_CTES},
purchases AS (
    SELECT contract_id, purchased_on AS usage_date, sum(amount_usd::DECIMAL(26,8)) AS added
    FROM (SELECT DISTINCT ON (top_up_id) * FROM top_ups) GROUP BY ALL),
days AS (
    SELECT *, pool - spent
              + sum(ifnull(added, 0)) OVER (PARTITION BY contract_id ORDER BY usage_date) AS balance
    FROM curves LEFT JOIN purchases USING (contract_id, usage_date))
SELECT contract_id, ifnull(sum(added), 0)::DOUBLE AS top_up_usd, sum(spend)::DOUBLE AS spent_usd,
       arg_max(balance, usage_date)::DOUBLE AS balance_usd,
       count(*) FILTER (balance < 0) AS days_overdrawn,
       min(usage_date) FILTER (balance < 0) AS first_overdrawn
FROM days GROUP BY contract_id"""

OVERAGE_RECORDS = f"""
WITH {PRICED_CHARGES_CTES},
records AS (
    SELECT contract_id, pool, usage_start_time AS started, record_id, ifnull(sum(cost), 0) AS cost
    FROM charged GROUP BY ALL),
running AS (
    SELECT *, sum(cost) OVER (PARTITION BY contract_id ORDER BY started, record_id) AS spent
    FROM records)
SELECT contract_id, record_id, cost::DOUBLE AS cost_usd, spent::DOUBLE AS cumulative_usd,
       (greatest(0, spent - pool) - greatest(0, spent - cost - pool))::DOUBLE AS overage_usd
FROM running WHERE overage_usd <> 0"""

RUN_RATE_PROJECTION = f"""
WITH {PRICED_CHARGES_CTES},
rates AS (
    SELECT contract_id, contract_end, (pool - sum(spend))::DOUBLE AS remaining,
           avg(spend) FILTER (usage_date > {TODAY} - 30) AS rate
    FROM curves WHERE usage_date <= {TODAY} AND {TODAY} <= contract_end
    GROUP BY contract_id, contract_end, pool)
SELECT contract_id, remaining AS remaining_usd, rate AS daily_rate_usd,
       remaining - rate * (contract_end - {TODAY}) AS projected_balance_usd,
       CASE WHEN remaining <= 0 THEN 0 WHEN rate > 0 THEN remaining / rate END AS days_left
FROM rates"""

BURN_CURVE_BENCHMARK = f"""
WITH {PRICED_CHARGES_CTES},
readings AS (
    SELECT contract_years, ((age + 1) // 30)::INT AS reached,
           100 * spent / contract_amount_usd AS consumed
    FROM curves WHERE (age + 1) % 30 = 0 AND usage_date <= {TODAY})
SELECT contract_years, reached AS age, count(*) AS contracts, quantile_cont(consumed, 0.25) AS p25,
       quantile_cont(consumed, 0.5) AS p50, quantile_cont(consumed, 0.75) AS p75
FROM readings GROUP BY ALL"""

RENEWAL_ROLLOVER = f"""
WITH RECURSIVE {PRICED_CHARGES_CTES},
heirs AS (
    SELECT earlier.contract_id AS predecessor, min(later.contract_id) AS contract_id
    FROM contracts earlier JOIN contracts later ON later.renews_contract_id = earlier.contract_id
    WHERE earlier.contract_start < later.contract_start GROUP BY predecessor),
totals AS MATERIALIZED (
    SELECT contract_id, predecessor, pool, sum(spend) AS spent
    FROM curves LEFT JOIN heirs USING (contract_id) GROUP BY ALL),
chain AS (
    SELECT contract_id, 0 AS depth, spent, 0::DECIMAL(38,8) AS carried, pool - spent AS balance
    FROM totals WHERE predecessor IS NULL
    UNION ALL
    SELECT t.contract_id, depth + 1, t.spent, greatest(0, balance),
           pool + greatest(0, balance) - t.spent
    FROM chain JOIN totals t ON t.predecessor = chain.contract_id)
SELECT contract_id, depth, spent::DOUBLE AS spent_usd, carried::DOUBLE AS carried_in_usd,
       greatest(0, balance)::DOUBLE AS unused_usd, greatest(0, -balance)::DOUBLE AS overage_usd
FROM chain"""
