"""The account reports as plain SQL."""

from emberline.plans.spend_sql import CONTRACTS_CTE, MONTH, PRICED_CTES

UNCOVERED_USAGE = f"""
WITH {PRICED_CTES}, {CONTRACTS_CTE},
spans AS (
    SELECT account_id, min(contract_start) AS first_start, max(contract_end) AS last_end
    FROM contracts GROUP BY ALL)
SELECT account_id, {MONTH} AS month,
       CASE WHEN first_start IS NULL THEN 'no_contract'
            WHEN usage_date < first_start THEN 'before_first'
            WHEN usage_date > last_end THEN 'after_last' ELSE 'between' END AS reason,
       count(*) AS priced_rows, ifnull(sum(list_cost), 0)::DOUBLE AS list_cost_usd
FROM listed LEFT JOIN spans USING (account_id)
WHERE NOT EXISTS (
    FROM contracts c
    WHERE c.account_id = listed.account_id AND usage_date BETWEEN contract_start AND contract_end)
GROUP BY ALL"""

AUDIT_CONTRACT_OVERLAP = f"""
WITH {PRICED_CTES}, {CONTRACTS_CTE},
pairs AS (
    SELECT a.contract_id, b.contract_id AS other_contract_id, account_id,
           greatest(a.contract_start, b.contract_start) AS overlap_start,
           least(a.contract_end, b.contract_end) AS overlap_end,
           (overlap_end - overlap_start + 1)::INT AS shared_days
    FROM contracts a JOIN contracts b USING (account_id)
    WHERE a.contract_id < b.contract_id AND shared_days > 0)
SELECT pairs.*, ifnull(sum(list_cost), 0)::DOUBLE AS list_cost_usd
FROM pairs LEFT JOIN listed
  ON listed.account_id = pairs.account_id AND usage_date BETWEEN overlap_start AND overlap_end
GROUP BY ALL"""

ACCOUNT_FAMILY_SPEND = f"""
WITH RECURSIVE {PRICED_CTES},
known AS MATERIALIZED (
    SELECT a.account_id, p.account_id AS parent,
           (SELECT ifnull(sum(list_cost), 0) FROM listed WHERE account_id = a.account_id) AS own
    FROM accounts a LEFT JOIN accounts p ON p.account_id = a.parent_account_id),
reaches AS (
    SELECT account_id AS member, own AS brings, account_id AS ancestor FROM known
    UNION
    SELECT member, brings, parent FROM reaches JOIN known ON account_id = ancestor
    WHERE parent IS NOT NULL),
roots AS (
    SELECT member AS account_id, ancestor AS root_account_id
    FROM reaches JOIN known ON known.account_id = ancestor WHERE parent IS NULL)
SELECT account_id, root_account_id, count(*) AS members, own::DOUBLE AS own_list_usd,
       sum(brings)::DOUBLE AS family_list_usd
FROM known LEFT JOIN roots USING (account_id) JOIN reaches ON ancestor = account_id
GROUP BY ALL"""
