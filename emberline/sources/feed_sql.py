"""Plain SQL implementation of the parsing and validation rules for export lines."""

from emberline.sources.feed import RECORD_COLUMNS

RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)


def _has_json_type(member: str, *json_types: str) -> str:
    return f"ifnull(json_type(doc, '{member}'), 'NULL') IN {list(json_types)}"


_INTEGER_TYPES = ("BIGINT", "UBIGINT")

# All lines, with their parsed values and an accepted flag.
LINES_CTE = f"""
lines AS (
    SELECT line_id, received_at,
           try_cast(doc->>'record_id' AS BIGINT) AS record_id,
           try_cast(doc->>'account_id' AS BIGINT) AS account_id,
           try_cast(doc->>'usage_date' AS DATE) AS usage_date,
           doc->>'billing_origin_product' AS billing_origin_product,
           doc->>'sku_name' AS sku_name, doc->>'usage_unit' AS usage_unit,
           try_cast(doc->>'usage_quantity' AS DECIMAL(10,2)) AS usage_quantity,
           ifnull({_has_json_type("record_id", *_INTEGER_TYPES)} AND record_id IS NOT NULL
               AND {_has_json_type("account_id", *_INTEGER_TYPES)} AND account_id IS NOT NULL
               AND usage_date::VARCHAR = (doc->>'usage_date') AND length(usage_date::VARCHAR) = 10
               AND {_has_json_type("sku_name", "VARCHAR")}
               AND {_has_json_type("billing_origin_product", "VARCHAR", "NULL")}
               AND {_has_json_type("usage_unit", "VARCHAR", "NULL")}
               AND ({_has_json_type("usage_quantity", "NULL")} OR usage_quantity IS NOT NULL
                    AND {_has_json_type("usage_quantity", *_INTEGER_TYPES, "DOUBLE")}), false) AS accepted
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM usage_feed))"""

LATEST_LINES_CTE = f"""
latest_lines AS (
    SELECT {RECORD_COLUMNS_SQL} FROM lines WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY received_at DESC, line_id DESC) = 1)"""

PARSED_LINES = f"""
WITH {LINES_CTE}
SELECT line_id, accepted, {RECORD_COLUMNS_SQL} FROM lines WHERE accepted
UNION ALL BY NAME SELECT line_id, accepted FROM lines WHERE NOT accepted"""
