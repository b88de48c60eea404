"""Factories for small billing tables. Rows have defaults, so tests set only relevant fields."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from emberline.sources.schemas import SCHEMAS

Record = dict[str, Any]

_ids = itertools.count(1_000_001)


def parse_date(text: str | date) -> date:
    return date.fromisoformat(str(text))


def parse_timestamp(text: str | date) -> datetime:
    return datetime.fromisoformat(str(text)).replace(tzinfo=UTC)


def to_decimal(number: float | str | None) -> Decimal | None:
    return None if number is None else Decimal(str(number))


def usage(on: str | date, quantity: float | None = 1, **columns: Any) -> Record:
    """Build a one-hour usage record starting at ``on``, which is a date or a timestamp."""
    start = parse_timestamp(on)
    return {
        "record_id": next(_ids),
        "account_id": 1,
        "workspace_id": 1,
        "resource_id": 1,
        "usage_date": start.date(),
        "usage_start_time": start,
        "usage_end_time": start + timedelta(hours=1),
        "billing_origin_product": columns.pop("group", "BATCH"),
        "sku_name": "NODE",
        "usage_unit": "DBU",
        "usage_quantity": to_decimal(quantity),
        "record_type": "ORIGINAL",
        "custom_tags": None,
        "ingested_at": start + timedelta(hours=2),
    } | columns


def price(
    amount: float | None = 1,
    start: str | date = "2020-01-01",
    end: str | date | None = None,
    promotional: float | None = None,
    **columns: Any,
) -> Record:
    effective_list = (
        None if promotional is None else {"default": to_decimal(promotional)}
    )
    return {
        "sku_name": "NODE",
        "price_start_time": parse_timestamp(start),
        "price_end_time": end and parse_timestamp(end),
        "pricing": {"default": to_decimal(amount), "effective_list": effective_list},
    } | columns


def contract(
    contract_id: int,
    start: str | date | None,
    amount: float | None = 1000,
    **columns: Any,
) -> Record:
    return {
        "contract_id": contract_id,
        "account_id": 1,
        "contract_start": start and parse_date(start),
        "contract_years": 1,
        "contract_amount_usd": amount,
        "expected_annual_dbu_usd": 1000,
    } | columns


def make_feed_body(record_id: Any, **fields: Any) -> str:
    record = {
        "record_id": record_id,
        "account_id": 1,
        "usage_date": "2025-03-01",
        "billing_origin_product": "BATCH",
        "sku_name": "NODE",
        "usage_unit": "DBU",
        "usage_quantity": 1,
    }
    return json.dumps(record | fields)


def make_feed_line(
    text: str | None, received: str = "2028-02-03", **columns: Any
) -> Record:
    return {
        "line_id": next(_ids),
        "file_name": "export.jsonl",
        "received_at": parse_timestamp(received),
        "body": text,
    } | columns


def write_tables(data_dir: Path, **rows_by_table: list[Record]) -> str:
    """Write all billing tables. Omitted tables are empty, except for a default $1 list price."""
    rows_by_table = {"list_prices": [price()]} | rows_by_table
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: list[Record]) -> Path:
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), file_path
    )
    return file_path


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
