"""Resumable incremental load and backfill jobs.

Progress is committed atomically with each batch's rows, so every batch is applied exactly once,
no matter how often the job is restarted.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import (
    SECONDS_PER_DAY,
    month_of,
    months_in_range,
    time_bucket,
)
from emberline.functions.money import decimals_to_doubles, sum_money_or_zero
from emberline.operators import pricing
from emberline.operators.lookups import compute_covering_ranges, in_ranges
from emberline.plans.spend import build_contract_rollup, price_contract_usage
from emberline.session import cached, map_concurrently, new_scratch_path
from emberline.sources.store import Store, StoredTable, Write
from emberline.sources.tables import BillingTables
from emberline.sources.totals import upsert_totals, merge_totals
from emberline.terms import EXAMPLE_CONTRACT, EXAMPLE_TODAY, Contract

logger = logging.getLogger(__name__)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_DAY = SECONDS_PER_DAY * 10**6

# Number of months a backfill processes concurrently. Each month is still committed separately.
MONTHS_IN_FLIGHT = 4

# Default cutoffs for the jobs below, chosen to match the example contract.
EXAMPLE_LOAD_ENDS = (
    datetime(2027, 7, 1, tzinfo=UTC),
    datetime(2027, 10, 1, tzinfo=UTC),
)
EXAMPLE_BACKFILL_PAUSE = date(2026, 1, 1)

_DAY_KEY = ["month", "usage_date", "product_group"]


def load_daily_spend(
    spark: SparkSession,
    data: str,
    output: str,
    contract: Contract = EXAMPLE_CONTRACT,
    until: datetime | None = None,
) -> None:
    """Add usage that has arrived since the last load to the daily spend table.

    After the load, the table covers all rows with ``ingested_at`` before ``until`` or the previous
    high-water mark, whichever is later. If ``until`` is omitted, it covers all rows. Late-arriving
    rows are counted exactly once, regardless of the delay. Loads are numbered sequentially.
    """
    store = Store.at(spark, output, "daily-spend", contract.pricing_basis)
    _load_increment(
        BillingTables(spark, data), store, contract, until, F.lit(store.version + 1)
    )


def incremental_daily_refresh(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
    load_ends: Sequence[datetime] = EXAMPLE_LOAD_ENDS,
) -> DataFrame:
    """Refresh the daily spend table with one load per cutoff and a final load for remaining rows.

    Each row is attributed to the load whose time range contains its ``ingested_at``.
    """
    store = Store.at(spark, output, "daily-spend", contract.pricing_basis)
    cutoff_flags = [
        (F.col("ingested_at") >= _micros_to_timestamp(_to_epoch_micros(end))).cast(
            "int"
        )
        for end in load_ends
    ]
    for until in [*load_ends, None]:
        _load_increment(
            BillingTables(spark, data),
            store,
            contract,
            until,
            sum(cutoff_flags, F.lit(1)),
        )
    return decimals_to_doubles(store.table("daily_spend").read().drop("month"))


def backfill_priced_months(
    spark: SparkSession,
    data: str,
    output: str,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
) -> None:
    """Backfill priced usage for missing contract months that ended before ``today``.

    Each month is committed as soon as it is written. A partial write from an interrupted run is
    never committed, so that month is rewritten on the next run.
    """
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "backfill", contract.pricing_basis)
    table = store.table("priced_usage", partition_by="month")
    run_by_month = store.progress.get("run_by_month", {})
    run_number = max(run_by_month.values(), default=0) + 1
    months = months_in_range(contract.start, contract.end)
    elapsed_months = [month for month in months if month < today.replace(day=1)]
    missing_months = [
        month for month in elapsed_months if str(month) not in run_by_month
    ]
    logger.info(
        "%d of %d months are to be written to %s",
        len(missing_months),
        len(months),
        output,
    )

    priced = price_contract_usage(tables.usage(), tables, contract)
    priced = priced.select(*pricing.PRICED_COLUMNS, month_of())

    def stage_month(month: date) -> Write:
        in_month = F.col("usage_date").between(month, F.last_day(F.lit(month)))
        write = table.replace_partitions(priced.filter(in_month))
        write.stage()
        return write

    with map_concurrently(
        spark, stage_month, missing_months, MONTHS_IN_FLIGHT
    ) as writes:
        for month, write in zip(missing_months, writes, strict=True):
            run_by_month = run_by_month | {str(month): run_number}
            store.commit(write, run_by_month=run_by_month)


def priced_usage_backfill(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
    pause_at: date = EXAMPLE_BACKFILL_PAUSE,
) -> DataFrame:
    """Backfill a completed contract in two runs and report row count, cost and run per month."""
    output = output or new_scratch_path(spark, "backfill")
    backfill_priced_months(spark, data, output, contract, today=pause_at)
    backfill_priced_months(spark, data, output, contract, today=date.max)

    store = Store(spark, output)
    runs = store.progress["run_by_month"]
    run_lookup = F.map_from_arrays(F.lit(list(runs)), F.lit(list(runs.values())))
    usage_by_month = store.table("priced_usage").read().groupBy("month")
    report = usage_by_month.agg(
        F.count("*").alias("priced_rows"),
        sum_money_or_zero("contract_cost_usd").alias("contract_cost_usd"),
    )
    return decimals_to_doubles(
        report.withColumn("written_by_run", run_lookup[F.col("month").cast("string")])
    )


def _load_increment(
    tables: BillingTables,
    store: Store,
    contract: Contract,
    until: datetime | None,
    number: Column,
) -> None:
    """Re-aggregate the ingestion days that may have new rows and upsert the deltas.

    A ledger tracks the totals already counted per ingestion day, so reprocessing a row is
    idempotent, even if its file was rewritten. Only month partitions with deltas are rewritten.
    """
    table = store.table("daily_spend", partition_by="month")
    ledger = store.table("counted_arrivals")
    seen_files = store.table("seen_files")
    usage = tables.usage("ingested_at")
    ingested_at = F.col("ingested_at")
    arrival_day = time_bucket(ingested_at, SECONDS_PER_DAY).alias("arrival_day")
    start = store.progress.get("loaded_before_micros", _to_epoch_micros(datetime.min))
    end = max(start, _to_epoch_micros(until or datetime.max))

    # Change detection needs file metadata, so other sources are re-aggregated in full.
    day_ranges, writes = [
        (_to_epoch_micros(datetime.min) // MICROS_PER_DAY, end // MICROS_PER_DAY)
    ], []
    if tables.is_plain_files("usage_records"):
        day_ranges, new_files = [
            (start // MICROS_PER_DAY, end // MICROS_PER_DAY)
        ], _find_changed_files(usage, seen_files)
        writes.append(seen_files.append(new_files))
        if table.exists and (paths := [file.path for file in new_files.collect()]):
            new_rows = tables.spark.read.schema(usage.schema).parquet(*paths)
            day_ranges += compute_covering_ranges(
                new_rows.select(arrival_day), "arrival_day"
            )

    timestamp_ranges = [
        (
            _micros_to_timestamp(first * MICROS_PER_DAY),
            _micros_to_timestamp((last + 1) * MICROS_PER_DAY - 1),
        )
        for first, last in day_ranges
    ]
    batch = usage.filter(
        in_ranges(ingested_at, timestamp_ranges)
        & (ingested_at < _micros_to_timestamp(end))
    )
    spend = build_contract_rollup(
        batch, tables, contract, arrival_day, number.alias("last_load")
    )
    deltas = pricing.aggregate_count_and_cost(
        spend, month_of(), *_DAY_KEY[1:], "arrival_day", "last_load"
    )
    if ledger.exists:
        counted = ledger.read().filter(in_ranges(F.col("arrival_day"), day_ranges))
        reversals = counted.withColumns(
            {c: -F.col(c) for c in ("priced_rows", "contract_cost_usd")}
        )
        deltas = merge_totals(
            deltas, reversals, [*_DAY_KEY, "arrival_day"], greatest=["last_load"]
        )
    with cached(deltas.filter("priced_rows != 0")) as deltas:
        daily_deltas = deltas.groupBy(_DAY_KEY).agg(
            F.sum("priced_rows").alias("priced_rows"),
            pricing.total_cost().alias("contract_cost_usd"),
            F.max("last_load").alias("last_load"),
        )
        upsert = upsert_totals(table, daily_deltas, _DAY_KEY, greatest=["last_load"])
        store.commit(upsert, ledger.append(deltas), *writes, loaded_before_micros=end)


def _find_changed_files(usage: DataFrame, seen_files: StoredTable) -> DataFrame:
    """List the new or modified input files of ``usage`` without opening them."""
    listing = usage.sparkSession.read.format("binaryFile").load(
        [*map(unquote, usage.inputFiles())]
    )
    listing = listing.select("path", "modificationTime", "length")
    return listing.subtract(seen_files.read()) if seen_files.exists else listing


def _micros_to_timestamp(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _to_epoch_micros(dt: datetime) -> int:
    """Convert to microseconds since the Unix epoch, treating naive datetimes as UTC."""
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH) // timedelta(microseconds=1)
