"""Streams that deduplicate usage records, no matter how late a duplicate arrives."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import SECONDS_PER_HOUR, month_of, utc_day
from emberline.functions.money import QUANTITY_TYPE, decimals_to_doubles, coalesce_zero
from emberline.operators import pricing
from emberline.operators.runs import RESOURCE_KEY, merge_contiguous_runs
from emberline.plans.spend import price_for_contract
from emberline.sources.store import KeyedTable, Store, StoredTable, Write
from emberline.sources.tables import BillingTables
from emberline.streaming.runner import Batch, run_stream
from emberline.terms import EXAMPLE_CONTRACT, Contract

RUN_KEY = ("resource_id", "account_id", "run_start")


def stream_priced_usage(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Price usage as it arrives, and append each record to the priced table exactly once."""
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "priced-stream", contract.pricing_basis)
    table = store.table("priced_usage", partition_by="month")

    def build_writes(batch: Batch) -> Iterator[Write]:
        priced_df = price_for_contract(
            _deduplicate_new_records(batch.rows, table), tables, contract
        )
        yield table.append(
            priced_df.select(
                "record_id", *pricing.PRICED_COLUMNS, "ingested_on", "month"
            )
        )

    usage = pricing.filter_contract_usage(
        tables.usage_stream("record_id", "ingested_at"), contract
    )
    run_stream(usage, store, build_writes, poll_seconds)
    return decimals_to_doubles(
        table.read().drop("list_cost_usd", "ingested_on", "month")
    )


def stream_long_runs(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    hours: int = 12,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Detect resources that ran continuously for at least ``hours`` hours.

    These runs are stored in ``long_runs``. The ``runs`` table also holds shorter runs, since a late
    record can merge them into a long one. Each micro-batch processes only the runs it can affect.
    """
    store = Store.at(spark, output, "long-runs", f"of {hours} hours")
    seen_table = store.table("seen_records", partition_by="month")
    runs_table, long_runs_table = (
        store.table(name, keys=RUN_KEY) for name in ("runs", "long_runs")
    )
    duration_micros = F.unix_micros("run_end") - F.unix_micros("run_start")
    is_long = duration_micros >= hours * SECONDS_PER_HOUR * 10**6

    def build_writes(batch: Batch) -> Iterator[Write]:
        new_records_df = batch.keep(_deduplicate_new_records(batch.rows, seen_table))
        yield seen_table.append(
            new_records_df.select("record_id", "ingested_on", "month")
        )

        intervals_df = new_records_df.selectExpr(
            *RESOURCE_KEY, "run_start", "run_end", "1L AS records", "dbus"
        )
        overlapping_df = (
            _find_overlapping_runs(batch, runs_table, intervals_df)
            if runs_table.exists
            else intervals_df.limit(0)
        )
        merged_df = batch.keep(
            merge_contiguous_runs(intervals_df.unionByName(overlapping_df))
        )
        yield runs_table.upsert(merged_df, removed=overlapping_df)
        yield long_runs_table.upsert(
            merged_df.filter(is_long), removed=overlapping_df.filter(is_long)
        )

    run_stream(
        _read_metered_stream(BillingTables(spark, data)),
        store,
        build_writes,
        poll_seconds,
    )
    return decimals_to_doubles(long_runs_table.read())


def _find_overlapping_runs(
    batch: Batch, runs_table: KeyedTable, intervals_df: DataFrame
) -> DataFrame:
    """Return stored runs that overlap or adjoin the full span of their resource's new intervals."""
    spans_df = batch.keep(
        intervals_df.groupBy(*RESOURCE_KEY).agg(
            F.min("run_start").alias("span_start"), F.max("run_end").alias("span_end")
        )
    )
    (min_start_micros,) = spans_df.agg(F.unix_micros(F.min("span_start"))).first()
    return batch.keep(
        runs_table.matching(spans_df, *RUN_KEY[:2])
        .filter(F.col("run_end") >= F.timestamp_micros(F.lit(min_start_micros)))
        .join(spans_df, list(RESOURCE_KEY))
        .filter("run_end >= span_start AND run_start <= span_end")
        .drop("span_start", "span_end")
    )


def _read_metered_stream(tables: BillingTables) -> DataFrame:
    """Stream original, billable usage records that have a resource ID and a positive duration."""
    passthrough_columns = ("record_id", *RESOURCE_KEY, "usage_date", "ingested_at")
    usage = tables.usage_stream(
        *passthrough_columns, "usage_start_time", "usage_end_time", "record_type"
    )
    return (
        pricing.filter_billable_usage(usage)
        .filter("record_type = 'ORIGINAL' AND resource_id IS NOT NULL")
        .filter("usage_end_time > usage_start_time")
        .select(
            *passthrough_columns,
            F.col("usage_start_time").alias("run_start"),
            F.col("usage_end_time").alias("run_end"),
            coalesce_zero("dbus").cast(QUANTITY_TYPE).alias("dbus"),
        )
    )


def _deduplicate_new_records(usage: DataFrame, seen_table: StoredTable) -> DataFrame:
    """Return distinct records not yet in ``seen_table``, adding ``month`` and ``ingested_on``.

    A duplicate matches its original in every column, including ingestion time. The anti-join
    therefore only needs rows with the same ingestion dates, and data skipping prunes the rest.
    """
    records_df = usage.withColumns(
        {"month": month_of(), "ingested_on": utc_day("ingested_at")}
    )
    distinct_df = records_df.drop("ingested_at").distinct()
    if not seen_table.exists:
        return distinct_df
    months, ingestion_dates = records_df.agg(
        F.collect_set("month"), F.collect_set("ingested_on")
    ).first()
    seen_df = seen_table.read([str(month) for month in months]).filter(
        F.col("ingested_on").isin(ingestion_dates)
    )
    return distinct_df.join(seen_df, "record_id", "left_anti")
