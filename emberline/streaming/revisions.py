"""Streams that restate earlier costs when records are re-sent or price updates arrive late."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import month_of
from emberline.functions.money import decimals_to_doubles
from emberline.operators import pricing
from emberline.operators.price_list import apply_price_updates
from emberline.plans.spend import price_contract_usage, price_for_contract
from emberline.sources import feed
from emberline.sources.store import Store, Write
from emberline.sources.tables import BillingTables
from emberline.sources.totals import upsert_totals, merge_totals
from emberline.streaming.runner import Batch, run_stream
from emberline.terms import EXAMPLE_CONTRACT, Contract

CHARGE_COLUMNS = ["priced_rows", "contract_cost_usd"]


def stream_feed_to_spend(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate the raw export stream into daily spend; a re-sent record replaces its old cost.

    The latest version of each record is stored with the cost it added to the daily total. When a
    newer version supersedes it, exactly that stored cost is reversed.
    """
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "feed-spend", contract.pricing_basis)
    latest_table = store.table("latest_lines", keys=["record_id"])
    spend_table = store.table("daily_spend")

    def build_writes(batch: Batch) -> Iterator[Write]:
        parsed_df = batch.keep(feed.parse_feed(batch.rows))
        yield store.table("quarantine").append(feed.get_rejected_lines(parsed_df))

        latest_df = feed.get_latest_records(feed.get_accepted_records(parsed_df))
        upserts_df = deltas_df = batch.keep(
            _compute_line_charges(latest_df, tables, contract)
        )
        if latest_table.exists:
            existing_df = batch.keep(latest_table.matching(upserts_df))
            upserts_df = feed.filter_newer_records(upserts_df, existing_df)
            reversals_df = existing_df.join(
                upserts_df, "record_id", "semi"
            ).withColumns({name: -F.col(name) for name in CHARGE_COLUMNS})
            deltas_df = upserts_df.unionByName(reversals_df)
        yield latest_table.upsert(upserts_df)

        spend_df = pricing.aggregate_count_and_cost(deltas_df, "usage_date")
        if spend_table.exists:
            spend_df = merge_totals(spend_table.read(), spend_df, ["usage_date"])
        yield spend_table.replace(spend_df.filter("priced_rows > 0"))

    run_stream(tables.stream("usage_feed"), store, build_writes, poll_seconds)
    return decimals_to_doubles(spend_table.read())


def stream_late_price_repricing(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain spend per SKU as usage and price updates arrive in any order.

    Usage is stored unpriced, aggregated by day, product group and SKU. That table is bounded by
    days times catalogue size, so each micro-batch can reprice all of it with the latest price list.
    """
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "repricing", contract.pricing_basis)
    totals_table = store.table("usage_totals", partition_by="month")
    prices_table = store.table("list_prices")
    spend_table = store.table("spend")
    usage = pricing.filter_contract_usage(tables.usage_stream(), contract)
    updates_df = tables.stream("price_updates").select(F.struct("*").alias("update"))

    def build_writes(batch: Batch) -> Iterator[Write]:
        # Carry price updates through as a grouping key so the batch is read only once.
        aggregated_df = batch.keep(
            pricing.aggregate_usage(batch.rows, "product_group", "update")
        )
        prices_df = (
            prices_table.read() if prices_table.exists else tables.read("list_prices")
        )
        revised_prices_df = apply_price_updates(
            prices_df, aggregated_df.filter("update IS NOT NULL").select("update.*")
        )
        yield prices_table.replace(revised_prices_df)

        totals_df = (
            aggregated_df.filter("update IS NULL")
            .drop("update")
            .withColumn("month", month_of())
        )
        keys = ["month", "usage_date", "product_group", "sku_name"]
        yield upsert_totals(totals_table, totals_df, keys)

        if totals_table.exists:
            totals_df = totals_df.unionByName(totals_table.read())
        priced_df = pricing.with_row_weights(
            price_for_contract(totals_df, tables, contract, revised_prices_df)
        )
        yield spend_table.replace(
            pricing.aggregate_count_and_cost(priced_df, "sku_name")
        )

    # Union the inputs so they share one checkpoint and one commit per micro-batch.
    run_stream(
        usage.unionByName(updates_df, allowMissingColumns=True),
        store,
        build_writes,
        poll_seconds,
    )
    return decimals_to_doubles(spend_table.read())


def _compute_line_charges(
    records: DataFrame, tables: BillingTables, contract: Contract
) -> DataFrame:
    """Compute each line's contribution to daily spend.

    Lines with no charge are retained because they still supersede earlier versions.
    """
    priced_df = price_contract_usage(records, tables, contract).withColumn(
        "priced_rows", F.lit(1)
    )
    return (
        records.select("record_id", "usage_date", *feed.LINE_ORDER)
        .join(
            pricing.aggregate_count_and_cost(priced_df, "record_id"),
            "record_id",
            "left",
        )
        .fillna(0, CHARGE_COLUMNS)
    )
