"""Jobs that load usage, prices and contract terms into stored tables.

Each job writes to the store at ``output`` in one atomic commit, so an interrupted run leaves either
the old tables or the new ones. Rerunning on the same input changes no values. If the output is
``<folder>/<table>``, reports run against ``<folder>`` read the loaded usage, prices or terms.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import count_days_inclusive, month_of
from emberline.functions.money import decimals_to_doubles, coalesce_zero, sum_quantity
from emberline.operators.contracts import validate_terms
from emberline.operators.price_list import apply_price_updates
from emberline.session import cached
from emberline.sources import feed
from emberline.sources.store import Store
from emberline.sources.tables import BillingTables
from emberline.terms import CONTRACT_UNIT, PRICE_FIELDS


def contract_terms_validation(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Store valid contracts with their end dates and quarantine invalid ones with their errors."""
    validated = validate_terms(BillingTables(spark, data).read("contract_terms"))
    window_days = count_days_inclusive("contract_start", "contract_end")
    store = Store.at(spark, output, "contract-terms")
    store.replace(
        contract_terms=validated.filter("valid").withColumn("window_days", window_days),
        quarantine=validated.filter("NOT valid").drop("contract_end"),
    )
    return _union_with_quarantine(store, "contract_terms").select(
        "contract_id", "valid", "problems", "contract_end", "window_days"
    )


def usage_table_load(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load raw usage into a table partitioned by usage date and report daily control totals.

    Only partitions present in the input are overwritten. Their totals are computed from the staged
    files and stored as well, so other partitions are neither modified nor scanned.
    """
    store = Store.at(spark, output, "usage-table")
    table = store.table("usage_records", "usage_date")
    totals = store.table("control_totals")
    usage_write = table.replace_partitions(
        BillingTables(spark, data).read("usage_records")
    )
    daily_totals = _compute_control_totals(usage_write.staged_rows())
    if totals.exists:
        daily_totals = daily_totals.unionByName(
            totals.read().join(daily_totals, "usage_date", "left_anti")
        )
    store.commit(usage_write, totals.replace(daily_totals))
    return decimals_to_doubles(totals.read())


def usage_feed_ingest(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Parse the feed, store valid lines, quarantine invalid ones and report each line's status."""
    store = Store.at(spark, output, "feed-ingest")
    with cached(
        feed.parse_feed(BillingTables(spark, data).read("usage_feed"))
    ) as lines:
        store.replace(
            records=feed.get_accepted_records(lines),
            quarantine=feed.get_rejected_lines(lines),
        )
    return _union_with_quarantine(store, "records").select(
        "line_id", F.isnull("reason").alias("accepted"), "reason", *feed.RECORD_COLUMNS
    )


def usage_feed_merge(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest feed line for each record into a stored usage table.

    The first run seeds the table from raw usage. Later runs look up and write only the records
    present in the feed. Each row tracks its source line, so stale lines never overwrite newer data.
    ``outcome`` shows whether this run inserted, updated or kept each record.
    """
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "feed-merge")
    table = store.table("usage_records", partition_by="month", keys=["record_id"])
    quarantine = store.table("quarantine")
    with ExitStack() as stack:
        lines = stack.enter_context(cached(feed.parse_feed(tables.read("usage_feed"))))
        latest = feed.get_latest_records(feed.get_accepted_records(lines))
        rejected = feed.get_rejected_lines(lines)
        if table.exists:
            rejected = rejected.join(quarantine.read(), "line_id", "left_anti")
            existing = stack.enter_context(
                cached(table.matching(feed.get_accepted_records(lines)))
            )
            merged = _upsert(
                existing, feed.filter_newer_records(latest, existing), "right"
            )
        else:
            raw = tables.read("usage_records", *feed.RECORD_COLUMNS)
            merged = _upsert(
                raw.dropDuplicates(["record_id"]).to(latest.schema), latest, "full"
            )
        merged = merged.withColumn("merged_in", F.lit(store.version + 1))
        store.commit(table.upsert(merged), quarantine.append(rejected))
    outcome = F.when(F.col("merged_in") == store.version, F.col("outcome")).otherwise(
        "kept"
    )
    return table.read().select(*feed.RECORD_COLUMNS, outcome.alias("outcome"))


def price_list_merge(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Apply updates to the stored price list, seeding it from the input list on the first run."""
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "price-list")
    table = store.table("list_prices")
    current_prices = table.read() if table.exists else tables.read("list_prices")
    store.commit(
        table.replace(apply_price_updates(current_prices, tables.read("price_updates")))
    )
    return table.read().select(
        "sku_name",
        "price_start_time",
        "price_end_time",
        F.col(PRICE_FIELDS["published"]).alias("list_price_usd"),
        F.col(PRICE_FIELDS["promotional"]).alias("effective_price_usd"),
        "update_id",
    )


def _union_with_quarantine(store: Store, table_name: str) -> DataFrame:
    accepted = store.table(table_name).read()
    rejected = store.table("quarantine").read()
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _compute_control_totals(usage: DataFrame) -> DataFrame:
    billable = F.when(
        F.col("usage_unit") == CONTRACT_UNIT, F.col("usage_quantity")
    ).alias("dbus")
    # Duplicates of a record are identical, so one pre-aggregation serves both distinct counts.
    return (
        usage.groupBy("usage_date", "account_id", "record_id", billable, "ingested_at")
        .count()
        .groupBy("usage_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("records"),
            F.count_distinct("account_id").alias("accounts"),
            coalesce_zero(sum_quantity(F.col("dbus") * F.col("count"))).alias("dbus"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def _upsert(existing: DataFrame, updates: DataFrame, how: str) -> DataFrame:
    """Merge ``updates`` into ``existing`` on ``record_id``, which must be unique on both sides.

    An update overwrites every column of its record, even where the new value is null.
    """
    value_cols = [name for name in feed.RECORD_COLUMNS if name != "record_id"]
    old, new = (
        F.struct(*[f"{side}.{name}" for name in value_cols]) for side in ("old", "new")
    )
    has_update = F.isnotnull("new.record_id")
    outcome = (
        F.when(F.isnull("old.record_id"), "inserted")
        .when(has_update & ~old.eqNullSafe(new), "updated")
        .otherwise("kept")
    )
    merged_cols = [
        F.when(has_update, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in updates.columns
    ]
    return (
        existing.alias("old")
        .join(updates.alias("new"), F.expr("old.record_id = new.record_id"), how)
        .select(*merged_cols, outcome.alias("outcome"))
        .withColumn("month", month_of())
    )
