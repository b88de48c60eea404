"""Test batch jobs across multiple runs: idempotency, failure recovery and late-arriving data."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from emberline.functions.money import decimals_to_doubles
from emberline.jobs import cycle, incremental, jobs_sql, loads, refresh
from emberline.plans import dashboard, dashboard_sql
from emberline.sources.store import OutputInUseError, Store
from emberline.sources.tables import BillingTables
from emberline.sources.views import default_prefix
from emberline.terms import EXAMPLE_CONTRACT
from tests.billing import (
    add_file,
    make_feed_body,
    parse_date,
    parse_timestamp,
    make_feed_line,
    price,
    usage,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.stops import inject_commit_failure


def test_refresh_replaces_datasets_atomically(spark, tmp_path, messy, output):
    initial_data = write_tables(tmp_path, usage_records=[usage("2025-01-01")])
    refresh.dashboard_refresh(spark, initial_data, output)
    with inject_commit_failure():
        refresh.dashboard_refresh(spark, messy, output)
    view_prefix = default_prefix(Store(spark, output))
    assert values(spark.table(f"{view_prefix}_kpis"), "spent_to_date_usd") == [(1,)]
    assert Store(spark, output).table("kpis").read().first().spent_to_date_usd == 1

    refresh.dashboard_refresh(spark, messy, output)
    store = Store(spark, output)
    for name, query in {
        "kpis": dashboard_sql.KPIS,
        "cum": dashboard_sql.CUM_LONG,
        "monthly": dashboard_sql.MONTHLY,
        "by_sku": dashboard_sql.BY_PRODUCT_GROUP,
        "detail": dashboard_sql.DETAIL_TOP100,
    }.items():
        assert_matches_sql(store.table(name).read(), query, messy)
        view_df = spark.newSession().table(f"{view_prefix}_{name}")
        assert_matches_sql(view_df, query, messy)
        assert all(f"/{name}/" in path for path in view_df.inputFiles())
    for path in (output, f"{output}/kpis"):
        with pytest.raises(AnalysisException):
            spark.read.parquet(path)


def test_billing_cycle_can_be_rerun_after_partial_failure(spark, messy, output):
    for commits_before in (2, 4):
        with inject_commit_failure(commits_before=commits_before):
            cycle.billing_cycle_run(spark, messy, output, views="cycle")
    result_df = cycle.billing_cycle_run(spark, messy, output, views="cycle")
    assert_matches_sql(result_df, jobs_sql.BILLING_CYCLE_RUN, messy)
    assert values(spark.table("cycle_kpis"), "contract_id") == values(
        result_df, "contract_id"
    )


def test_usage_is_stored_unchanged(spark, messy, output):
    loads.usage_table_load(spark, messy, output)
    raw_df = BillingTables(spark, messy).read("usage_records")
    stored_df = Store(spark, output).table("usage_records").read()
    assert (
        stored_df.exceptAll(raw_df).isEmpty() and raw_df.exceptAll(stored_df).isEmpty()
    )


def test_usage_load_overwrites_only_dates_in_input(spark, tmp_path, output):
    first_batch = [usage("2025-01-01", 1), usage("2025-01-02", 2)]
    second_batch = [usage("2025-01-02", 20), usage("2025-01-03", 30)]
    for name, rows in (("first", first_batch), ("second", second_batch)):
        data = write_tables(tmp_path / name, usage_records=rows)
        totals_df = loads.usage_table_load(spark, data, output)
    assert values(totals_df, "dbus") == [(1,), (20,), (30,)]


def test_reports_can_run_on_loaded_tables(spark, tmp_path):
    raw_dir = write_tables(
        tmp_path / "raw",
        usage_records=[usage("2024-12-31"), usage("2025-01-01", 10)],
        price_updates=[
            price(3, update_id=1, published_at=parse_timestamp("2025-02-01"))
        ],
    )
    loaded_dir = tmp_path / "loaded"
    loads.usage_table_load(spark, raw_dir, f"{loaded_dir}/usage_records")
    loads.price_list_merge(spark, raw_dir, f"{loaded_dir}/list_prices")
    priced_df = dashboard.priced_usage(
        spark, str(loaded_dir), replace(EXAMPLE_CONTRACT, discounts={})
    )
    assert values(priced_df, "usage_date", "contract_cost_usd") == [
        (parse_date("2025-01-01"), 30)
    ]


def test_rejected_lines_are_quarantined_unchanged(spark, tmp_path, output):
    # The second line is synthetic, deliberately truncated JSON.
    data = write_tables(
        tmp_path,
        usage_feed=[
            make_feed_line(make_feed_body(1)),
            make_feed_line('{"record_id": 2, "acc'),
        ],
    )
    loads.usage_feed_ingest(spark, data, output)
    quarantine_df = Store(spark, output).table("quarantine").read()
    assert values(quarantine_df, "file_name", "body", "reason") == [
        ("export.jsonl", '{"record_id": 2, "acc', "the body is not one JSON object")
    ]


def test_subsequent_feeds_upsert_into_stored_usage(spark, tmp_path, output):
    data = write_tables(
        tmp_path,
        usage_records=[usage(f"2025-0{n}-01", n, record_id=n) for n in (1, 2, 3)],
        usage_feed=[
            make_feed_line(make_feed_body(3, usage_quantity=30), "2028-02-05"),
            make_feed_line(None),
        ],
    )

    def run_merge():
        return values(
            loads.usage_feed_merge(spark, data, output), "usage_quantity", "outcome"
        )

    assert run_merge() == [(1, "kept"), (2, "kept"), (30, "updated")]
    initial_paths = Store(spark, output).table("usage_records").paths()
    redated = make_feed_body(2, usage_date="2025-05-01", usage_quantity=20)
    stale = make_feed_body(3, usage_quantity=99)
    add_file(
        data,
        "usage_feed",
        [
            make_feed_line(redated),
            make_feed_line(stale),
            make_feed_line(make_feed_body(4, usage_quantity=None)),
        ],
    )
    with inject_commit_failure():
        run_merge()
    assert run_merge() == [
        (None, "inserted"),
        (1, "kept"),
        (20, "updated"),
        (30, "kept"),
    ]
    assert run_merge() == [(None, "kept"), (1, "kept"), (20, "kept"), (30, "kept")]
    store = Store(spark, output)
    assert store.table("usage_records").paths()[: len(initial_paths)] == initial_paths
    assert store.table("quarantine").read().count() == 1


def test_price_list_merge_is_idempotent(spark, messy, output):
    with inject_commit_failure(after_commit=True):
        loads.price_list_merge(spark, messy, output)
    merged_df = loads.price_list_merge(spark, messy, output)
    assert_matches_sql(merged_df, jobs_sql.PRICE_LIST_MERGE, messy)
    assert "pricing" in Store(spark, output).table("list_prices").read().columns


def test_stale_price_update_does_not_overwrite_newer_update(spark, tmp_path, output):
    for amount, published in ((3, "2028-02-05"), (2, "2028-02-03")):
        update = price(
            amount, update_id=10 - amount, published_at=parse_timestamp(published)
        )
        data = write_tables(tmp_path / published, price_updates=[update])
        merged_df = loads.price_list_merge(spark, data, output)
    assert values(merged_df, "list_price_usd", "update_id") == [(3, 7)]


def test_incremental_refresh_is_idempotent_after_failure(spark, messy, output):
    with inject_commit_failure(commits_before=1):
        incremental.incremental_daily_refresh(spark, messy, output)
    with inject_commit_failure(after_commit=True):
        incremental.incremental_daily_refresh(spark, messy, output)
    for _ in range(2):
        daily_df = incremental.incremental_daily_refresh(spark, messy, output)
        assert_matches_sql(daily_df, jobs_sql.INCREMENTAL_DAILY_REFRESH, messy)


def test_late_arriving_row_rewrites_only_its_month_partition(spark, tmp_path, output):
    data = write_tables(
        tmp_path, usage_records=[usage("2025-01-01", 1), usage("2025-02-01", 2)]
    )
    # A cutoff beyond the latest data must not make the next load skip rows ingested before it.
    incremental.load_daily_spend(
        spark, data, output, until=parse_timestamp("2030-01-01")
    )
    february_paths = Store(spark, output).table("daily_spend").paths(["2025-02-01"])
    add_file(
        data,
        "usage_records",
        [usage("2025-01-01", 5, ingested_at=parse_timestamp("2025-04-01"))],
    )
    incremental.load_daily_spend(spark, data, output)

    table = Store(spark, output).table("daily_spend")
    assert values(table.read(), "usage_date", "contract_cost_usd", "last_load") == [
        (parse_date("2025-01-01"), 6, 2),
        (parse_date("2025-02-01"), 2, 1),
    ]
    assert table.paths(["2025-02-01"]) == february_paths


def test_late_arriving_file_is_processed_once_regardless_of_row_age(
    spark, tmp_path, output
):
    first_row = usage("2025-01-05", 10)
    data = write_tables(tmp_path, usage_records=[first_row])
    incremental.incremental_daily_refresh(spark, data, output)
    add_file(
        data,
        "usage_records",
        [first_row, usage("2025-01-05", 20), usage("2025-01-04", 30)],
    )
    for _ in range(2):
        daily_df = incremental.incremental_daily_refresh(spark, data, output)
        assert values(daily_df, "contract_cost_usd", "last_load") == [(30, 1), (40, 1)]
        for file in (tmp_path / "usage_records.parquet").iterdir():
            file.touch()
    assert dashboard.kpis(spark, data).first().spent_to_date_usd == 70


def test_rejects_output_reuse_by_different_job_or_pricing_config(spark, empty, output):
    incremental.load_daily_spend(spark, empty, output)
    incremental.load_daily_spend(
        spark, empty, output, replace(EXAMPLE_CONTRACT, amount_usd=5)
    )
    with pytest.raises(OutputInUseError, match="through 2026-01-01"):
        incremental.load_daily_spend(
            spark, empty, output, replace(EXAMPLE_CONTRACT, years=1)
        )
    with pytest.raises(OutputInUseError, match="holds daily-spend"):
        loads.price_list_merge(spark, empty, output)


def test_backfill_resumes_after_last_completed_month(spark, messy, output):
    with inject_commit_failure(commits_before=2):
        incremental.backfill_priced_months(spark, messy, output)
    completed_paths = Store(spark, output).table("priced_usage").paths()
    assert [path.rpartition("=")[2] for path in completed_paths] == [
        "2025-01-01",
        "2025-02-01",
    ]

    incremental.backfill_priced_months(
        spark, messy, output, today=parse_date("2027-06-30")
    )
    assert max(Store(spark, output).progress["run_by_month"]) == "2027-05-01"

    incremental.backfill_priced_months(
        spark, messy, output, today=parse_date("2028-02-01")
    )
    store = Store(spark, output)
    table = store.table("priced_usage")
    assert table.paths()[:2] == completed_paths
    assert_matches_sql(
        decimals_to_doubles(table.read().drop("month")),
        dashboard_sql.PRICED_USAGE,
        messy,
    )

    incremental.backfill_priced_months(
        spark, messy, output, today=parse_date("2030-01-01")
    )
    assert Store(spark, output).version == store.version
