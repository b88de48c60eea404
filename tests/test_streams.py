"""Tests for streaming jobs across micro-batches and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from emberline.commands import COMMANDS
from emberline.sources.store import Store
from emberline.streaming import alerts, burn, records, revisions, streams_sql
from tests.billing import (
    add_file,
    make_feed_body,
    contract,
    parse_timestamp,
    make_feed_line,
    usage,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.messy import generate_messy_tables
from tests.stops import inject_commit_failure

STREAMED_TABLES = ("usage_records", "usage_feed", "price_updates")


@pytest.mark.parametrize(
    "name", [name for name in COMMANDS if name.startswith("stream_")]
)
def test_out_of_order_batches_and_restarts_do_not_change_result(
    spark, tmp_path, output, name
):
    rows = generate_messy_tables(seed=1)
    data_dir = write_tables(
        tmp_path, **rows | {table: rows[table][0::3] for table in STREAMED_TABLES}
    )

    def append_batch(batch_index):
        for table in STREAMED_TABLES:
            add_file(data_dir, table, rows[table][batch_index::3])

    with inject_commit_failure(after_commit=True):
        COMMANDS[name](spark, data_dir, output)
    append_batch(1)
    with inject_commit_failure():
        COMMANDS[name](spark, data_dir, output)
    append_batch(2)
    result_df = COMMANDS[name](spark, data_dir, output)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), data_dir)


def test_late_record_merges_two_runs_across_month_boundary(spark, tmp_path, output):
    evening_rows = [usage(f"2025-01-31 {hour}:00") for hour in range(18, 23)]
    morning_rows = [usage(f"2025-02-01 0{hour}:00") for hour in range(6)]
    data_dir = write_tables(tmp_path, usage_records=evening_rows + morning_rows)
    assert records.stream_long_runs(spark, data_dir, output).collect() == []

    add_file(
        data_dir, "usage_records", [usage("2025-01-31 23:00", None), evening_rows[0]]
    )
    add_file(data_dir, "usage_records", [usage("2025-02-01", resource_id=2)])
    result_df = records.stream_long_runs(spark, data_dir, output)
    stored_df = Store(spark, output).table("long_runs").read()
    assert values(stored_df) == values(result_df)
    assert values(stored_df) == [
        (
            1,
            1,
            parse_timestamp("2025-01-31 18:00"),
            parse_timestamp("2025-02-01 06:00"),
            12,
            11,
        )
    ]


def test_alert_is_emitted_once_and_persists_after_retraction(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, contract_terms=[contract(1, "2025-01-01", 100)])
    for day, quantity in (("2025-01-01", 50), ("2025-02-01", -30), ("2025-03-01", 65)):
        add_file(data_dir, "usage_records", [usage(day, quantity)])
        alerts_df = alerts.stream_budget_alerts(spark, data_dir, output)
    assert values(alerts_df) == [
        (1, 50, parse_timestamp("2025-01-01 02:00"), 50),
        (1, 80, parse_timestamp("2025-03-01 02:00"), 85),
    ]


def test_daily_total_is_deleted_when_its_only_record_changes_date(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path, usage_feed=[make_feed_line(make_feed_body(1)), make_feed_line("")]
    )
    revisions.stream_feed_to_spend(spark, data_dir, output)
    add_file(
        data_dir,
        "usage_feed",
        [make_feed_line(make_feed_body(1, usage_date="2025-04-01", usage_quantity=7))],
    )
    spend_df = revisions.stream_feed_to_spend(spark, data_dir, output)
    assert values(spend_df) == [(parse_timestamp("2025-04-01").date(), 1, 7)]
    assert Store(spark, output).table("quarantine").read().count() == 1


def test_superseded_line_is_retracted_at_original_price(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, usage_feed=[make_feed_line(make_feed_body(1, usage_quantity=100))]
    )
    revisions.stream_feed_to_spend(spark, data_dir, output)
    add_file(
        data_dir,
        "group_discounts",
        [{"product_group": "BATCH", "discount_pct": Decimal("0.5")}],
    )
    add_file(
        data_dir, "usage_feed", [make_feed_line(make_feed_body(1, usage_quantity=8))]
    )
    assert (
        revisions.stream_feed_to_spend(spark, data_dir, output)
        .first()
        .contract_cost_usd
        == 4
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path, output):
    for table in ("list_prices", "group_discounts"):
        add_file(tmp_path, table, [])
    (tmp_path / "usage_records.parquet").mkdir()
    assert records.stream_priced_usage(spark, str(tmp_path), output).collect() == []


def test_stream_reads_file_with_old_modification_time(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, usage_records=[usage("2025-01-01", 1)])
    records.stream_priced_usage(spark, data_dir, output)
    os.utime(add_file(data_dir, "usage_records", [usage("2025-01-01", 2)]), (1e9, 1e9))
    assert values(records.stream_priced_usage(spark, data_dir, output), "dbus") == [
        (1,),
        (2,),
    ]


def test_polling_stream_ingests_new_files(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, contract_terms=[contract(1, "2025-01-01")])

    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while Store(spark, output).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            burn.stream_contract_balance, spark, data_dir, output, poll_seconds=1
        )
        try:
            wait_for_commit(1)
            add_file(data_dir, "usage_records", [usage("2025-01-01", 40)])
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert values(future.result(), "remaining_usd") == [(960,)]


def test_missing_checkpoint_raises_instead_of_reprocessing(spark, messy, output):
    Store(spark, output).commit(batch=3)
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        burn.stream_sliding_burn(spark, messy, output)
