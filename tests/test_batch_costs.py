"""Test that incremental processing cost scales with batch size rather than history size."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberline.commands import COMMANDS
from emberline.sources.store import Store
from tests.billing import (
    add_file,
    make_feed_body,
    contract,
    parse_timestamp,
    make_feed_line,
    usage,
    write_tables,
)

NUM_ACCOUNTS = 300


def count_stored_rows(output):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(output).rglob("part-*.parquet")
    )


def collect_plan_metric(df, node_pattern, metric_name):
    """Execute the DataFrame and return the metric's value for each matching physical plan node."""

    def walk(node):
        if re.match(node_pattern, node.nodeName()):
            yield node.metrics().apply(metric_name).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for n in range(node.children().size()):
            yield from walk(node.children().apply(n))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.fixture
def history(tmp_path):
    """Write one contract and ten separate hours of usage per account. Only account 0 overspends."""
    start_times = [
        parse_timestamp("2025-01-30") + timedelta(hours=9 * n) for n in range(10)
    ]
    return write_tables(
        tmp_path / "history",
        usage_records=[
            usage(start, account_id=n, resource_id=n)
            for n in range(NUM_ACCOUNTS)
            for start in start_times
        ],
        usage_feed=[
            make_feed_line(make_feed_body(n)) for n in range(10 * NUM_ACCOUNTS)
        ],
        contract_terms=[
            contract(n, "2025-01-01", 15 if n else 5, account_id=n)
            for n in range(NUM_ACCOUNTS)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "usage_feed_merge",
        "stream_feed_to_spend",
        "stream_budget_alerts",
        "stream_contract_balance",
        "stream_sliding_burn",
        "stream_long_runs",
    ],
)
def test_single_late_record_has_bounded_write_amplification(
    spark, history, output, name
):
    COMMANDS[name](spark, history, output)
    initial_count = count_stored_rows(output)
    add_file(history, "usage_records", [usage("2025-01-29 23:00")])
    add_file(
        history, "usage_feed", [make_feed_line(make_feed_body(5, usage_quantity=7))]
    )
    COMMANDS[name](spark, history, output)
    assert (
        initial_count >= NUM_ACCOUNTS
        and 0 < count_stored_rows(output) - initial_count <= 5
    )


def test_key_lookup_scans_small_fraction_of_large_table(spark, output):
    store = Store(spark, output)
    table = store.table("records", keys=["id"])
    store.commit(
        table.upsert(
            spark.range(1_000_000, numPartitions=2).selectExpr("id", "id % 7 AS n")
        )
    )
    matched_df = table.matching(spark.range(1, 4).selectExpr("id * 300000 AS id"))
    assert (
        sum(collect_plan_metric(matched_df, "Scan parquet", "numOutputRows")) <= 100_000
    )
    assert matched_df.count() == 3


def test_usage_load_does_not_read_previously_loaded_days(
    spark, history, tmp_path, output
):
    COMMANDS["usage_table_load"](spark, history, output)
    for directory in Store(spark, output).table("usage_records").paths():
        for file in Path(directory).glob("part-*"):
            file.write_bytes(b"made unreadable for the test")
    next_batch_dir = write_tables(
        tmp_path / "later", usage_records=[usage("2025-03-01")]
    )
    daily_totals = COMMANDS["usage_table_load"](spark, next_batch_dir, output).collect()
    assert sum(row.row_count for row in daily_totals) == 10 * NUM_ACCOUNTS + 1
