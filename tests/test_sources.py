from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberline.plans import dashboard, dashboard_sql, estimates
from emberline.sources.feed import parse_feed
from emberline.sources.schemas import SchemaMismatchError
from emberline.sources.store import Store
from emberline.sources.tables import BillingTables
from tests.billing import (
    make_feed_body,
    parse_date,
    make_feed_line,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql


def make_body_with_members(members_json):
    return f"{make_feed_body(1)[:-1]}, {members_json}}}"


def make_body_with_quantity(quantity_json):
    return make_feed_body(1).replace(
        '"usage_quantity": 1', f'"usage_quantity": {quantity_json}'
    )


# Synthetic malformed export lines, each with the substring expected in its rejection reason.
REJECTED_CASES = [
    (None, "JSON object"),
    ("", "JSON object"),
    ("null", "JSON object"),
    (f"[{make_feed_body(1)}]", "JSON object"),
    (make_feed_body(1)[:-1], "JSON object"),
    (make_feed_body(1) + " x", "JSON object"),
    (make_feed_body(1) + make_feed_body(2), "JSON object"),
    (make_feed_body(1) + "," + make_feed_body(2), "JSON object"),
    (make_feed_body(1) + ",0]", "JSON object"),
    (make_feed_body(1).replace('"', "'"), "JSON object"),
    (make_feed_body(1, usage_quantity=float("nan")), "JSON object"),
    ("{}", "sku_name is missing"),
    (make_feed_body(None), "record_id is missing"),
    (make_feed_body(1).replace("record_id", "RECORD_ID"), "record_id is missing"),
    (make_feed_body("1"), "record_id"),
    (make_feed_body(1.5), "record_id"),
    (make_feed_body(True), "record_id"),
    (make_feed_body(2**63), "record_id"),
    (make_feed_body(1, sku_name=7), "sku_name"),
    (make_feed_body(1, usage_unit=["DBU"]), "usage_unit"),
    (make_feed_body(1, usage_date="2025-02-29"), "usage_date"),
    (make_feed_body(1, usage_date="2025-3-1"), "usage_date"),
    (make_feed_body(1, usage_date="2025-03-01T00:00"), "usage_date"),
    (make_feed_body(1, usage_date="2025-03-01\n"), "usage_date"),
    (make_feed_body(1, usage_quantity="12"), "usage_quantity"),
    (make_feed_body(1, usage_quantity=99999999.995), "usage_quantity"),
    (make_feed_body(1, usage_quantity=1e300), "usage_quantity"),
    (make_body_with_quantity("1e999999999"), "usage_quantity"),
    (make_body_with_quantity("9" * 1100), "usage_quantity"),
    (make_body_with_members('"record_id": 2'), "JSON object"),
    (make_body_with_members('"note": 1 2'), "JSON object"),
    *[
        (make_body_with_members(f'"note": {malformed}'), "JSON object")
        for malformed in (
            "[1,]",
            "[1}",
            "01",
            '{"a" 1}',
            "{1: 2}",
            '"\\x"',
            "v",
            "",
            "[" * 2000,
        )
    ],
]

# Valid edge-case lines, each with its expected parsed quantity.
ACCEPTED_CASES = [
    (f" \n\t{make_feed_body(-(2**63))}\r\n", "1"),
    (make_feed_body(2**63 - 1, usage_quantity=1.005), "1.01"),
    (make_feed_body(1, usage_quantity=-0.125), "-0.13"),
    (make_feed_body(1, usage_quantity=99999999.994), "99999999.99"),
    (make_feed_body(1, usage_quantity=1e-30), "0"),
    (make_body_with_quantity("2.5E2"), "250"),
    (make_feed_body(1, usage_quantity=None, usage_unit=None), None),
    (make_feed_body(1, note={"record_id": "nested", "text": "x" * 100_000}), "1"),
    (make_feed_body(1, usage_date="1500-02-28"), "1"),
    (
        make_body_with_members(
            '"note": 1, "note": {"a": [], "a": {"usage_quantity": 5}}'
        ),
        "1",
    ),
    (
        make_body_with_members('"note": 1, "note": "\\"}"').replace(
            "sku_name", "sku\\u005fname"
        ),
        "1",
    ),
    (make_body_with_members(f'"note": {"7" * 1100}'), "1"),
    (make_body_with_members(f'"note": {"[" * 2000}{"]" * 2000}'), "1"),
    (make_body_with_quantity("1.004" + "9" * 40), "1.00"),
    (make_body_with_quantity("-1004" + "9" * 1100 + "e-1103"), "-1.00"),
    (make_body_with_quantity("1005e-3"), "1.01"),
    (make_body_with_quantity("1e-999999999"), "0"),
]


def parse_bodies(spark, directory, bodies):
    data_dir = write_tables(
        directory, usage_feed=[make_feed_line(body) for body in bodies]
    )
    return (
        parse_feed(BillingTables(spark, data_dir).read("usage_feed"))
        .orderBy("line_id")
        .collect()
    )


def test_malformed_lines_are_rejected_with_reason(spark, tmp_path):
    rows = parse_bodies(spark, tmp_path, [body for body, _ in REJECTED_CASES])
    for row, (body, expected_reason) in zip(rows, REJECTED_CASES, strict=True):
        assert not row.accepted and expected_reason in row.reason, body
        assert row.record_id is row.sku_name is None


def test_valid_lines_are_accepted(spark, tmp_path):
    rows = parse_bodies(spark, tmp_path, [body for body, _ in ACCEPTED_CASES])
    assert [(row.reason, row.usage_quantity) for row in rows] == [
        (None, quantity and Decimal(quantity)) for _, quantity in ACCEPTED_CASES
    ]


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, sample, tmp_path):
    prices_df = BillingTables(spark, sample).read("list_prices")
    invalid_df = prices_df.drop("sku_name").withColumns(
        {
            "price_end_time": F.col("price_end_time").cast("string"),
            "pricing": F.col("pricing").dropFields("default"),
        }
    )
    invalid_df.write.parquet(str(tmp_path / "list_prices.parquet"))
    for read in (BillingTables.read, BillingTables.stream):
        with pytest.raises(SchemaMismatchError) as exc_info:
            read(BillingTables(spark, tmp_path), "list_prices")
        assert str(exc_info.value) == (
            "Table list_prices: column sku_name is missing; "
            "column price_end_time is string, not timestamp; column pricing.default is missing"
        )


def test_reads_tables_from_catalog(spark, messy):
    for table in ("usage_records", "list_prices", "group_discounts"):
        BillingTables(spark, messy).read(table).createOrReplaceGlobalTempView(table)
    monthly_df = dashboard.monthly(spark, "catalog:global_temp")
    assert_matches_sql(monthly_df, dashboard_sql.MONTHLY, messy)
    estimate_dfs = [
        estimates.sampled_spend_estimate(spark, source)
        for source in ("catalog:global_temp", messy)
    ]
    assert values(estimate_dfs[0]) == values(estimate_dfs[1])


def create_monthly_df(spark, **amounts):
    rows = ", ".join(
        f"(DATE '2025-{month[1:]}-01', {amount})" for month, amount in amounts.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(month, amount)")


def test_partitions_are_replaced_appended_and_cleared(spark, output):
    store = Store(spark, output)
    table = store.table("spend", partition_by="month")
    store.commit(
        table.replace(create_monthly_df(spark, m01=1, m02=2, m03=3)), step="first"
    )
    snapshot_df = table.read()
    store.commit(
        table.replace_partitions(
            create_monthly_df(spark, m02=20), cleared=["2025-03-01"]
        )
    )
    store.commit(table.append(create_monthly_df(spark, m01=10)))

    reopened = Store(spark, output)
    assert reopened.progress == {"step": "first"}
    assert values(reopened.table("spend").read(), "amount") == [(1,), (10,), (20,)]
    assert values(reopened.table("spend").read(["2025-02-01"])) == [
        (parse_date("2025-02-01"), 20)
    ]
    assert values(snapshot_df, "amount") == [(1,), (2,), (3,)]
    assert [Path(path).name for path in reopened.table("spend").superseded()] == [
        "month=2025-02-01",
        "month=2025-03-01",
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, output):
    store = Store(spark, output)
    partitioned = store.table("monthly", partition_by="month")
    unpartitioned = store.table("plain")
    for batch_df in (
        create_monthly_df(spark, m01=1, m02=2),
        create_monthly_df(spark, m02=3),
    ):
        store.commit(
            partitioned.append(batch_df), unpartitioned.append(batch_df), batch=7
        )
    january_paths = partitioned.paths(["2025-01-01"])

    Store(spark, output).compact()
    store = Store(spark, output)
    assert store.progress == {"batch": 7}
    assert store.table("monthly").paths(["2025-01-01"]) == january_paths
    for name, expected_path_count in (("monthly", 2), ("plain", 1)):
        assert len(store.table(name).paths()) == expected_path_count
        assert values(store.table(name).read(), "amount") == [(1,), (2,), (3,)]


def test_commit_is_atomic_when_one_write_fails(spark, output):
    store = Store(spark, output)
    store.replace(good=create_monthly_df(spark, m01=1))
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            good=create_monthly_df(spark, m01=2),
            bad=spark.range(1).selectExpr("int(raise_error('disk full')) AS amount"),
        )
    reopened = Store(spark, output)
    assert values(reopened.table("good").read(), "amount") == [(1,)]
    assert not reopened.table("bad").exists


def test_concurrent_writer_is_rejected(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.replace(spend=create_monthly_df(spark, m01=1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spend=create_monthly_df(spark, m01=2))
    assert values(Store(spark, output).table("spend").read(), "amount") == [(1,)]


def test_appends_and_upserts_are_compacted_automatically(spark, output):
    store = Store(spark, output)
    log, keyed, tiny = store.table("log"), *(
        store.table(n, keys=["id"]) for n in ("keyed", "tiny")
    )
    base_df = spark.range(20_000).withColumn("value", F.hash("id"))
    store.commit(
        log.append(base_df.limit(0)),
        keyed.upsert(base_df),
        tiny.upsert(base_df.limit(0)),
    )
    for n in range(9):
        batch_df = spark.range(n, n + 2).withColumn("value", F.lit(n))
        deletes_df = spark.range(n - 1, n + 1)
        store.commit(
            log.append(batch_df),
            keyed.upsert(batch_df, deletes_df),
            tiny.upsert(batch_df, deletes_df),
        )

    assert [len(table.paths()) for table in (log, keyed, tiny)] == [3, 3, 2]
    assert log.read().count() == 18
    reopened = Store(spark, output).table("keyed")
    assert (
        values(reopened.matching(spark.range(10)))
        == values(tiny.read())
        == [(8, 8), (9, 8)]
    )
    assert reopened.read().count() == 20_000 - 8
