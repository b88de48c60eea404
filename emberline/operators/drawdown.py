"""Drawdown of an account's daily spend from multiple prepaid contracts.

For non-overlapping contracts, a running sum determines when each is exhausted. With overlapping
contracts, each balance depends on all earlier allocations, which window functions cannot express.
Only those accounts are processed in Python: a task streams their daily events, whose number is
bounded by the date range, and keeps only the open contract balances in memory.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.functions.money import (
    to_money,
    coalesce_zero,
    sum_money,
    sum_money_or_zero,
)
from emberline.operators.contracts import prepaid_amount
from emberline.session import materialize, ship_library

DRAWDOWN_SCHEMA = pa.schema(
    {
        "account_id": pa.int64(),
        "contract_id": pa.int64(),
        "drawn_usd": pa.decimal128(26, 8),
        "exhausted_on": pa.date32(),
    }
)
ROWS_PER_BATCH = 10_000


def compute_drawdown(daily_spend: DataFrame, contracts: DataFrame) -> DataFrame:
    """Allocate each positive ``spend_usd`` to the contracts active that day, earliest expiry first.

    Returns one row per contract, plus one row with a null contract for each account with
    spend that no prepaid balance covers.
    """
    spend_events = daily_spend.where("spend_usd > 0").selectExpr(
        "account_id",
        "unix_date(usage_date) AS day",
        "false AS opens",
        "spend_usd AS amount",
    )
    start_events = contracts.select(
        "account_id",
        F.unix_date("contract_start").alias("day"),
        F.lit(True).alias("opens"),
        prepaid_amount().alias("amount"),
        "contract_id",
        F.unix_date("contract_end").alias("last_day"),
    )
    window = Window.partitionBy("account_id").orderBy("day", "contract_id")
    max_prior_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_accounts = (
        start_events.withColumn("is_shared", max_prior_end >= F.col("day"))
        .where("is_shared")
        .select("account_id", "is_shared")
        .distinct()
    )
    events = start_events.unionByName(spend_events, allowMissingColumns=True)
    events = materialize(
        events.join(overlap_accounts, "account_id", "left"), "draw-events"
    )
    non_overlapping = _draw_down_non_overlapping(events.where(F.isnull("is_shared")))
    return non_overlapping.unionByName(
        _draw_down_with_arrow(events.where(F.col("is_shared")).drop("is_shared"))
    )


def _draw_down_non_overlapping(events: DataFrame) -> DataFrame:
    """Compute drawdown for accounts with at most one active contract on any day."""
    window = Window.partitionBy("account_id").orderBy("day", F.desc("opens"))
    new_contract = F.when(F.col("opens"), F.struct("contract_id", "amount", "last_day"))
    latest_contract = F.last(new_contract, ignorenulls=True).over(window)
    spend = F.when(~F.col("opens"), F.col("amount"))
    cumulative_spend = F.sum(spend).over(
        Window.partitionBy("account_id", "pool").orderBy("day")
    )
    contract_totals = (
        events.withColumn(
            "pool", F.when(latest_contract["last_day"] >= F.col("day"), latest_contract)
        )
        .withColumn("is_empty", cumulative_spend >= F.col("pool.amount"))
        .groupBy("account_id", "pool")
        .agg(
            sum_money_or_zero(spend).alias("asked"),
            F.expr(
                "date_from_unix_date(min(day) FILTER (WHERE is_empty)) AS exhausted_on"
            ),
        )
        .withColumn("drawn_usd", F.least("asked", coalesce_zero("pool.amount")))
    )
    uncovered = contract_totals.groupBy("account_id").agg(
        sum_money(to_money(F.expr("asked - drawn_usd"))).alias("drawn_usd")
    )
    return (
        contract_totals.where("pool IS NOT NULL")
        .select("account_id", "pool.contract_id", "drawn_usd", "exhausted_on")
        .unionByName(uncovered.where("drawn_usd > 0"), allowMissingColumns=True)
    )


def _draw_down_with_arrow(events: DataFrame) -> DataFrame:
    ship_library(events.sparkSession)
    return (
        events.fillna(0, ["contract_id", "last_day"])
        .repartition("account_id")
        .sortWithinPartitions("account_id", "day", F.desc("opens"))
        .mapInArrow(_draw_down_partition, from_arrow_schema(DRAWDOWN_SCHEMA))
    )


@dataclass(order=True)
class _ContractBalance:
    last_day: int
    contract_id: int
    amount: Decimal = field(compare=False)
    drawn: Decimal = field(default=Decimal(0), compare=False)


def _draw_down_account(
    events: Iterable[tuple],
) -> Iterator[tuple[int | None, Decimal, int | None]]:
    """Yield (contract ID, amount drawn, day exhausted) from one account's date-ordered events."""
    balance_heap: list[_ContractBalance] = []
    uncovered = Decimal(0)
    for _, day, is_contract_start, amount, contract_id, last_day in events:
        if is_contract_start:
            heapq.heappush(
                balance_heap, _ContractBalance(last_day, contract_id, amount)
            )
            continue
        while balance_heap and amount:
            balance = balance_heap[0]
            if balance.last_day < day:
                yield heapq.heappop(balance_heap).contract_id, balance.drawn, None
                continue
            allocated = min(amount, balance.amount - balance.drawn)
            balance.drawn += allocated
            amount -= allocated
            if balance.drawn == balance.amount:
                yield heapq.heappop(balance_heap).contract_id, balance.drawn, day
        uncovered += amount
    for open_balance in balance_heap:
        yield open_balance.contract_id, open_balance.drawn, None
    if uncovered:
        yield None, uncovered, None


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Convert a null-free batch to row tuples. Converting via NumPy is many times faster."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def _draw_down_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events = chain.from_iterable(map(_batch_to_tuples, batches))
    drawdowns = (
        (account_id, *drawdown)
        for account_id, account_events in groupby(events, itemgetter(0))
        for drawdown in _draw_down_account(account_events)
    )
    while rows := list(islice(drawdowns, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=DRAWDOWN_SCHEMA)
