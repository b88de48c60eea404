"""Alerts raised when contract spend reaches percentage thresholds of the prepaid amount."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import month_of, utc_day
from emberline.functions.money import decimals_to_doubles
from emberline.operators.lookups import prefilter_by_key_hash
from emberline.operators.pricing import total_cost
from emberline.operators.running import block_bounds, running_cost, time_block
from emberline.plans.spend import read_valid_contracts, price_portfolio_usage
from emberline.sources.store import Store, Write
from emberline.sources.tables import BillingTables
from emberline.streaming.runner import Batch, run_stream

THRESHOLDS_PCT = (50, 80, 100)
ALERT_KEY = ["contract_id", "threshold_pct"]


def stream_budget_alerts(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Raise one alert per contract when its cumulative spend first reaches each threshold.

    Spend counts as of its ``ingested_at`` timestamp. Later retractions do not remove alerts.
    """
    thresholds = sorted(set(thresholds_pct))
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "budget-alerts", f"at {thresholds} percent")
    monitor = _BudgetMonitor(tables, store, thresholds)
    run_stream(
        tables.usage_stream("account_id", "ingested_at"),
        store,
        monitor.changes,
        poll_seconds,
    )
    return decimals_to_doubles(monitor.alerts.read())


class _BudgetMonitor:
    """Maintain correct budget alerts even when files are read out of ingestion order.

    A ledger stores cost per contract and ingestion timestamp. Each batch replays it for the
    affected contracts from the batch's earliest timestamp. In-order batches replay no rows.
    """

    def __init__(self, tables: BillingTables, store: Store, thresholds: list[int]):
        self.tables = tables
        self.thresholds = thresholds
        self.ledger = store.table("ledger", partition_by="month")
        self.known_spend = store.table("known_spend", keys=["contract_id"])
        self.alerts = store.table("alerts", keys=ALERT_KEY)

    def changes(self, batch: Batch) -> Iterator[Write]:
        contracts = read_valid_contracts(self.tables)
        priced_usage = price_portfolio_usage(batch.rows, self.tables, contracts)
        batch_costs = batch.keep(_aggregate_contract_cost(priced_usage, "ingested_at"))
        micros = F.unix_micros("ingested_at")
        month = month_of(utc_day("ingested_at"))
        yield self.ledger.append(batch_costs.withColumn("month", month))

        min_micros, max_micros, min_month = batch_costs.agg(
            F.min(micros), F.max(micros), F.min(month)
        ).first()
        span = timedelta(
            microseconds=0 if min_micros is None else max_micros - min_micros
        )
        if not self.alerts.exists:
            yield self.known_spend.upsert(_aggregate_contract_cost(batch_costs))
            yield self.alerts.upsert(
                self._first_reached(batch, batch_costs, contracts, span)
            )
        elif min_micros is not None:
            affected_ids = batch.keep(batch_costs.select("contract_id").distinct())
            recent_entries = self.ledger.read(
                self.ledger.partitions_from(min_month)
            ).drop("month")
            entries = batch.keep(
                self._replay(recent_entries, affected_ids, batch_costs, min_micros)
            )
            yield self.known_spend.upsert(_aggregate_contract_cost(entries))

            existing_alerts = batch.keep(
                self.alerts.matching(affected_ids, "contract_id")
            )
            is_before_batch = F.unix_micros("alerted_at") < min_micros
            candidate_alerts = self._first_reached(batch, entries, contracts, span)
            yield self.alerts.upsert(
                candidate_alerts.join(
                    existing_alerts.filter(is_before_batch), ALERT_KEY, "anti"
                ),
                removed=existing_alerts.filter(~is_before_batch),
            )

    def _replay(
        self,
        ledger: DataFrame,
        affected_ids: DataFrame,
        batch_costs: DataFrame,
        min_micros: int,
    ) -> DataFrame:
        """Merge batch costs with the affected contracts' ledger entries from ``min_micros`` on."""
        recent_entries = ledger.filter(
            F.col("ingested_at") >= F.timestamp_micros(F.lit(min_micros))
        )
        replayed = prefilter_by_key_hash(
            recent_entries, affected_ids, "contract_id"
        ).join(affected_ids, "contract_id", "semi")
        # Roll all prior spend into one opening balance, a microsecond before the other entries.
        opening_balance = (
            self.known_spend.matching(affected_ids)
            .union(replayed.select("contract_id", -F.col("contract_cost_usd")))
            .withColumn("ingested_at", F.timestamp_micros(F.lit(min_micros - 1)))
        )
        return _aggregate_contract_cost(
            opening_balance.unionByName(replayed).unionByName(batch_costs),
            "ingested_at",
        )

    def _first_reached(
        self, batch: Batch, entries: DataFrame, contracts: DataFrame, span: timedelta
    ) -> DataFrame:
        block = time_block(self.tables.spark, "ingested_at", span)
        entries = entries.withColumns({"block": block, "priced_rows": F.lit(1)})
        may_cross = [
            _reaches_threshold("ceiling", pct) & ~_reaches_threshold("opening", pct)
            for pct in self.thresholds
        ]
        candidate_blocks = block_bounds(entries, contracts).filter(
            reduce(or_, may_cross)
        )
        return (
            running_cost(entries, batch.keep(candidate_blocks), ["ingested_at"])
            .withColumn("threshold_pct", F.explode(F.lit(self.thresholds)))
            .filter(_reaches_threshold("cumulative_usd", F.col("threshold_pct")))
            .groupBy(ALERT_KEY)
            .agg(
                F.min("ingested_at").alias("alerted_at"),
                F.min_by("cumulative_usd", "ingested_at").alias("spent_usd"),
            )
        )


def _reaches_threshold(spend: str, threshold_pct: Column | int) -> Column:
    return (F.col(spend) > 0) & (F.col(spend) * 100 >= F.col("pool") * threshold_pct)


def _aggregate_contract_cost(costs: DataFrame, *keys: str) -> DataFrame:
    return costs.groupBy("contract_id", *keys).agg(
        total_cost().alias("contract_cost_usd")
    )
