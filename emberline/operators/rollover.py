"""Rollover of unused balance along renewal chains. Overage is billed, not carried forward."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberline.functions.money import POOLED_MONEY_TYPE, at_least_zero, coalesce_zero
from emberline.operators.hierarchy import find_chain_roots


def renewal_chain_window() -> WindowSpec:
    """Return a per-chain window. Start dates strictly increase, bounding it to one row per day."""
    return Window.partitionBy("head").orderBy("contract_start")


def with_chain_head(contracts: DataFrame) -> DataFrame:
    """Add ``head``, the first contract in each contract's renewal chain."""
    chains = find_chain_roots(_build_renewal_links(contracts)).withColumnRenamed(
        "node", "contract_id"
    )
    return contracts.join(chains, "contract_id")


def with_carryover(
    chained_contracts: DataFrame, contract_surplus: Column, contract_excess: Column
) -> DataFrame:
    """Add ``carried_in_usd``, ``unused_usd`` and ``overage_usd``.

    A contract's standalone closing balance is the exact ``contract_surplus``, plus any
    ``contract_excess`` that the exact money type cannot represent. Its unused balance is the
    chain's cumulative surplus minus the running minimum of that surplus (capped at 0).
    """
    chain_window = renewal_chain_window()
    surplus = F.col("surplus")
    carried_in = coalesce_zero(F.lag("unused").over(chain_window))
    return (
        chained_contracts.withColumn(
            "surplus",
            F.sum(contract_surplus).over(chain_window).cast(POOLED_MONEY_TYPE),
        )
        .withColumn(
            "unused", surplus - F.least(F.min(surplus).over(chain_window), F.lit(0))
        )
        .withColumn("overage_usd", at_least_zero(-contract_surplus - carried_in))
        .withColumn(
            "unused_usd",
            at_least_zero(F.col("unused") + F.sum(contract_excess).over(chain_window)),
        )
        .withColumn(
            "carried_in_usd", coalesce_zero(F.lag("unused_usd").over(chain_window))
        )
        .drop("surplus", "unused")
    )


def _build_renewal_links(contracts: DataFrame) -> DataFrame:
    """Link each contract (``node``) to the earlier one whose balance it inherits (``parent``).

    If a contract has multiple renewals, the one with the lowest ID inherits the balance.
    """
    candidate_renewals = contracts.groupBy(
        F.col("renews_contract_id").alias("parent"), "contract_start"
    ).agg(F.min("contract_id").alias("node"))
    parents = contracts.selectExpr(
        "contract_id AS parent", "contract_start AS parent_start"
    )
    links = (
        candidate_renewals.join(parents, "parent")
        .filter("parent_start < contract_start")
        .groupBy("parent")
        .agg(F.min("node").alias("node"))
    )
    return contracts.selectExpr("contract_id AS node").join(links, "node", "left")
