"""Incremental updates to stored aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.store import KeyedTable, StoredTable, Write


def merge_totals(
    totals: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Merge to one row per key, taking the max of the ``greatest`` columns and summing the rest."""
    measures = [
        (F.max if field.name in greatest else F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in totals.schema
        if field.name not in keys
    ]
    return (
        totals.unionByName(increments)
        .groupBy(*keys)
        .agg(*measures)
        .select(*totals.columns)
    )


def upsert_totals(
    table: StoredTable,
    increments: DataFrame,
    keys: Sequence[str],
    greatest: Sequence[str] = (),
) -> Write:
    """Merge ``increments`` (one row per key) into the table, rewriting only affected partitions.

    ``keys`` must include the partition column. ``increments`` is read twice and should be cached.
    """
    if not table.exists:
        return table.replace(increments)
    stored_totals = table.read(table.partitions_in(increments))
    return table.replace_partitions(
        merge_totals(stored_totals, increments, keys, greatest)
    )


def compute_updated_totals(
    table: KeyedTable, increments: DataFrame, greatest: Sequence[str] = ()
) -> DataFrame:
    """Return updated totals for only the keys in ``increments`` (cached, one row per key)."""
    if not table.exists:
        return increments
    stored_totals = table.matching(increments).select(*increments.columns)
    return merge_totals(stored_totals, increments, table.keys, greatest)
