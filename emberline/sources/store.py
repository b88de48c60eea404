"""Versioned Parquet storage with atomic commits for job output.

Overwriting Parquet in place leaves a mix of old and new files if a job fails partway. Instead,
every write goes to a new folder, and a commit then publishes a small manifest that lists the live
folders together with the job's progress::

    <path>/_versions/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <path>/_commits/<version // 1000>/<version>.json

Uncommitted files are never listed, so a rerun resumes from the last commit. Nothing is ever
deleted; ``superseded`` lists the folders that can be removed. A store supports one writer at a
time. Parquet readers skip underscore-prefixed names, so they cannot accidentally mix versions.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.operators.lookups import (
    compute_covering_ranges,
    in_ranges,
    prefilter_by_key_hash,
)
from emberline.operators.ranking import get_latest_per_key
from emberline.operators.sizes import rebalance_by, estimate_source_bytes
from emberline.session import new_scratch_path, temporary_conf, run_concurrently
from emberline.sources import files

logger = logging.getLogger(__name__)

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Number of appends in a tier that are compacted into one append of the next tier. This keeps the
# number of live folders low while rewriting each row only once per tier.
APPENDS_PER_TIER = 8

_CHANGE_ORDER = ("change_version", "change_is_live")


class OutputInUseError(ValueError):
    """Raised when the output folder belongs to another job or uses a different pricing basis."""


@dataclass(frozen=True)
class Write:
    """A pending write to a table.

    ``stage`` writes the files on its first call and returns their folders. ``keeps`` returns
    whether a currently live folder is retained after the commit.
    """

    table: "StoredTable"
    schema: StructType
    stage: Callable[[], list[str]]
    keeps: Callable[[str], bool]

    def staged_rows(self) -> DataFrame:
        """Stage the write and read back its rows without committing them."""
        return self.table.read_folders(self.stage(), self.schema)


class Store:
    """A job's Parquet tables and their commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        last_commit = self._last_commit()
        self.version: int = last_commit.get("version", 0)
        self.progress: dict[str, Any] = last_commit.get("progress", {})
        self.contents: dict[str, dict[str, Any]] = last_commit.get("contents", {})

    @classmethod
    def at(
        cls, spark: SparkSession, output: str | None, job: str, basis: str = ""
    ) -> "Store":
        """Open a job's store at ``output``, defaulting to a new one in the shared scratch folder.

        Incremental jobs pass a ``basis`` describing how their rows are computed. Raises
        ``OutputInUseError`` if the store was written by another job or with a different basis.
        """
        store = cls(spark, output or new_scratch_path(spark, job))
        owner = f"{job} {basis}".strip()
        if store.progress.setdefault("owner", owner) != owner:
            raise OutputInUseError(
                f"{output} holds {store.progress['owner']}, not {owner}"
            )
        return store

    def table(
        self, name: str, partition_by: str | None = None, keys: Sequence[str] = ()
    ) -> "StoredTable | KeyedTable":
        """Return the named table. ``partition_by`` and ``keys`` are ignored if it exists."""
        metadata = self.contents.get(
            name, {"partition_by": partition_by, "keys": list(keys)}
        )
        table_cls = KeyedTable if metadata["keys"] else StoredTable
        return table_cls(self, name, metadata["partition_by"], metadata["keys"])

    def commit(self, *writes: Write, **progress: Any) -> None:
        """Stage the writes, then commit them atomically together with ``progress``."""
        run_concurrently(self.spark, [write.stage for write in writes])
        contents = self.contents | {
            write.table.name: {
                "schema": write.schema.jsonValue(),
                "partition_by": write.table.partition_by,
                "keys": write.table.keys,
                "folders": [*filter(write.keeps, write.table.folders), *write.stage()],
            }
            for write in writes
        }
        version = self.version + 1
        progress = self.progress | progress
        manifest = json.dumps(
            {"version": version, "progress": progress, "contents": contents}
        )
        log_path = f"{self.path}/_commits/{version // 1000:09d}"
        files.publish_text(self.spark, log_path, f"{version:012d}.json", manifest)
        self.version, self.progress, self.contents = version, progress, contents
        table_names = ", ".join(write.table.name for write in writes)
        logger.info("Committed version %d of %s: %s", version, self.path, table_names)

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite unpartitioned tables in a single commit."""
        self.commit(*[self.table(name).replace(df) for name, df in tables.items()])

    def compact(self) -> None:
        """Compact the folders created by appends and upserts without changing the data."""
        writes = [self.table(name).compact() for name in self.contents]
        self.commit(*filter(None, writes))

    def _last_commit(self) -> dict[str, Any]:
        log_path = f"{self.path}/_commits"
        for folder in reversed(files.list_names(self.spark, log_path)):
            if commits := files.list_names(self.spark, f"{log_path}/{folder}"):
                return json.loads(
                    files.read_text(self.spark, f"{log_path}/{folder}/{commits[-1]}")
                )
        return {}


class StoredTable:
    """A table in a store. Partition values must be non-null dates or integers."""

    def __init__(
        self, store: Store, name: str, partition_by: str | None, keys: list[str]
    ):
        self.name = name
        self.partition_by = partition_by
        self.keys = keys
        self._store = store
        self._spark = store.spark
        self._path = f"{store.path}/_versions/{name}"

    @property
    def exists(self) -> bool:
        return self.name in self._store.contents

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise LookupError(
                f"No table {self.name} has been committed in {self._store.path}"
            )
        return StructType.fromJson(self._store.contents[self.name]["schema"])

    @property
    def folders(self) -> list[str]:
        return self._store.contents[self.name]["folders"] if self.exists else []

    def partitions_from(self, start_date: date | None) -> list[str]:
        """Return partition values on or after ``start_date`` as strings; empty if it is None."""
        partitions = {_parse_partition_value(folder) for folder in self.folders}
        return sorted(
            day
            for day in partitions
            if start_date is not None and day >= str(start_date)
        )

    def partitions_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        return [
            str(value) for (value,) in df.select(self.partition_by).distinct().collect()
        ]

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the Parquet folder paths for the table or the given partitions."""
        return [f"{self._path}/{folder}" for folder in self._folders_of(partitions)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return self.read_folders(self._folders_of(partitions), self.schema)

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        # By default, Spark starts one task per folder just to list its files.
        with temporary_conf(
            self._spark,
            LISTING_PARALLELISM_CONF,
            self._spark.sparkContext.defaultParallelism,
        ):
            df = reader.parquet(*(f"{self._path}/{folder}" for folder in folders))
        return df.select(*schema.names)

    def replace(self, df: DataFrame) -> Write:
        return Write(self, df.schema, self._staging(df), lambda _: False)

    def append(self, df: DataFrame) -> Write:
        if not self.folders:
            return self.replace(df)
        tier, merged_folders = self._full_tiers()
        stage = self._staging(
            df.unionByName(self.read_folders(merged_folders, df.schema)), tier
        )
        return Write(
            self, df.schema, stage, lambda folder: folder not in merged_folders
        )

    def replace_partitions(self, df: DataFrame, cleared: Iterable[str] = ()) -> Write:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``cleared``."""
        stage = self._staging(df)
        get_replaced_partitions = cache(
            lambda: {*map(_parse_partition_value, stage()), *cleared}
        )
        return Write(
            self,
            df.schema,
            stage,
            lambda folder: _parse_partition_value(folder)
            not in get_replaced_partitions(),
        )

    def compact(self) -> Write | None:
        """Rewrite each partition (or the unpartitioned table) that spans multiple folders."""
        if self.partition_by is None:
            is_fragmented = len(self.folders) > 1
            return (
                self.replace(self.read().hint("rebalance")) if is_fragmented else None
            )
        folder_counts = Counter(map(_parse_partition_value, self.folders))
        partitions = [
            partition for partition, count in folder_counts.items() if count > 1
        ]
        return self.replace_partitions(self.read(partitions)) if partitions else None

    def superseded(self) -> list[str]:
        """List folders unreferenced by the last commit. Delete them only when no job is running."""
        live_folders = set(self.folders)
        partitioned_writes = {
            folder.partition("/")[0] for folder in live_folders
        } - live_folders
        return [
            f"{self._path}/{folder}"
            for write_folder in files.list_names(self._spark, self._path)
            for folder in (
                self._partition_folders(write_folder)
                if write_folder in partitioned_writes
                else [write_folder]
            )
            if folder not in live_folders
        ]

    def _staging(
        self, df: DataFrame, tier: int | None = None
    ) -> Callable[[], list[str]]:
        """Return a function that writes ``df`` once, as base data or as an append in ``tier``."""
        write_folder = f"{_tier_prefix(tier)}{uuid.uuid4().hex}"
        # Changes to a keyed table are small and always read together, so they are not partitioned.
        is_partitioned = self.partition_by is not None and (
            tier is None or not self.keys
        )

        def stage() -> list[str]:
            partition_cols = [self.partition_by] if is_partitioned else []
            output_df = rebalance_by(df, *partition_cols) if is_partitioned else df
            if self.keys:
                output_df = output_df.sortWithinPartitions(*partition_cols, *self.keys)
            output_df.write.partitionBy(*partition_cols).parquet(
                f"{self._path}/{write_folder}"
            )
            return (
                self._partition_folders(write_folder)
                if is_partitioned
                else [write_folder]
            )

        return cache(stage)

    def _full_tiers(self) -> tuple[int, list[str]]:
        """Return the tier of the next append and the lower-tier folders to merge into it."""
        tier, merged_folders = 0, []
        while True:
            tier_folders = [
                folder
                for folder in self.folders
                if folder.startswith(_tier_prefix(tier))
            ]
            if (
                len({folder.partition("/")[0] for folder in tier_folders})
                < APPENDS_PER_TIER - 1
            ):
                return tier, merged_folders
            tier, merged_folders = tier + 1, merged_folders + tier_folders

    def _partition_folders(self, write_folder: str) -> list[str]:
        names = files.list_names(self._spark, f"{self._path}/{write_folder}")
        return [f"{write_folder}/{name}" for name in names]

    def _folders_of(self, partitions: Collection[str] | None) -> list[str]:
        return [
            f
            for f in self.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where small updates write only the changed rows.

    Changes are appended separately and override the base data on read. Keys must be non-null, and
    the first must be an integer. Files are sorted by key so that lookups skip most of the data.
    """

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        df = self._current(lambda stored_df: stored_df)
        if partitions is None:
            return df
        return df.filter(F.col(self.partition_by).cast("string").isin(list(partitions)))

    def matching(self, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
        """Return rows matching ``lookup_df`` on ``join_keys``, a key prefix (default: all keys)."""
        join_keys = list(join_keys or self.keys)
        range_filter = in_ranges(
            F.col(join_keys[0]), compute_covering_ranges(lookup_df, join_keys[0])
        )
        df = self._current(
            lambda stored_df: prefilter_by_key_hash(
                stored_df.filter(range_filter), lookup_df, *join_keys
            )
        )
        return df.join(lookup_df, join_keys, "left_semi").select(*df.columns)

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> Write:
        """Delete the keys in ``removed``, then upsert ``df`` by key."""
        if not self.folders:
            return self.replace(df)
        changes = df.withColumn("change_is_live", F.lit(True))
        if removed is not None:
            tombstones = removed.select(
                *self.keys, F.lit(False).alias("change_is_live")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        schema = self._change_schema()
        changes = changes.withColumn(
            "change_version", F.lit(self._store.version)
        ).select(*(F.col(field.name).cast(field.dataType) for field in schema))
        tier, merged_folders = self._full_tiers()
        if merged_folders:
            base_df = self._base()
            existing_changes = self._changes()
            if 2 * estimate_source_bytes(existing_changes) > estimate_source_bytes(
                base_df
            ):
                return self.replace(
                    self._applied(base_df, existing_changes.union(changes))
                )
            changes = changes.union(self.read_folders(merged_folders, schema))
            changes = get_latest_per_key(changes, self.keys, _CHANGE_ORDER)
        return Write(
            self,
            self.schema,
            self._staging(changes, tier),
            lambda folder: folder not in merged_folders,
        )

    def compact(self) -> Write | None:
        """Merge all changes into the base, leaving folders that are readable as plain Parquet."""
        return self.replace(self.read()) if self._change_folders() else None

    def _current(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        base_df = prefilter(self._base())
        return (
            self._applied(base_df, prefilter(self._changes()))
            if self._change_folders()
            else base_df
        )

    def _applied(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = get_latest_per_key(changes, self.keys, _CHANGE_ORDER).filter(
            "change_is_live"
        )
        return upserts.drop(*_CHANGE_ORDER).unionByName(
            base_df.join(changes, self.keys, "left_anti")
        )

    def _base(self) -> DataFrame:
        return self.read_folders(
            sorted({*self.folders} - {*self._change_folders()}), self.schema
        )

    def _changes(self) -> DataFrame:
        return self.read_folders(self._change_folders(), self._change_schema())

    def _change_folders(self) -> list[str]:
        return [
            folder
            for folder in self.folders
            if not folder.startswith(_tier_prefix(None))
        ]

    def _change_schema(self) -> StructType:
        return self.schema.add("change_version", "long").add(
            "change_is_live", "boolean"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def _tier_prefix(tier: int | None) -> str:
    return "write=base-" if tier is None else f"write=tier{tier}-"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
