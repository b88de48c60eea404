"""Batch and streaming readers for the billing tables, with schema validation."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline.sources import files
from emberline.sources.schemas import PRICING_COLUMNS, SCHEMAS, check_schema
from emberline.sources.store import Store

CATALOG_PREFIX = "catalog:"

# Limit the micro-batch size so that a stream with a large backlog catches up in committed steps.
MAX_BATCH_BYTES = 512 * 1024**3

# By default, Spark skips a file that is moved in with a modification time over a week old.
MAX_FILE_AGE = "36500d"


class NotStreamableError(ValueError):
    """Raised when a table cannot be streamed because it is not append-only."""


class BillingTables:
    """Reader for the billing tables at one location. Only the requested columns must exist.

    The location is either ``catalog:<database>``, for tables and views in Spark's catalog, or a
    folder. A folder contains each table as ``<table>.parquet`` (a file or a folder of files) or as
    ``<table>``, the output of its load job.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, defaulting to all declared columns."""
        declared_schema = _get_declared_schema(table, columns)
        source = self._address(table)
        if self._in_catalog:
            df = self.spark.table(source)
        elif (
            modified_at := files.get_modification_time(self.spark, source)
        ) is not None:
            # Validate first, because the Parquet reader silently fills missing columns with nulls.
            check_schema(
                table,
                _read_stored_schema(self.spark, source, modified_at),
                declared_schema,
            )
            return self.spark.read.schema(declared_schema).parquet(source)
        else:
            df = self._loaded(table)
        check_schema(table, df.schema, declared_schema)
        return df.select(*declared_schema.names)

    def stream(self, table: str, *columns: str) -> DataFrame:
        """Like ``read``, but stream the table's files as they arrive."""
        declared_schema = _get_declared_schema(table, columns)
        source = self._address(table)
        if not self._in_catalog and not self.is_plain_files(table):
            self._loaded(table)
            raise NotStreamableError(
                f"{self.location}/{table} is the output of a load, which replaces rows; a stream "
                "would count them again. Stream the folder that the load reads instead."
            )
        if self._in_catalog or files.list_names(self.spark, source):
            self.read(
                table, *columns
            )  # Validate the schema; an empty folder has none to check.
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=MAX_FILE_AGE
        )
        if self._in_catalog:
            return reader.table(source).select(*declared_schema.names)
        if files.is_file(self.spark, source):
            # A file stream accepts a folder or a glob pattern, but not the path of a single file.
            source = f"{self.location}/{{{table}.parquet}}"
        return reader.schema(declared_schema).parquet(source)

    def usage(self, *extra_cols: str) -> DataFrame:
        """Read the usage columns required for pricing, plus ``extra_cols``."""
        return self.read("usage_records", *PRICING_COLUMNS, *extra_cols)

    def usage_stream(self, *extra_cols: str) -> DataFrame:
        return self.stream("usage_records", *PRICING_COLUMNS, *extra_cols)

    def is_plain_files(self, table: str) -> bool:
        """Return whether the table is a Parquet file or folder, not a view or a job's output."""
        source = self._address(table)
        return (
            not self._in_catalog
            and files.get_modification_time(self.spark, source) is not None
        )

    @property
    def _in_catalog(self) -> bool:
        return self.location.startswith(CATALOG_PREFIX)

    def _address(self, table: str) -> str:
        if self._in_catalog:
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{table}"
        return f"{self.location}/{table}.parquet"

    def _loaded(self, table: str) -> DataFrame:
        stored_table = Store(self.spark, f"{self.location}/{table}").table(table)
        if not stored_table.exists:
            raise FileNotFoundError(f"{self._address(table)} does not exist")
        return stored_table.read()


@lru_cache(maxsize=64)
def _read_stored_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Read the schema, cached per ``modified_at`` because reading a footer runs a Spark job."""
    return spark.read.parquet(path).schema


def _get_declared_schema(table: str, columns: tuple[str, ...]) -> StructType:
    schema = SCHEMAS[table]
    return (
        StructType([schema[name] for name in dict.fromkeys(columns)])
        if columns
        else schema
    )
