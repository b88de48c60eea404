"""Spark session utilities and the shared scratch directory for intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from emberline.sources import files

S = TypeVar("S")
T = TypeVar("T")

# These settings only speed up job startup and execution; they do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

LIBRARY_ARCHIVE = "emberline-library.zip"

_conf_lock = threading.RLock()
_ship_library_lock = threading.Lock()


def session_builder(app_name: str = "emberline") -> SparkSession.Builder:
    """Return a session builder with the library's settings. Sizing is left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        scratch_dir = _get_local_scratch_dir()
    return f"{scratch_dir.rstrip('/')}/emberline/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="emberline-")


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if (
        not package_dir.is_dir()
    ):  # An archive passed with --py-files is already distributed.
        return
    with _ship_library_lock:
        if not any(name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles):
            archive_dir = new_scratch_path(spark, "library")
            files.write_bytes_atomically(
                spark, archive_dir, LIBRARY_ARCHIVE, _zip_package(package_dir)
            )
            sc.addPyFile(files.qualify_path(spark, f"{archive_dir}/{LIBRARY_ARCHIVE}"))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared scratch directory and read it back.

    This truncates lineage in a way that survives executor loss. The Parquet copy also gives the
    optimizer accurate size statistics and allows column pruning on every read.
    """
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse across actions in the block, and unpersist it on exit."""
    # Without coalescing, even a tiny DataFrame would be cached with the full shuffle partition count.
    with temporary_conf(frame.sparkSession, COALESCE_CACHED_PLANS, True):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def temporary_conf(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a tuning setting that Spark only reads from the session config."""
    with _conf_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def map_concurrently(
    spark: SparkSession, action: Callable[[S], T], items: Iterable[S], at_once: int
) -> Iterator[Iterator[T]]:
    """Apply ``action`` to each item on up to ``at_once`` threads, yielding results in input order.

    Exiting the block early cancels any actions that have not started.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)
