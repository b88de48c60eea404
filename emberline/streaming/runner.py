"""Write a stream to a store, applying each micro-batch exactly once.

Usage can arrive months late, so no watermark can safely finalize a day. Unbounded state is
therefore kept in the store's tables, where each micro-batch writes only the part it changes.
Spark's state store is used where the state is bounded by a date range.
"""

import logging
from collections.abc import Callable, Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from emberline.session import cached, temporary_conf
from emberline.sources import files
from emberline.sources.store import Store, Write, create_empty_df

logger = logging.getLogger(__name__)


class Batch:
    """The rows of one micro-batch."""

    def __init__(self, rows: DataFrame, cache_stack: ExitStack):
        self.rows = rows
        self._until_committed = cache_stack

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the batch commits, so multiple writes can reuse it."""
        return self._until_committed.enter_context(cached(df))


def run_stream(
    stream_df: DataFrame,
    store: Store,
    build_writes: Callable[[Batch], Iterable[Write]],
    poll_seconds: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run the stream, committing the output of ``build_writes`` to the store for each micro-batch.

    Returns once all available input has been processed. If ``poll_seconds`` is set, polls for new
    input at that interval until the query is stopped.

    Streaming aggregations must set ``state_partitions``, which enables complete output mode and
    overrides the session's shuffle partition count, as that would be far too high for small state.

    Each commit records its batch ID, so the last batch is skipped if Spark replays it after a
    restart.
    """
    checkpoint_path = f"{store.path}/_checkpoint"
    if "batch" in store.progress and not files.list_names(store.spark, checkpoint_path):
        raise RuntimeError(
            f"{checkpoint_path} is gone, so it is unknown which input has been applied"
        )

    def commit_batch(batch_df: DataFrame, **progress: int) -> None:
        with ExitStack() as cache_stack:
            store.commit(*build_writes(Batch(batch_df, cache_stack)), **progress)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get("batch", -1):
            commit_batch(batch_df, batch=batch_id)
        else:
            logger.info("Batch %d is already in %s", batch_id, store.path)
            # Spark commits a batch's state only if all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    if state_partitions is None:
        query = writer.start()
    else:
        with temporary_conf(
            store.spark, "spark.sql.shuffle.partitions", state_partitions
        ):
            query = writer.outputMode("complete").start()
    query.awaitTermination()

    if not store.contents:
        commit_batch(create_empty_df(store.spark, stream_df.schema))
