"""Helpers for starting streaming queries that write their micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import Store

BatchWriter = Callable[[DataFrame, int], object]


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch of ``stream_df`` and its batch id.

    The checkpoint is saved in the store under ``name``, so a restart resumes from it. The last
    batch may then be replayed, so ``write_batch`` must be idempotent. Without an ``interval``
    such as "5 minutes", the query stops after processing all available data.
    """
    return _start_query(
        stream_df, f"{store.path}/checkpoints/{name}", write_batch, interval
    )


def start_polling(
    spark: SparkSession, poll: Callable[[int], object], interval: str | None = None
) -> StreamingQuery:
    """Call ``poll`` with the batch id (0, 1, 2, ...) every ``interval``, or once if it is unset.

    Intended for jobs that track their own progress; the stream only provides the trigger.
    """
    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return _start_query(
        ticks_df, new_work_dir(spark), lambda _, batch_id: poll(batch_id), interval
    )


def _start_query(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(write_batch).trigger(**trigger).start()
