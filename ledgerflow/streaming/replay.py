"""Backfill helpers that replay a stored table to a streaming job in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.schemas import Table
from ledgerflow.session import new_work_dir
from ledgerflow.sources.filesystem import count_files
from ledgerflow.sources.store import Store

DEFAULT_BATCHES = 3

# Minimum number of files per micro-batch, which keeps batch sizes roughly equal.
_FILES_PER_BATCH = 4


def replay_as_stream(
    store: Store, table: Table, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return a table's rows as an unordered stream of about ``num_batches`` micro-batches."""
    df = store.read(table)
    landing_dir = new_work_dir(store.spark)
    rows_per_file = math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
    num_files = count_files(store.spark.read.schema(table.ddl).parquet(landing_dir))
    reader = store.spark.readStream.schema(table.ddl)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    ).parquet(landing_dir)


def replay_in_order(
    store: Store,
    table: Table,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_BATCHES,
) -> None:
    """Replay a table in ascending key ranges, running the query to completion after each range.

    ``start_query`` is called after each range is written and resumes from its checkpoint. A file
    source orders files only by modification time, so ranges stay in order only if written separately.
    """
    df = store.read(table)
    landing_dir = new_work_dir(store.spark)
    (key,) = table.key
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = sorted(set(df.approxQuantile(key, probabilities, relativeError=0.001)))
    bucket_col = sum(
        ((col(key) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for bucket in range(len(boundaries) + 1):
        df.filter(bucket_col == bucket).write.parquet(landing_dir, mode="append")
        start_query(
            store.spark.readStream.schema(table.ddl).parquet(landing_dir)
        ).awaitTermination()
