"""Arrow UDF helpers that process text in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerflow.llm.arrays import segment_offsets, find_runs
from ledgerflow.session import set_defaults

# Vectorized word-level processing needs about 40x the input text size in memory.
CHUNK_BYTES = 2 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    Several copies of each batch are held off-heap, so Spark's 64 MB default can make a small
    executor run out of memory. The setting does not affect results.
    """
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, convert nulls to empty strings and replace malformed UTF-8."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of up to about ``chunk_bytes``, never splitting a single text."""
    offsets = segment_offsets(pc.binary_length(texts).to_numpy() + 1)
    total_bytes = max(offsets[-1], 1)
    for start, count in zip(
        *find_runs(offsets[:-1] * ceil(total_bytes / chunk_bytes) // total_bytes)
    ):
        yield slice(start, start + count)


def map_texts(
    func: Callable[..., pa.Array | list],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to aligned chunks of ``text`` and ``extra_cols``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*(column[chunk] for column in columns)), arrow_type)
            for chunk in chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_to_chunks, return_type)(sanitize_text(text), *extra_cols)


def map_scalars(
    func: Callable[..., object], return_type: str, *cols: Column | str
) -> Column:
    """Apply ``func`` to each row in an Arrow UDF, passing the values as Arrow scalars."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *columns)), arrow_type)

    return arrow_udf(apply_to_rows, return_type)(*cols)


def map_rows(
    func: Callable[..., object], return_type: str, *cols: Column | str
) -> Column:
    """Apply ``func`` to each row in an Arrow UDF, passing the values as Python objects."""
    return map_scalars(
        lambda *row: func(*(scalar.as_py() for scalar in row)), return_type, *cols
    )
