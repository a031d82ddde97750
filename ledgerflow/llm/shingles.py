"""Hashed word shingle sets, and a prefilter for texts that cannot have a near-duplicate."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from ledgerflow.llm.arrays import (
    expand_ranges,
    segment_offsets,
    segment_ids,
    reduce_segments,
    run_start_mask,
    find_runs,
    mix_hash64,
)
from ledgerflow.llm.batches import chunk_slices, map_rows, sanitize_text
from ledgerflow.llm.words import WHITE_SPACE, to_code_points, split_words
from ledgerflow.operators.relational import repartition_for_explode

# The prefilter samples this multiple of the minimum number of shingles needed to rule out a match.
_SCREEN_MARGIN = 2.5
_SCREEN_CHUNK_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 250_000
_SHINGLE_ENTRY_DTYPE = np.dtype([("shingle", np.uint32), ("row", np.uint16)])
_MANIFEST_DTYPE = np.dtype([("key", "V16"), ("spare", np.int32)])
_MULTIPLE_ROWS_SENTINEL = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity, in ``percent``, between sets of ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's shingles that a similar set can be missing."""
        return sizes * (100 - self.percent) // 100

    def holds(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes that share ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (left_sizes + right_sizes - overlap)


def text_key(text_col: str) -> Column:
    """Return a 128-bit digest of the text for use as a join key."""
    return substring(unhex(sha2(coalesce(col(text_col), lit("")), 256)), 1, 16)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Words are split on ASCII whitespace, with only A-Z lower-cased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts, WHITE_SPACE)
    code_points, lengths = to_code_points(words.vocabulary)
    positions = expand_ranges(np.ones(len(lengths), np.int64), lengths)
    char_hashes = mix_hash64((positions << 21 | code_points).view(np.uint64)).view(
        np.int64
    )
    word_hashes = reduce_segments(np.add, char_hashes, lengths).view(np.uint64)

    # Zero-pad each text so that shingles do not cross text boundaries.
    text_offsets = segment_offsets(words.counts + width)
    padded = np.zeros(text_offsets[-1] + width, np.uint64)
    padded[expand_ranges(text_offsets[:-1], words.counts)] = word_hashes[words.ids]
    hashes = np.zeros(text_offsets[-1], np.uint64)
    for shift in range(width):
        hashes = mix_hash64(hashes + padded[shift : shift + len(hashes)])

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hashes[expand_ranges(text_offsets[:-1], counts)].view(np.int64)
    offsets = segment_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(segment_ids(counts), shingles)
    return shingles[distinct_mask], reduce_segments(np.add, distinct_mask, counts)


def find_isolated_texts(
    docs: DataFrame, similarity: JaccardThreshold, total_shingles: int
) -> DataFrame:
    """Return the ``text_key`` of texts that are guaranteed not to be similar to any other row.

    A text is isolated if it has more unshared shingles than a similar set could be missing.
    Sampling part of the hash range is enough to find that many, and collisions between truncated
    hashes can only make a shingle look shared. Texts that are not ruled out still go through the
    join, so this prefilter never drops a match.

    Shingles are deduplicated within each chunk of texts and shuffled as packed six-byte entries.
    """
    share = min(1.0, _SCREEN_MARGIN * (101 - similarity.percent) / 100)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        ceil(share * total_shingles / _SHINGLES_PER_BUCKET), 4 * num_partitions
    )
    block_schema = "bucket long, chunk binary, is_roster boolean, payload binary"
    keyed = docs.select(
        text_key("text").alias("key"), sanitize_text("text").alias("text")
    )
    blocks = keyed.mapInArrow(
        partial(_partition_shingles, similarity, share, num_buckets), block_schema
    )
    by_bucket = repartition_for_explode(blocks, "bucket").groupBy("bucket")
    by_chunk = by_bucket.applyInArrow(_find_unshared_shingles, block_schema).groupBy(
        "chunk"
    )
    chunk_results = by_chunk.agg(
        first(when(col("is_roster"), col("payload")), ignorenulls=True).alias("roster"),
        collect_list(when(~col("is_roster"), col("payload"))).alias("answers"),
    )
    isolated_keys = map_rows(_get_isolated_keys, "array<binary>", "roster", "answers")
    return chunk_results.filter("roster IS NOT NULL").select(
        explode(isolated_keys).alias("text_key")
    )


def _partition_shingles(
    similarity: JaccardThreshold,
    share: float,
    num_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each chunk of texts, yield a block of shingle entries per bucket and a row manifest.

    ``share`` is the fraction of the hash range to sample. Chunk ids are content hashes, so results
    are never attributed to the wrong rows, even if a retried task splits its chunks differently.
    """
    chunks = (
        batch[chunk_slice].slice(start, _MULTIPLE_ROWS_SENTINEL)
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"], _SCREEN_CHUNK_BYTES)
        for start in range(
            0, chunk_slice.stop - chunk_slice.start, _MULTIPLE_ROWS_SENTINEL
        )
    )
    for chunk in chunks:
        shingles, sizes = compute_shingle_sets(chunk["text"], similarity.width)
        manifest = np.empty(len(chunk), _MANIFEST_DTYPE)
        manifest["key"], manifest["spare"] = chunk["key"].to_pylist(), similarity.spare(
            sizes
        )
        chunk_id = hashlib.sha256(manifest.tobytes()).digest()[:16]

        sample_mask = (shingles & 0xFF) < share * 0x100
        hashes = mix_hash64(shingles[sample_mask].view(np.uint64))
        row_ids = segment_ids(sizes)[sample_mask]
        order = np.argsort(hashes)
        run_starts, frequencies = find_runs(hashes[order])
        hashes = hashes[order[run_starts]]
        entries = np.empty(len(hashes), _SHINGLE_ENTRY_DTYPE)
        entries["shingle"] = hashes
        entries["row"] = np.where(
            frequencies == 1, row_ids[order[run_starts]], _MULTIPLE_ROWS_SENTINEL
        )
        bucket_ids = (
            (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).view(np.int64)
        starts, counts = find_runs(bucket_ids)
        payloads = [
            entries[offset : offset + count].tobytes()
            for offset, count in zip(starts, counts)
        ]
        yield pa.record_batch(
            {
                "bucket": np.append(
                    bucket_ids[starts], int.from_bytes(chunk_id, "big") % num_buckets
                ),
                "chunk": [chunk_id] * (len(starts) + 1),
                "is_roster": [False] * len(starts) + [True],
                "payload": [*payloads, manifest.tobytes()],
            }
        )


def _find_unshared_shingles(bucket: pa.Table) -> pa.Table:
    """Replace block payloads with the row ids of unshared shingles, passing manifests through."""
    manifests = bucket.filter(bucket["is_roster"])
    blocks = bucket.filter(pc.invert(bucket["is_roster"]))
    payloads = blocks["payload"].to_pylist()
    entries = np.frombuffer(b"".join(payloads), _SHINGLE_ENTRY_DTYPE)
    _, shingle_ids, frequencies = np.unique(
        entries["shingle"], return_inverse=True, return_counts=True
    )
    is_unshared = (frequencies[shingle_ids] == 1) & (
        entries["row"] != _MULTIPLE_ROWS_SENTINEL
    )
    block_sizes = np.array(
        [len(payload) // _SHINGLE_ENTRY_DTYPE.itemsize for payload in payloads],
        np.int64,
    )
    row_ids = entries["row"][is_unshared]
    offsets = segment_offsets(reduce_segments(np.add, is_unshared, block_sizes))
    result_payloads = [
        row_ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    ]
    field = bucket.schema.field("payload")
    results = blocks.drop_columns("payload").append_column(
        field, pa.array(result_payloads, field.type)
    )
    return pa.concat_tables([manifests, results])


def _get_isolated_keys(roster: bytes, answers: list[bytes]) -> list[bytes]:
    manifest = np.frombuffer(roster, _MANIFEST_DTYPE)
    unshared_counts = np.bincount(
        np.frombuffer(b"".join(answers), np.uint16), minlength=len(manifest)
    )
    return manifest["key"][unshared_counts > manifest["spare"]].tolist()
