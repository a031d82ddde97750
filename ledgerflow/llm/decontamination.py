"""Benchmark decontamination with suffix arrays over the training text.

Each input partition is split into shards, and a word-level suffix array is built per shard. Every
suffix of every benchmark item is looked up in it by binary search. Matching compares words, not
hashes. No text is shuffled if the benchmark fits in one block; otherwise each is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ledgerflow.llm.arrays import (
    expand_ranges,
    to_list_array,
    segment_offsets,
    segment_ids,
    reduce_segments,
    run_start_mask,
    to_struct_array,
)
from ledgerflow.llm.batches import map_texts, sanitize_text
from ledgerflow.llm.shingles import text_key
from ledgerflow.llm.suffix_array import SEPARATOR, SuffixArray
from ledgerflow.llm.words import ASCII_NON_ALPHANUMERICS, TokenizedTexts, split_words
from ledgerflow.operators.relational import skew_join
from ledgerflow.session import materialize_with_stats

_FINDINGS_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "item_ids": "array<string>",
    "passages": "array<struct<first_word: long, n_words: long, start: long, end: long>>",
    "longest_match": "long",
    "longest_match_at": "long",
}
_FINDINGS_TYPE = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _FINDINGS_FIELDS.items())}>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and memory limits for contamination detection.

    A document is contaminated when occurrences of ``window`` consecutive words of an item cover
    ``hit_percent`` of its words. A suffix array covers about ``shard_bytes`` of documents. The
    benchmark is measured and sent to the tasks in blocks of about ``block_bytes``, with one pass
    over the corpus for each block. Neither size affects the result.
    """

    window: int = 13
    hit_percent: int = 5
    shard_bytes: int = 3 << 20
    block_bytes: int = 8 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Annotate each row with the overlap of its full ``text`` with the benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with ASCII case
    folding. An item shorter than a window counts as one window. These columns are added, replacing
    any of the same name:

    - ``n_words``, and ``n_hit``: the number of words inside a matched window;
    - ``passages``: the spans of matched words, as zero-based word indices and code point offsets;
    - ``item_ids``: the ids of the matched items, as distinct sorted strings;
    - ``longest_match``: the word count of the longest verbatim match containing a window, or 0, and
      ``longest_match_at``: the index of its first word (the earliest on a tie), or null;
    - ``contaminated``.

    Null and empty texts have no words and match nothing. Duplicate documents get identical results,
    and items that share an id count as one. An item with a null id still matches but is not listed.
    With an empty benchmark nothing is contaminated.
    """
    added_cols = {name: col("found")[name] for name in _FINDINGS_FIELDS}
    added_cols["contaminated"] = _is_contaminated(config)
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in added_cols
    ]
    findings_df = _search_blocks(docs_df, benchmark_df, config)
    return findings_df.select(
        *passthrough_cols, *(column.alias(name) for name, column in added_cols.items())
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving the input columns unchanged."""
    return (
        _search_blocks(docs_df, benchmark_df, config)
        .filter(~_is_contaminated(config))
        .select("row.*")
    )


def _is_contaminated(config: ContaminationConfig) -> Column:
    n_hit = col("found.n_hit")
    n_words = col("found.n_words")
    return (n_hit > 0) & (100 * n_hit >= config.hit_percent * n_words)


def _search_blocks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each document as ``row``, with its findings across all benchmark blocks as ``found``.

    Every pass but the last materialises only its hits, so extra blocks do not copy the corpus.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    row_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_blocks = ceil(
        (items_df.agg(F.sum(row_bytes)).first()[0] or 1) / config.block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    null_findings = lit(None).cast(_FINDINGS_TYPE)

    def search_block(block: int, earlier: Column = null_findings) -> Column:
        block_items = _load_benchmark_items(
            items_df.filter(block_id == block), config.window
        )
        search_fn = partial(_search_shard, block_items)
        return map_texts(
            search_fn,
            _FINDINGS_TYPE,
            "row.text",
            earlier,
            chunk_bytes=config.shard_bytes,
        ).alias("found")

    keyed_df = docs_df.select(
        struct("*").alias("row"), text_key("text").alias("text_key")
    )
    if n_blocks == 1:
        return keyed_df.select("row", search_block(0))

    def materialize_hits(block: int) -> DataFrame:
        # Filter via a generator: with where(), Spark would run the search for both filter and output.
        hit = inline(F.filter(F.array("found"), lambda findings: findings["n_hit"] > 0))
        return materialize_with_stats(
            keyed_df.select("text_key", search_block(block))
            .select("text_key", hit)
            .distinct()
        )

    merged_hits_df = _merge_block_hits(
        reduce(DataFrame.unionByName, map(materialize_hits, range(1, n_blocks)))
    )
    joined_df = skew_join(
        keyed_df, merged_hits_df.hint("shuffle_hash"), ["text_key"], "left"
    )
    return joined_df.select("row", search_block(0, col("earlier")))


def _merge_block_hits(hits_df: DataFrame) -> DataFrame:
    """Aggregate per-block findings into one ``earlier`` struct per text. Its passages may overlap."""
    match_priority = struct("longest_match", -col("longest_match_at"))
    aggregations = {
        "n_words": F.max("n_words"),
        "n_hit": F.max("n_hit"),
        "item_ids": flatten(collect_list("item_ids")),
        "passages": flatten(collect_list("passages")),
        "longest_match": F.max("longest_match"),
        "longest_match_at": max_by("longest_match_at", match_priority),
    }
    earlier = struct(*(aggregations[name].alias(name) for name in _FINDINGS_FIELDS))
    return hits_df.groupBy("text_key").agg(earlier.alias("earlier"))


@dataclass(frozen=True)
class _BenchmarkItems:
    """Benchmark items concatenated into one sequence of ``symbols``, with a separator after each.

    ``window_sizes`` holds the length of the window that starts at each position, or 0.
    """

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    owners: np.ndarray
    window_sizes: np.ndarray
    window: int

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the sequence in ``vocabulary``; out-of-vocabulary words become separators."""
        symbol_map = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(SEPARATOR).to_numpy()
        )
        return np.append(symbol_map, SEPARATOR)[self.symbols]


def _load_benchmark_items(block_df: DataFrame, window: int) -> _BenchmarkItems:
    table = block_df.distinct().toArrow()
    words = split_words(table["text"].combine_chunks(), ASCII_NON_ALPHANUMERICS)
    symbols, text_ids, text_offsets = _with_separators(words)
    window_sizes = np.minimum(words.counts, window)[text_ids]
    in_bounds = (
        np.arange(len(symbols)) - text_offsets[text_ids] + window_sizes
        <= words.counts[text_ids]
    )
    columns = (
        array.astype(np.int32)
        for array in (symbols, text_ids, window_sizes * in_bounds)
    )
    return _BenchmarkItems(
        table["item_id"].combine_chunks(), words.vocabulary, *columns, window
    )


def _with_separators(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids with a separator after each text, each position's text index, and text offsets."""
    symbols = np.insert(words.ids, np.cumsum(words.counts), SEPARATOR)
    return (
        symbols,
        segment_ids(words.counts + 1),
        segment_offsets(words.counts + 1)[:-1],
    )


def _search_shard(
    items: _BenchmarkItems, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Return the findings for each text in a shard, merged with those of ``earlier`` blocks."""
    words = split_words(texts, ASCII_NON_ALPHANUMERICS)
    symbols, text_ids, text_offsets = _with_separators(words)
    suffix_array = SuffixArray(symbols)
    pattern = items.spelled_in(words.vocabulary)
    matches = suffix_array.longest_matches(pattern, items.window)

    # Identical windows share a suffix array range, so deduplicate to expand each range only once.
    window_starts = np.flatnonzero(
        (items.window_sizes > 0) & (matches.length == items.window_sizes)
    )
    windows, item_window_ids = np.unique(
        np.stack(matches)[:, window_starts], axis=1, return_inverse=True
    )
    sizes, low, high = windows
    positions = suffix_array.order[expand_ranges(low, high - low)]
    text_window_ids = segment_ids(high - low)
    text_windows = pa.table({"window": text_window_ids, "text": text_ids[positions]})
    item_windows = pa.table(
        {
            "window": item_window_ids.ravel(),
            "item": items.ids.take(items.owners[window_starts]),
        }
    )

    match_sizes = np.zeros(len(symbols), np.int64)
    np.maximum.at(match_sizes, positions, sizes[text_window_ids])
    if len(positions):
        item_symbols = pattern[np.isin(items.owners, items.owners[window_starts])]
        _extend_matches(match_sizes, symbols, item_symbols, items.window)
    hit_mask = _merge_earlier_matches(match_sizes, text_offsets, earlier)

    longest = reduce_segments(np.maximum, match_sizes, words.counts + 1)
    match_starts = np.flatnonzero(match_sizes)
    longest_starts = match_starts[
        match_sizes[match_starts] == longest[text_ids[match_starts]]
    ]
    longest_starts = longest_starts[run_start_mask(text_ids[longest_starts])]
    longest_at = np.zeros(len(texts), np.int64)
    longest_at[text_ids[longest_starts]] = (
        longest_starts - text_offsets[text_ids[longest_starts]]
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=reduce_segments(np.add, hit_mask, words.counts + 1),
        item_ids=_collect_item_ids(
            text_windows, item_windows, pc.struct_field(earlier, "item_ids")
        ),
        passages=_build_passages(hit_mask, words, text_ids, text_offsets),
        longest_match=longest,
        longest_match_at=pa.array(longest_at, mask=longest == 0),
    )


def _coverage_mask(span_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of positions covered by a span, given the size of the span starting at each."""
    positions = np.arange(len(span_sizes))
    return np.maximum.accumulate(positions + span_sizes) > positions


def _extend_matches(
    match_sizes: np.ndarray, symbols: np.ndarray, item_symbols: np.ndarray, window: int
) -> None:
    """Extend each matched window, in place, to the longest verbatim match that starts with it.

    The matched document words are looked up in ``item_symbols``, the items that matched. Searching
    the shard for each item suffix instead would find only the longest match in the whole shard,
    not the longest per document.
    """
    hit_mask = _coverage_mask(match_sizes)
    positions = np.flatnonzero(hit_mask | np.roll(hit_mask, 1))
    lengths = (
        SuffixArray(item_symbols)
        .longest_matches(np.where(hit_mask[positions], symbols[positions], SEPARATOR))
        .length
    )
    match_sizes[positions[lengths >= window]] = lengths[lengths >= window]


def _merge_earlier_matches(
    match_sizes: np.ndarray, text_offsets: np.ndarray, earlier: pa.StructArray
) -> np.ndarray:
    """Merge earlier blocks' longest matches into ``match_sizes`` and return the combined hit mask."""
    longest, longest_at = (
        pc.struct_field(earlier, name).fill_null(0).to_numpy()
        for name in ("longest_match", "longest_match_at")
    )
    np.maximum.at(match_sizes, text_offsets + longest_at, longest)
    passages = pc.struct_field(earlier, "passages")
    first_word, n_words, _, _ = (
        field.to_numpy() for field in passages.flatten().flatten()
    )
    span_sizes = match_sizes.copy()
    np.maximum.at(
        span_sizes,
        text_offsets[pc.list_parent_indices(passages).to_numpy()] + first_word,
        n_words,
    )
    return _coverage_mask(span_sizes)


def _collect_item_ids(
    text_windows: pa.Table, item_windows: pa.Table, earlier: pa.ListArray
) -> pa.ListArray:
    """Return, per text, the sorted ids of items that share a window with it or matched earlier."""

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    new_pairs = deduplicate(text_windows).join(
        deduplicate(item_windows), "window", use_threads=False
    )
    earlier_pairs = pa.table(
        {"text": pc.list_parent_indices(earlier), "item": earlier.flatten()}
    )
    pairs = deduplicate(
        pa.concat_tables(
            [
                earlier_pairs,
                new_pairs.select(["text", "item"]).cast(earlier_pairs.schema),
            ]
        )
    )
    pairs = pairs.drop_null().sort_by([("text", "ascending"), ("item", "ascending")])
    counts = np.bincount(pairs["text"].to_numpy(), minlength=len(earlier))
    return to_list_array(counts, pairs["item"].combine_chunks())


def _build_passages(
    hit_mask: np.ndarray,
    words: TokenizedTexts,
    text_ids: np.ndarray,
    text_offsets: np.ndarray,
) -> pa.Array:
    run_starts, run_ends = (
        np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    )
    run_text_ids = text_ids[run_starts]
    # Subtract one separator per preceding text to convert positions to word indices.
    start, end = words.spans(run_starts - run_text_ids, run_ends - 1 - run_text_ids)
    passages = to_struct_array(
        first_word=run_starts - text_offsets[run_text_ids],
        n_words=run_ends - run_starts,
        start=start,
        end=end,
    )
    return to_list_array(
        np.bincount(run_text_ids, minlength=len(text_offsets)), passages
    )
