"""Main text extraction from web pages, using wrappers inferred from all pages of each host.

Each task aligns the pages in its partition into one partial wrapper per host, and the partial
wrappers are merged by tree aggregation. A skewed host with a third of all pages is therefore spread
across all tasks, and inference shuffles only the HTML of duplicate pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from ledgerflow.llm.batches import chunk_slices, map_rows, map_texts, sanitize_text
from ledgerflow.llm.main_text import find_article_blocks
from ledgerflow.llm.markup import parse_html
from ledgerflow.llm.wrapper_parts import (
    assemble_wrapper,
    count_paths,
    split,
    prune_paths,
)
from ledgerflow.llm.wrappers import from_json, generalise, generalise_all, to_json
from ledgerflow.operators.relational import (
    broadcast_if_small,
    prevent_broadcast,
    skew_join,
)
from ledgerflow.session import materialize_with_stats

# Wrappers are broadcast up to this measured total size; above it a shuffle join is used.
MAX_BROADCAST_BYTES = 32 << 20

# A wrapper larger than this is pruned per page to the parts that the page can match.
MAX_WRAPPER_BYTES = 128 << 10

# A task flushes its partial wrappers after reading this much HTML, which bounds their size.
_BYTES_PER_PARTIAL = 16 << 20

_PAGE_KEY = ["host", "digest"]


def infer_wrappers(
    pages_df: DataFrame, max_terms: int = 2000, fan_in: int = 32
) -> DataFrame:
    """Infer one ``wrapper`` (see ``wrappers.from_json``) per ``host`` from ``url`` and ``html``.

    Every page is aligned, and markup that recurs on a host keeps its counts however rare it is.
    ``max_terms`` only bounds the work: it limits the size of a wrapper that pages are merged into
    incrementally, and the number of singleton elements that a host's wrapper retains. Pages without
    a recognisable host have no wrapper, and a null ``html`` is treated as an empty page. Duplicate
    pages on the same host count once.
    """
    unique_pages_df = _deduplicate_pages(_with_page_key(pages_df)).select(
        "host", "html"
    )
    partials_df = unique_pages_df.mapInArrow(
        partial(_align_pages, max_terms), "host string, wrapper string, n_lone long"
    )
    id_cols = {"node": spark_partition_id(), "id": monotonically_increasing_id()}
    level_df = materialize_with_stats(partials_df.withColumns(id_cols))
    max_node = level_df.agg(F.max("node")).first()[0] or 0
    level_df = _prune_singleton_elements(level_df, max_terms)

    def merge_wrappers(wrappers: list[str]) -> str:
        return to_json(generalise_all(map(from_json, wrappers), max_terms))

    while True:
        siblings = level_df.groupBy("host", expr(f"node DIV {fan_in}").alias("node"))
        grouped_df = siblings.agg(sort_array(collect_list("wrapper")).alias("wrapper"))
        level_df = grouped_df.withColumn(
            "wrapper", map_rows(merge_wrappers, "string", "wrapper")
        )
        max_node //= fan_in
        if not max_node:
            return materialize_with_stats(level_df.drop("node"))


def extract_articles(pages_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Add each page's article as ``text``, extracted using its host's wrapper in ``wrappers_df``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined in page order by newlines.

    A page without a wrapper is extracted from its own markup alone, and one without an article, or
    with a null ``html``, gets an empty text. All rows, including duplicates, are preserved with
    their other columns; an existing ``text`` column is replaced.
    """
    is_large = octet_length("wrapper") > MAX_WRAPPER_BYTES
    small_bytes = when(~is_large, octet_length("host") + octet_length("wrapper"))
    total_small_bytes, has_large = wrappers_df.agg(
        F.sum(small_bytes), bool_or(is_large)
    ).first()
    small_df = wrappers_df.filter(~is_large)
    lookup_df = (
        broadcast(small_df)
        if (total_small_bytes or 0) <= MAX_BROADCAST_BYTES
        else prevent_broadcast(small_df)
    )
    keyed_df = pages_df.select(
        struct("*").alias("row"), _extract_host("url").alias("host")
    )
    wrapper = col("wrapper")
    if has_large:
        pruned_df = prevent_broadcast(
            _prune_wrappers_per_page(pages_df, wrappers_df.filter(is_large))
        )
        keyed_df = skew_join(
            keyed_df.withColumn("digest", _html_digest("row.html")),
            pruned_df,
            _PAGE_KEY,
            "left",
        )
        wrapper = coalesce("fitted", "wrapper")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pages_df.columns
        if name.lower() != "text"
    ]
    text = map_texts(_extract_article_texts, "string", "row.html", wrapper)
    return skew_join(keyed_df, lookup_df, ["host"], "left").select(
        *passthrough_cols, text.alias("text")
    )


def _extract_host(url_col: str) -> Column:
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(sanitize_text(url_col), pattern, 1))


def _html_digest(html_col: str) -> Column:
    return unhex(sha2(sanitize_text(html_col), 256))


def _with_page_key(pages_df: DataFrame) -> DataFrame:
    """Select ``host``, ``digest`` and ``html``, dropping pages without a host."""
    key_cols = _extract_host("url").alias("host"), _html_digest("html").alias("digest")
    return pages_df.select(*key_cols, sanitize_text("html").alias("html")).filter(
        "host <> ''"
    )


def _deduplicate_pages(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per page key. Pages without duplicates stay in their input partition."""
    duplicate_keys_df = materialize_with_stats(
        keyed_df.groupBy(_PAGE_KEY).count().filter("count > 1").select(_PAGE_KEY)
    )
    if duplicate_keys_df.isEmpty():
        return keyed_df
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
    deduplicated_df = skew_join(
        keyed_df, duplicate_keys_df, _PAGE_KEY, "left_semi"
    ).dropDuplicates(_PAGE_KEY)
    return skew_join(keyed_df, duplicate_keys_df, _PAGE_KEY, "left_anti").unionByName(
        deduplicated_df
    )


def _prune_singleton_elements(partials_df: DataFrame, max_terms: int) -> DataFrame:
    """Remove named elements that occur once from the partial wrappers of hosts that have many.

    Anchors and generated names make a wrapper grow with every page. Such an element carries no
    information about other pages, and is restored from its own page at extraction time.
    """
    host_counts_df = partials_df.groupBy("host").agg(F.sum("n_lone").alias("n_lone"))
    oversized_hosts_df = host_counts_df.filter(col("n_lone") > max_terms).select("host")
    if oversized_hosts_df.isEmpty():
        return partials_df

    def get_path_counts(wrapper: str) -> list[tuple[str, int]]:
        return list(count_paths(from_json(wrapper)).items())

    def prune_wrapper(wrapper: str, singleton_paths: list[str] | None) -> str:
        return (
            to_json(prune_paths(from_json(wrapper), set(singleton_paths)))
            if singleton_paths
            else wrapper
        )

    path_counts = inline(
        map_rows(get_path_counts, "array<struct<path string, uses long>>", "wrapper")
    )
    paths_df = skew_join(partials_df, oversized_hosts_df, ["host"], "left_semi").select(
        "host", "id", path_counts
    )
    totals_df = paths_df.groupBy("host", "path").agg(
        F.sum("uses").alias("uses"), F.min("id").alias("id")
    )
    singletons_df = (
        totals_df.filter("uses = 1")
        .groupBy("id")
        .agg(collect_list("path").alias("lone"))
    )
    joined_df = partials_df.join(prevent_broadcast(singletons_df), "id", "left")
    return joined_df.withColumn(
        "wrapper", map_rows(prune_wrapper, "string", "wrapper", "lone")
    )


def _prune_wrappers_per_page(pages_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Prune each wrapper to the parts that each distinct page of its host can match, as ``fitted``."""

    def split_wrapper(wrapper: str) -> list[tuple[str, str]]:
        return list(split(from_json(wrapper)).items())

    def extract_paths(html: str) -> list[str]:
        return list(count_paths(parse_html(html, number_blocks=False)[0]))

    exploded_parts = inline(
        map_rows(split_wrapper, "array<struct<path string, part string>>", "wrapper")
    )
    parts_df = materialize_with_stats(wrappers_df.select("host", exploded_parts))
    hosts_df = broadcast_if_small(wrappers_df.select("host"))
    host_pages_df = skew_join(_with_page_key(pages_df), hosts_df, ["host"], "left_semi")
    exploded_paths = explode(map_rows(extract_paths, "array<string>", "html")).alias(
        "path"
    )
    page_paths_df = materialize_with_stats(
        host_pages_df.select(*_PAGE_KEY, exploded_paths).distinct()
    )
    matched_df = skew_join(page_paths_df, prevent_broadcast(parts_df), ["host", "path"])
    grouped_df = matched_df.groupBy(_PAGE_KEY).agg(collect_list("part").alias("parts"))
    pruned_wrapper = map_rows(
        lambda parts: to_json(assemble_wrapper(parts)), "string", "parts"
    )
    return grouped_df.select(*_PAGE_KEY, pruned_wrapper.alias("fitted"))


def _align_pages(
    max_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["html"], _BYTES_PER_PARTIAL):
            htmls_by_host: dict[str, list[pa.Scalar]] = {}
            for host, html in zip(
                batch["host"][chunk].to_pylist(), batch["html"][chunk]
            ):
                htmls_by_host.setdefault(host, []).append(html)
            wrapper_jsons, singleton_counts = [], []
            for htmls in htmls_by_host.values():
                terms = (
                    parse_html(html.as_py(), number_blocks=False)[0] for html in htmls
                )
                wrapper = generalise_all(terms, max_terms)
                wrapper_jsons.append(to_json(wrapper))
                singleton_counts.append(
                    sum(
                        count == 1
                        for path, count in count_paths(wrapper).items()
                        if path
                    )
                )
            yield pa.record_batch(
                {
                    "host": list(htmls_by_host),
                    "wrapper": wrapper_jsons,
                    "n_lone": singleton_counts,
                }
            )


def _extract_article_texts(htmls: pa.Array, wrappers: pa.Array) -> list[str]:
    encoded = wrappers.dictionary_encode()
    rows_by_wrapper: dict[int | None, list[int]] = {}
    for row_idx, wrapper_idx in enumerate(encoded.indices.to_pylist()):
        rows_by_wrapper.setdefault(wrapper_idx, []).append(row_idx)
    articles = [""] * len(htmls)
    for wrapper_idx, row_indices in rows_by_wrapper.items():
        wrapper = (
            None
            if wrapper_idx is None
            else from_json(encoded.dictionary[wrapper_idx].as_py())
        )
        for row_idx in row_indices:
            page, blocks = parse_html(htmls[row_idx].as_py())
            aligned = generalise(wrapper, page) if wrapper else page
            articles[row_idx] = "\n".join(
                blocks[block_idx] for block_idx in find_article_blocks(aligned)
            )
    return articles
