"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Deduplicate identical sets, and prune sets with too many unique shingles to match any other.
2. Sort the remaining sets so that similar ones are adjacent, and split them into bounded groups.
3. Build a sparse matrix with one row per group's token union. Its column sums show which query
   tokens occur in other groups, and a join on the rarest of those yields the candidate groups.
4. Use a query's overlap with a group's union as an upper bound on its overlap with each member.
   Compute exact intersections only for groups where that bound is high enough.
5. Emit a spanning forest per verified group instead of all pairs, and merge the forests into
   connected components.

Every filter is a bound, so there are no false negatives. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerflow.llm.arrays import (
    expand_ranges,
    to_list_array,
    segment_offsets,
    to_struct_array,
)
from ledgerflow.llm.batches import chunk_slices, map_scalars, map_texts, sanitize_text
from ledgerflow.llm.shingles import (
    JaccardThreshold,
    find_isolated_texts,
    compute_shingle_sets,
    text_key,
)
from ledgerflow.llm.token_groups import (
    PACKED_GROUP_TYPE,
    TokenSetGroup,
    TokenSet,
    group_token_sets,
    find_similar_pairs,
    select_probe_tokens,
    summarise_links,
)
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.relational import (
    broadcast_if_small,
    first_per_key,
    prevent_broadcast,
    repartition_for_explode,
    skew_join,
)
from ledgerflow.session import materialize_with_stats

_SKETCH_SIZE = 4

# Groups that share a probe token are salted into slices of about this size for the self-join.
_GROUPS_PER_SLICE = 256

_PROFILE_SCHEMA = "set_key binary, n_shingles long, sketch array<long>"
_GROUP_TYPE = "struct<members: binary, tokens: array<long>, bits: binary>"
_PROBES_TYPE = "array<struct<token: long, smallest: long, reach: long>>"
_LINKS_TYPE = "array<struct<node: binary, neighbour: binary, n_links: long>>"


def jaccard_components(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    group_size: int = 256,
) -> DataFrame:
    """Cluster rows (``doc_id``, ``text``) into connected components by full-text similarity.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_shingles``, ``n_links`` (the number
    of other similar rows) and ``component_id`` (the smallest id in the row's component, including
    its own). ``group_size`` limits how many sets a task compares at once and does not affect the
    result.

    A null or blank text has no shingles and no links, even to other null or blank texts. Repeated
    rows count as duplicates of each other. A row with a null id is linked like any other but never
    provides the component id, and sharing an id does not by itself link rows. Other columns are
    ignored, and empty input returns no rows.
    """
    return _assign_components(docs, similarity, group_size).drop("first_text")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    group_size: int = 256,
) -> DataFrame:
    """Keep one row per component of :func:`jaccard_components`, preserving all columns.

    The row with the smallest id is kept; ties between equal or null ids are broken by a row hash.
    Texts without words are never treated as duplicates, so all of them are kept.
    """
    row_key = struct("doc_id", "text_key").alias("identity")
    is_representative = expr("doc_id <=> component_id AND text_key = first_text")
    linked_docs = _assign_components(docs, similarity, group_size).filter("n_links > 0")
    key_counts = linked_docs.groupBy(row_key, is_representative.alias("stays")).count()
    duplicate_keys = broadcast_if_small(
        materialize_with_stats(key_counts.filter("NOT stays OR count > 1"))
    )
    keyed_rows = docs.select(
        struct("*").alias("row"),
        struct("doc_id", text_key("text").alias("text_key")).alias("identity"),
    )
    deduplicated = skew_join(keyed_rows, duplicate_keys, ["identity"], "anti")
    if not duplicate_keys.filter("stays").isEmpty():
        tied_rows = skew_join(
            keyed_rows, duplicate_keys.filter("stays"), ["identity"], "semi"
        )
        tiebreaker = xxhash64(col("row").cast("string"))
        deduplicated = deduplicated.unionByName(
            first_per_key(tied_rows, ["identity"], [tiebreaker])
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, similarity: JaccardThreshold, group_size: int
) -> DataFrame:
    """Assign each row a component, with the text key of its representative as ``first_text``."""
    profile = map_texts(
        partial(_profile_shingle_sets, similarity.width), _PROFILE_SCHEMA, "text"
    ).alias("profile")
    profiled = docs.select("doc_id", text_key("text").alias("text_key"), profile)
    doc_profiles = materialize_with_stats(
        profiled.select("doc_id", "text_key", "profile.*")
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    distinct_sets = materialize_with_stats(
        doc_profiles.filter("n_shingles > 0")
        .groupBy("set_key", "sketch")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    isolated_texts = find_isolated_texts(
        docs, similarity, doc_profiles.agg(F.sum("n_shingles")).first()[0] or 0
    )
    candidate_sets = materialize_with_stats(
        distinct_sets.select("set_key", "sketch", "copies", "first.text_key").join(
            prevent_broadcast(isolated_texts), "text_key", "anti"
        )
    )
    groups = _partition_into_groups(docs, candidate_sets, similarity, group_size)
    links = materialize_with_stats(
        _compute_group_links(
            groups, _find_candidate_group_pairs(groups, similarity), similarity
        )
    )

    components = connected_components(links.select("node", "neighbour"))
    linked_sets = materialize_with_stats(
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node", "left")
        .selectExpr("node AS set_key", "n_links", "coalesce(component, node) AS root")
        .join(distinct_sets.select("set_key", "first"), "set_key")
    )
    representatives = linked_sets.groupBy("root").agg(F.min("first").alias("leader"))
    with_representative = skew_join(
        linked_sets.drop("first"), representatives, ["root"]
    )
    set_assignments = distinct_sets.join(with_representative, "set_key", "left").select(
        "set_key",
        expr("copies - 1 + coalesce(n_links, 0) AS n_links"),
        coalesce("leader", "first").alias("leader"),
    )
    return skew_join(doc_profiles, set_assignments, ["set_key"], "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        col("leader.text_key").alias("first_text"),
    )


def _profile_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    """Return the digest, size and bottom-k sketch of each text's shingle set."""
    shingles, sizes = compute_shingle_sets(texts, width)
    offsets = segment_offsets(sizes)
    sketch_sizes = np.minimum(sizes, _SKETCH_SIZE)
    digests = [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in zip(offsets, offsets[1:])
    ]
    sketches = to_list_array(
        sketch_sizes, shingles[expand_ranges(offsets[:-1], sketch_sizes)]
    )
    return to_struct_array(set_key=pa.array(digests), n_shingles=sizes, sketch=sketches)


def _partition_into_groups(
    docs: DataFrame,
    candidate_sets: DataFrame,
    similarity: JaccardThreshold,
    group_size: int,
) -> DataFrame:
    """Pack the candidate sets into groups, returned as rows of ``group_id`` and ``content``.

    Sets are sorted by their anchor, the hash in their sketch that is most frequent across all
    sketches, to keep near-duplicates together. Range partitioning splits clusters of any size.
    """
    anchor_candidates = candidate_sets.select("*", explode("sketch").alias("anchor"))
    anchor_counts = prevent_broadcast(anchor_candidates.groupBy("anchor").count())
    anchored_sets = materialize_with_stats(
        skew_join(anchor_candidates, anchor_counts, ["anchor"])
        .groupBy(*candidate_sets.columns)
        .agg(max_by("anchor", struct("count", bitwise_not("anchor"))).alias("anchor"))
    )
    texts = docs.select(text_key("text").alias("text_key"), "text")
    candidate_texts = skew_join(texts, broadcast_if_small(anchored_sets), ["text_key"])
    distinct_texts = first_per_key(candidate_texts, ["text_key"], ["set_key"])
    sort_columns = ("anchor", "sketch", "set_key")
    sorted_texts = distinct_texts.repartitionByRange(
        *sort_columns
    ).sortWithinPartitions(*sort_columns)
    packed_groups = sorted_texts.select(
        "set_key", "copies", sanitize_text("text").alias("text")
    ).mapInArrow(
        partial(_pack_groups, similarity.width, group_size), f"content {_GROUP_TYPE}"
    )
    return materialize_with_stats(
        packed_groups.withColumn("group_id", monotonically_increasing_id())
    )


def _pack_groups(
    width: int, group_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"])
        ):
            shingles, sizes = compute_shingle_sets(chunk["text"], width)
            shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
            members = map(
                TokenSet,
                chunk["set_key"].to_pylist(),
                chunk["copies"].to_pylist(),
                shingle_sets,
            )
            groups = [group.pack() for group in group_token_sets(members, group_size)]
            yield pa.record_batch({"content": pa.array(groups, PACKED_GROUP_TYPE)})


def _find_candidate_group_pairs(
    groups: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the group pairs (``left_id`` < ``right_id``) that may contain similar sets."""
    group_tokens = groups.select("group_id", explode("content.tokens").alias("token"))
    shared_tokens = materialize_with_stats(
        group_tokens.groupBy("token").count().filter("count > 1")
    )
    shared_tokens_by_group = (
        group_tokens.join(prevent_broadcast(shared_tokens), "token")
        .groupBy("group_id")
        .agg(collect_list(struct("token", "count")).alias("shared"))
    )

    def select_probes(
        content: pa.StructScalar, tokens: pa.ListScalar, counts: pa.ListScalar
    ) -> list:
        group = TokenSetGroup.unpack(content)
        return select_probe_tokens(
            group, tokens.values.to_numpy(), counts.values.to_numpy(), similarity
        )

    probes = map_scalars(
        select_probes, _PROBES_TYPE, "content", "shared.token", "shared.count"
    )
    with_shared_tokens = groups.join(
        prevent_broadcast(shared_tokens_by_group), "group_id"
    )
    postings = materialize_with_stats(
        with_shared_tokens.select("group_id", inline(probes))
    )
    shared_probe_counts = postings.groupBy("token").count().filter("count > 1")
    n_slices = ceil(col("count") / _GROUPS_PER_SLICE)
    shared_postings = skew_join(
        postings, prevent_broadcast(shared_probe_counts), ["token"]
    )

    def build_join_side(alias: str, salt: Column) -> DataFrame:
        probe = struct("group_id", "smallest", "reach").alias(alias)
        salted = shared_postings.select("token", salt.alias("slice"), probe)
        return repartition_for_explode(salted, "token", "slice")

    left = build_join_side("a", pmod(xxhash64("group_id"), n_slices))
    right = build_join_side("b", explode(sequence(lit(0), n_slices - 1)))
    return (
        left.join(prevent_broadcast(right), ["token", "slice"])
        .filter(
            "a.group_id < b.group_id AND a.smallest <= b.reach AND b.smallest <= a.reach"
        )
        .selectExpr("a.group_id AS left_id", "b.group_id AS right_id")
        .distinct()
    )


def _compute_group_links(
    groups: DataFrame, pairs: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Compute summarised similarity links within each group and across each candidate pair."""

    def link_within_group(content: pa.StructScalar) -> list:
        group = TokenSetGroup.unpack(content)
        adjacency = find_similar_pairs(group, group, similarity)
        np.fill_diagonal(adjacency, False)
        return summarise_links(group.members, adjacency)

    def link_across_groups(contents: pa.ListScalar) -> list:
        left, right = map(TokenSetGroup.unpack, contents)
        cross_matches = find_similar_pairs(left, right, similarity)
        adjacency = np.pad(
            cross_matches, ((0, len(right.members)), (len(left.members), 0))
        )
        return summarise_links(
            np.concatenate([left.members, right.members]), adjacency | adjacency.T
        )

    # Repartition by both ids to avoid skew when one group appears in many pairs.
    endpoints = pairs.withColumn("group_id", explode(array(*pairs.columns)))
    with_content = repartition_for_explode(
        endpoints.join(prevent_broadcast(groups), "group_id"), *pairs.columns
    )
    pair_contents = with_content.groupBy(*pairs.columns).agg(
        collect_list("content").alias("contents")
    )
    intra_group_links = groups.select(
        inline(map_scalars(link_within_group, _LINKS_TYPE, "content"))
    )
    return intra_group_links.unionByName(
        pair_contents.select(
            inline(map_scalars(link_across_groups, _LINKS_TYPE, "contents"))
        )
    )
