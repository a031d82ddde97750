"""Test the token-group Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from ledgerflow.llm import jaccard_join, queries, sql
from ledgerflow.llm.jaccard_join import drop_near_duplicates, jaccard_components
from ledgerflow.llm.shingles import (
    JaccardThreshold,
    find_isolated_texts,
    compute_shingle_sets,
    text_key,
)
from ledgerflow.operators import relational
from tests.compare import (
    assert_same_table,
    collect_column,
    connect_duckdb,
    collect_rows,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(texts, threshold):
    shingle_sets = [make_shingles(text, threshold.width) for text in texts]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold.percent * len(left | right):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), link_counts, component_ids)
    )


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters by editing earlier texts, many of which share a passage."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    passage = rng.choices(vocabulary, k=25)
    texts = [rng.choices(vocabulary, k=rng.randrange(1, 70)) for _ in range(30)]
    texts += [passage + rng.choices(vocabulary, k=rng.randrange(12)) for _ in range(40)]
    for _ in range(250):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(3)] = rng.choices(
            vocabulary, k=rng.randrange(3)
        )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def test_hashes_are_equal_only_for_equal_shingles():
    texts = [
        "a b c d",
        "A\tb  c\n",
        "a b",
        "ab",
        "ba",
        "b a",
        "",
        " ",
        "É",
        "é",
        "a a a a",
        "a\0",
    ]
    hashes, sizes = compute_shingle_sets(pa.array(texts), width=3)
    hash_sets = [
        set(text_hashes) for text_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    shingle_sets = [make_shingles(text, 3) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, shingle_sets)
    ]
    assert overlaps[0] == overlaps[1]


@pytest.mark.parametrize(
    ("similarity", "group_size", "broadcast_rows"),
    [(JaccardThreshold(3, 90), 256, 1000), (JaccardThreshold(2, 70), 3, 0)],
)
def test_components_match_brute_force_for_any_group_size(
    documents, monkeypatch, similarity, group_size, broadcast_rows
):
    monkeypatch.setattr(jaccard_join, "_GROUPS_PER_SLICE", group_size)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", broadcast_rows)
    boundary_texts = [" ".join(map(str, range(size))) for size in (12, 11, 9)]
    texts = [
        *generate_near_duplicates(similarity.width),
        *boundary_texts,
        None,
        "",
        " ",
        "",
        "Hi",
        "hI\n",
    ]
    components_df = jaccard_components(documents(texts), similarity, group_size)
    actual = collect_rows(
        components_df, "doc_id", "n_shingles", "n_links", "component_id"
    )
    assert actual == brute_force_components(texts, similarity)


def test_isolated_texts_include_unique_texts_and_exclude_near_duplicates(documents):
    texts = [
        " ".join(f"{n}-{word}" for word in range(80)) for n in range(50)
    ] + generate_near_duplicates(0)
    docs_df = documents(texts)
    isolated_df = find_isolated_texts(
        docs_df, JaccardThreshold(), total_shingles=10_000
    )
    isolated_ids = collect_column(
        docs_df.join(isolated_df, text_key("text") == isolated_df["text_key"]), "doc_id"
    )
    link_counts = [
        n_links
        for _, _, n_links, _ in brute_force_components(texts, JaccardThreshold())
    ]
    assert isolated_ids[:50] == list(range(50)) and not any(
        link_counts[doc_id] for doc_id in isolated_ids
    )


def test_drop_near_duplicates_keeps_one_row_per_component(table):
    long_text = " ".join(map(str, range(150_000)))
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
    ]
    rows += [(None, "no id"), (None, "NO ID"), (8, None), (9, None), (10, "")]
    docs_df = table("doc_id long, text string", rows)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["row", "identity", "component_id", "count"], lit(1))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(
        deduplicated_df.select("doc_id", lower(F.right("text", lit(5))))
    ) == [
        (3, " more"),
        (7, "other"),
        (7, "twice"),
        (8, None),
        (9, None),
        (10, ""),
        (None, "no id"),
    ]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        JaccardThreshold(percent=0)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = (
        connect_duckdb(medium_dir).sql(sql.NEAR_DUPLICATE_COMPONENTS).to_arrow_table()
    )
    assert_same_table(
        queries.near_duplicate_components(spark, medium_dir).toArrow(), expected
    )
