"""Test vectorized tokenization against a per-text reference, plus chunking and sampling."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.batches import chunk_slices
from ledgerflow.llm.sampling import stratified_sample
from ledgerflow.llm.words import WHITE_SPACE, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é🎂 \n\x00", max_size=12), max_size=5))
def test_words_and_spans_match_reference_regex(texts):
    words = split_words(pa.array(texts, pa.string()), WHITE_SPACE)
    matches_by_text = [list(re.finditer(r"[^ \n]+", text)) for text in texts]
    assert words.counts.tolist() == [len(matches) for matches in matches_by_text]
    all_matches = [match for matches in matches_by_text for match in matches]
    assert words.vocabulary.take(words.ids).to_pylist() == [
        match[0].lower() for match in all_matches
    ]
    indices = np.arange(len(all_matches))
    assert list(zip(*words.spans(indices, indices))) == [
        match.span() for match in all_matches
    ]


def test_chunks_cover_each_text_once_without_splitting_it():
    texts = ["a" * size for size in (0, 3, 50, 1, 1, 9, 0)]
    chunks = [
        texts[chunk_slice]
        for chunk_slice in chunk_slices(pa.array(texts), chunk_bytes=10)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 10, 'rare', STRING(id % 2)) AS stratum", "id"
    )
    sample = stratified_sample(df, "stratum", 200)
    strata = sample["stratum"].to_pylist()
    assert (
        len(strata) == 200
        and strata.count("rare") == 10
        and 70 < strata.count("0") < 120
    )
    assert stratified_sample(df.repartition(5), "stratum", 200).equals(sample)
