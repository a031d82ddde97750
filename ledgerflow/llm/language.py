"""Word-level language identification with a linear-chain conditional random field (CRF).

Labels are only available per document, so code-switched training data is synthesised by splicing
runs of words from different documents. The CRF learns emission weights for affixes, character
n-grams and lexicon entries, and transition weights between languages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, lit, regexp_extract_all

from ledgerflow.llm.arrays import (
    to_list_array,
    segment_offsets,
    segment_ids,
    reduce_segments,
    run_start_mask,
    find_runs,
    mix_hash64,
    to_struct_array,
)
from ledgerflow.llm.batches import CHUNK_BYTES, chunk_slices, map_texts, sanitize_text
from ledgerflow.llm.crf import TokenSequences, Crf, train_crf
from ledgerflow.llm.sampling import stratified_sample
from ledgerflow.llm.words import (
    ASCII_NON_LETTERS,
    TokenizedTexts,
    classify_code_points,
    to_code_points,
    split_words,
)
from ledgerflow.session import materialize_with_stats

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NUM_HASHED_FEATURES = 1 << 16
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4

# Each task pre-aggregates the word counts of this many chunks before emitting them.
_CHUNKS_PER_AGGREGATION = 16

_PASSAGE_CHARACTERS = 400
_TRAINING_BATCHES = 16
_WORDS_PER_RUN = 12
_RUNS_PER_SEQUENCE = 3

_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class Lexicon:
    """Common words, with a word-by-language boolean matrix marking where each is common."""

    words: pa.Array
    is_common: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF, its languages in label order, and the lexicon used for its features."""

    languages: list[str]
    lexicon: Lexicon
    field: Crf


def fit_language_model(
    docs: DataFrame, max_passages: int = 6000, lexicon_size: int = 5000, seed: int = 0
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    Words are counted over all rows. A language's lexicon holds the words that occur more than once
    and have a relative frequency of at least ``1 / lexicon_size``, which caps it at
    ``lexicon_size`` entries. The CRF is trained on at most ``max_passages`` passages of 400
    characters, sampled from any position in the texts and stratified evenly by language.

    Rows with a null language or without letters are ignored, and duplicate passages are sampled
    only once. If no rows remain, the model has no languages. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` languages.
    """
    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    languages, lexicon = _build_lexicon(labelled_docs, lexicon_size)
    passage_array = regexp_extract_all(
        "text", lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0
    )
    passages = labelled_docs.select("lang", explode(passage_array).alias("text"))
    sample = stratified_sample(
        passages.filter(col("lang").isin(languages)), "lang", max_passages
    )
    batches = list(
        _generate_code_switched_batches(
            sample, languages, lexicon, np.random.default_rng(seed)
        )
    )
    crf = train_crf(batches, len(languages), _NUM_HASHED_FEATURES + len(languages))
    return LanguageModel(languages, lexicon, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in ``text``, and add or overwrite three columns.

    ``segments`` lists the spans (``lang``, ``start``, ``end`` in code points) of consecutive words
    with the same most likely language. ``lang_pred`` is the language with the largest expected
    share of the words, with ties broken alphabetically, and ``score`` is that share.

    A text that is null or has no letters gets ``und`` with score 0 and no segments, as does every
    text if the model has no languages. All rows are kept, and identical texts get the same result.
    """
    # Memory usage is proportional to the number of words times the number of languages.
    chunk_bytes = CHUNK_BYTES * 4 // max(len(model.languages), 4)
    prediction = map_texts(
        partial(_predict, model), _PREDICTION_SCHEMA, "text", chunk_bytes=chunk_bytes
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "segments")}
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array | list:
    words, word_chars = _read(texts)
    if not model.languages or not len(words.ids):
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    marginals, _ = model.field.marginals(
        _featurize_words(words, word_chars, model.lexicon)
    )
    shares = (
        reduce_segments(np.add, marginals, words.counts)
        / np.maximum(words.counts, 1)[:, None]
    )
    # Round off floating-point noise, which depends on the other texts in the batch.
    shares = shares.round(6)
    label_names = pa.array([*model.languages, UNDETERMINED])
    text_labels = np.where(
        words.counts > 0, shares.argmax(axis=1), len(model.languages)
    )

    word_labels = marginals.argmax(axis=1)
    text_ids = segment_ids(words.counts)
    run_starts, run_lengths = find_runs(text_ids, word_labels)
    start, end = words.spans(run_starts, run_starts + run_lengths - 1)
    segments = to_struct_array(
        lang=label_names.take(word_labels[run_starts]), start=start, end=end
    )
    return to_struct_array(
        lang_pred=label_names.take(text_labels),
        score=shares.max(axis=1),
        segments=to_list_array(
            np.bincount(text_ids[run_starts], minlength=len(texts)), segments
        ),
    )


def _read(texts: pa.Array) -> tuple[TokenizedTexts, tuple[np.ndarray, np.ndarray]]:
    """Tokenize texts into lowercase words, dropping words that contain no letter.

    Also returns the code points of each vocabulary entry's letters and marks, and their counts.
    """
    words = split_words(texts, ASCII_NON_LETTERS)
    vocabulary = pc.utf8_lower(words.vocabulary)
    code_points, lengths = to_code_points(vocabulary)
    category = classify_code_points(
        code_points, lambda char: ord(unicodedata.category(char)[0])
    )
    is_letter = category == ord("L")
    is_letter_or_mark = is_letter | (category == ord("M"))
    has_letter = (reduce_segments(np.add, is_letter, lengths) > 0)[words.ids]
    words = replace(
        words,
        vocabulary=vocabulary,
        ids=words.ids[has_letter],
        starts=words.starts[has_letter],
        ends=words.ends[has_letter],
        counts=reduce_segments(np.add, has_letter, words.counts),
    )
    return words, (
        code_points[is_letter_or_mark],
        reduce_segments(np.add, is_letter_or_mark, lengths),
    )


def _featurize_words(
    words: TokenizedTexts, word_chars: tuple[np.ndarray, np.ndarray], lexicon: Lexicon
) -> TokenSequences:
    """Extract word features: hashed n-grams, prefixes and suffixes, and lexicon membership."""
    code_points, lengths = word_chars
    word_ids = segment_ids(lengths)
    offsets = segment_offsets(lengths)
    features, feature_types = [], []
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        hashes = mix_hash64(hashes + np.roll(code_points, 1 - size).view(np.uint64))
        # Use separate 16-bit parts of a substring's hash as its n-gram, prefix and suffix features.
        ngram_hashes, prefix_hashes, suffix_hashes, _ = (
            hashes.view(np.uint16).reshape(-1, 4).T
        )
        eligible_ids = np.flatnonzero(lengths >= size)
        features += [
            prefix_hashes[offsets[eligible_ids]],
            suffix_hashes[offsets[eligible_ids + 1] - size],
        ]
        feature_types += [eligible_ids, eligible_ids]
        if size <= _MAX_NGRAM_LENGTH:
            is_within_word = np.arange(len(code_points)) + size <= offsets[1:][word_ids]
            features.append(ngram_hashes[is_within_word])
            feature_types.append(word_ids[is_within_word])

    lexicon_indices = (
        pc.index_in(words.vocabulary, lexicon.words).fill_null(-1).to_numpy()
    )
    matched_ids = np.flatnonzero(lexicon_indices >= 0)
    match_indices, language_ids = np.nonzero(
        lexicon.is_common[lexicon_indices[matched_ids]]
    )
    return TokenSequences(
        types=words.ids,
        restarts=run_start_mask(segment_ids(words.counts)),
        n_types=len(lengths),
        features=np.concatenate([*features, _NUM_HASHED_FEATURES + language_ids]),
        feature_types=np.concatenate([*feature_types, matched_ids[match_indices]]),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_counts = _count_words_per_chunk(batches)
    while tables := list(islice(chunk_counts, _CHUNKS_PER_AGGREGATION)):
        grouped = pa.concat_tables(tables).group_by(["lang", "word"], use_threads=False)
        yield from grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _count_words_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk_slice in chunk_slices(texts):
                words, _ = _read(texts[chunk_slice])
                counts = np.bincount(words.ids, minlength=len(words.vocabulary))
                lang = pa.repeat(language, len(counts))
                word = words.vocabulary.cast(language.type)
                yield pa.table({"lang": lang, "word": word, "n": counts}).filter(
                    counts > 0
                )


def _build_lexicon(
    labelled_docs: DataFrame, lexicon_size: int
) -> tuple[list[str], Lexicon]:
    partial_counts = labelled_docs.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    counts = materialize_with_stats(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(totals)
    label = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    min_counts = lit(
        [max(2.0, totals[lang] / lexicon_size) for lang in languages]
    ).cast("array<double>")
    common_words = (
        counts.filter(col("n") >= min_counts[label])
        .select("word", label.alias("label"))
        .toArrow()
    )
    words = (
        common_words["word"]
        .combine_chunks()
        .cast(pa.large_string())
        .dictionary_encode()
    )
    is_common = np.zeros((len(words.dictionary), len(languages)), bool)
    is_common[words.indices.to_numpy(), common_words["label"].to_numpy()] = True
    return languages, Lexicon(words.dictionary, is_common)


def _generate_code_switched_batches(
    passages: pa.Table, languages: list[str], lexicon: Lexicon, rng: np.random.Generator
) -> Iterator[tuple[TokenSequences, np.ndarray]]:
    """Yield labelled code-switched sequences by splitting passages into shuffled runs of words.

    A small sample is reused across batches, so it gets as many training steps as a large one.
    """
    batch_size = max(
        len(passages) // _TRAINING_BATCHES, min(len(passages), 16 * len(languages))
    )
    batch_indices = np.resize(
        rng.permutation(len(passages)), (_TRAINING_BATCHES, batch_size)
    )
    for row_indices in batch_indices:
        batch = passages.take(row_indices)
        words, word_chars = _read(batch["text"].combine_chunks())
        if not len(words.ids):
            continue
        sequences = _featurize_words(words, word_chars, lexicon)
        labels = np.repeat(
            [languages.index(lang) for lang in batch["lang"].to_pylist()], words.counts
        )
        is_run_start = sequences.restarts | (
            rng.random(len(labels)) < 1 / _WORDS_PER_RUN
        )
        run_positions = rng.permutation(is_run_start.sum())[np.cumsum(is_run_start) - 1]
        word_order = np.argsort(run_positions, kind="stable")
        restarts = run_start_mask(run_positions[word_order] // _RUNS_PER_SEQUENCE)
        yield replace(
            sequences, types=sequences.types[word_order], restarts=restarts
        ), labels[word_order]
