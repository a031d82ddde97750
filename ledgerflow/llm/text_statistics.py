"""Text quality features that separate prose from junk in any whitespace-delimited language."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ledgerflow.llm.arrays import (
    to_list_array,
    segment_offsets,
    segment_ids,
    reduce_segments,
    run_start_mask,
    find_runs,
)
from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    classify_code_points,
    to_code_points,
    split_words,
)

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = _CLASSES = range(5)
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»¿¡。、"
_SHORT_WORD_LENGTH = 3

# Additive smoothing: compute each ratio as if the text had this many extra typical words, so that
# very short texts do not produce extreme values by chance.
_PRIOR_WORDS = 4
_PRIOR_WORD_LENGTH = 5
_PRIOR_SHORT_WORD_RATIO = 0.3
_PRIOR_PAUSE_RATIO = 0.15


def document_statistics(text: Column | str) -> Column:
    """Compute a feature vector of finite values over the full text, treating null as empty.

    Sizes are log-transformed and ratios use the arcsine square root transform, which stabilizes
    their variance and brings them closer to a normal distribution.
    """
    return map_texts(_compute_statistics, "array<double>", text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITE_SPACE, lower=False)
    totals = _spelling_totals(words) | _repetition_totals(words)
    n_words = words.counts + _PRIOR_WORDS
    n_characters = totals["characters"] + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    sizes = [n_words, n_characters / n_words]
    ratios = [
        totals["capitals"] / n_characters,
        totals["symbols"] / n_characters,
        totals["with_digit"] / n_words,
        totals["with_symbol"] / n_words,
        totals["only_symbols"] / n_words,
        totals["shouted"] / n_words,
        (totals["short"] + _PRIOR_WORDS * _PRIOR_SHORT_WORD_RATIO) / n_words,
        (totals["before_pause"] + _PRIOR_WORDS * _PRIOR_PAUSE_RATIO) / n_words,
        totals["repeated"] / n_words,
        totals["repeated_at_once"] / n_words,
        totals["repeats_of_commonest"] / n_words,
    ]
    features = np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])
    return to_list_array(np.full(len(features), features.shape[1]), features.ravel())


def _classify_character(character: str) -> int:
    if character.isupper():
        return _UPPER
    if unicodedata.category(character)[0] in "LM":
        return _LOWER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _spelling_totals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute spelling features once per distinct word and sum them per text."""
    code_points, lengths = to_code_points(words.vocabulary)
    char_classes = classify_code_points(code_points, _classify_character)
    bin_ids = segment_ids(lengths) * len(_CLASSES) + char_classes
    class_counts = np.bincount(bin_ids, minlength=len(lengths) * len(_CLASSES))
    lower, upper, digits, _, symbols = class_counts.reshape(-1, len(_CLASSES)).T
    word_features = {
        "characters": lengths,
        "capitals": upper,
        "symbols": symbols,
        "with_digit": digits > 0,
        "with_symbol": symbols > 0,
        "only_symbols": symbols == lengths,
        "shouted": (upper > 1) & (lower == 0),
        "short": (lower + upper > 0) & (lengths <= _SHORT_WORD_LENGTH),
        "before_pause": char_classes[segment_offsets(lengths)[1:] - 1] == _PUNCTUATION,
    }
    return {
        name: reduce_segments(np.add, feature[words.ids], words.counts)
        for name, feature in word_features.items()
    }


def _repetition_totals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Count word repeats per text: overall, consecutive and of the most frequent word."""
    text_ids = segment_ids(words.counts)
    keys = text_ids * len(words.vocabulary) + words.ids
    run_starts, frequencies = find_runs(np.sort(keys))
    n_distinct = np.bincount(text_ids[run_starts], minlength=len(words.counts))
    return {
        "repeated": words.counts - n_distinct,
        "repeated_at_once": reduce_segments(
            np.add, ~run_start_mask(keys), words.counts
        ),
        "repeats_of_commonest": reduce_segments(
            np.maximum, frequencies - 1, n_distinct
        ),
    }
