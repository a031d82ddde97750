"""Vectorized tokenization of text batches into dictionary-encoded words."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerflow.llm.arrays import segment_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in reading order.

    ``ids`` index the distinct tokens in ``vocabulary``, and ``counts`` holds the number of tokens
    per text. ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the token spans from ``first`` through ``last``.

        Offsets are measured in code points, relative to the text that contains the span.
        """
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_indices = (
            np.searchsorted(self.text_starts, self.starts[first], "right") - 1
        )
        byte_offsets = np.stack(
            [self.text_starts[text_indices], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = True
) -> TokenizedTexts:
    """Tokenize ``texts`` on runs of ASCII ``separators``, which must include the space.

    ``lower`` lowercases A-Z only.
    """
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *text_bytes, b""])
    if lower:
        data = data.lower()
    is_word_byte = bytes(code not in separators for code in range(256))
    word_mask = np.frombuffer(data.translate(is_word_byte), bool)
    starts, ends = (
        (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    buffers = [segment_offsets(ends - starts), data.translate(None, separators)]
    words = pa.LargeStringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))
    encoded_words = words.dictionary_encode()
    text_starts = (
        segment_offsets(np.array([len(text) + 1 for text in text_bytes], np.int64)) + 1
    )
    return TokenizedTexts(
        ids=encoded_words.indices.to_numpy().astype(np.int64),
        vocabulary=encoded_words.dictionary,
        counts=np.diff(np.searchsorted(starts, text_starts)),
        data=np.frombuffer(data, np.uint8),
        starts=starts,
        ends=ends,
        text_starts=text_starts,
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``strings`` and the length of each string."""
    string_list = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    joined = pc.binary_join(string_list, pa.scalar("", strings.type))[0].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    return code_points, pc.utf8_length(strings).to_numpy()


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return the class of each code point, calling ``classify`` once per distinct character."""
    lookup_table = np.bincount(code_points)
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [classify(chr(point)) for point in distinct_points]
    return lookup_table[code_points]
