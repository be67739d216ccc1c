"""Tokenize a batch of texts into 64-bit hashes of words and word n-grams.

A batch is processed as one array of UTF-8 bytes, which avoids a Python object per word. Two different words
or n-grams collide with probability 2**-64, and the operators treat equal hashes as equal values.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, splitmix64, ranges

SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizerRule:
    """Defines which characters are word characters.

    ASCII characters are word characters unless they match the regex class ``separators``; A to Z are lowercased.
    Non-ASCII characters are all word characters and are left unchanged, unless ``categories`` is given. In that
    case they are lowercased too, and count only if their Unicode category starts with one of those letters.
    """

    separators: bytes
    categories: str = ""


NON_WHITESPACE = TokenizerRule(rb"[\x20\x09-\x0D]")
ASCII_ALPHANUMERIC = TokenizerRule(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
ALPHANUMERIC = TokenizerRule(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", "LMN")
LETTERS = TokenizerRule(rb"[\x00-\x60\x7B-\x7F]", "LM")


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, as spans of ``data``: the texts' bytes with separators replaced by spaces."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spellings(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as strings."""
        lengths = self.ends[selection] - self.starts[selection]
        buffers = (
            lengths_to_offsets(lengths).astype(np.int32),
            self.data[ranges(self.starts[selection], lengths)],
        )
        return pa.StringArray.from_buffers(len(lengths), *map(pa.py_buffer, buffers))


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and text start offsets, with a space before each text and eight at the end."""
    buffer = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 7])
    return buffer, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1


def split_words(texts: pa.Array, rule: TokenizerRule) -> WordSpans:
    """Tokenize non-null texts into word spans."""
    buffer, text_starts = concat_text_bytes(
        pc.utf8_lower(texts) if rule.categories else texts
    )
    translation_table = re.sub(rule.separators, b" ", bytes(range(256)).lower())
    data = np.frombuffer(buffer.translate(translation_table), np.uint8)
    if rule.categories:
        data = _mask_excluded_categories(data, rule.categories)
    is_word_byte = data != SPACE_BYTE
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )


def _mask_excluded_categories(data: np.ndarray, categories: str) -> np.ndarray:
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_offsets]
    codes, code_points = pd.factorize(
        np.frombuffer(non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32)
    )
    is_separator = np.array(
        [
            unicodedata.category(chr(code_point))[0] not in categories
            for code_point in code_points
        ],
        bool,
    )
    data = data.copy()
    data[
        non_ascii_offsets[is_separator[codes][np.cumsum(non_ascii_bytes >= 0xC0) - 1]]
    ] = SPACE_BYTE
    return data


def code_point_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point in UTF-8 ``data``."""
    return np.flatnonzero((data & 0xC0) != 0x80)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte blocks. ``data`` must extend at least seven bytes past the last span."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_block_counts)
    offsets = ranges(1, extra_block_counts) * 8
    blocks = (
        uint64_view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64(blocks ^ offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(extra_block_counts)[:-1],
    )
    return hashes


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text as a single span with :func:`hash_spans`."""
    buffer, starts = concat_text_bytes(texts)
    return hash_spans(np.frombuffer(buffer, np.uint8), starts[:-1], starts[1:] - 1)


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hashes of the n-grams formed by appending one word to each prefix."""
    return splitmix64(prefix_hashes * GOLDEN_RATIO_64 + word_hashes)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index of each sliding window of ``width`` words, and the window offsets per text.

    A text with at least one word but fewer than ``width`` yields a single window.
    """
    word_counts = np.diff(bounds)
    window_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return ranges(bounds[:-1], window_counts), lengths_to_offsets(window_counts)


def shingles(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each window from :func:`window_starts`, and the window offsets per text."""
    starts, bounds = window_starts(words.bounds, width)
    # Pad between texts so that a short text's window does not extend into the next text.
    padding = np.arange(len(words.bounds)) * (width - 1)
    padded_hashes = np.zeros(words.bounds[-1] + padding[-1] + width, np.uint64)
    padded_hashes[ranges((words.bounds + padding)[:-1], np.diff(words.bounds))] = (
        words.hashes()
    )
    ngram_hashes = padded_hashes
    for shift in range(1, width):
        ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], padded_hashes[shift:])
    return ngram_hashes[starts + np.repeat(padding[:-1], np.diff(bounds))], bounds
