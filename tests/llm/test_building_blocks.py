"""Tests for word hashing, skew-resistant DataFrame helpers and corpus-wide counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm import frames
from shoptrail.llm.arrays import chunk_slices, unique_with_inverse
from shoptrail.llm.corpus_counts import CorpusNgramCounts, Ngrams
from shoptrail.llm.words import (
    ASCII_ALPHANUMERIC,
    LETTERS,
    NON_WHITESPACE,
    hash_texts,
    shingles,
    split_words,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_text, make_documents_df

TEXTS = st.lists(st.text("abZ9 _.\n\x00éÉß—😀中", max_size=40), max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_equivalent_regex(texts):
    for rule, pattern, lower in (
        (
            NON_WHITESPACE,
            r"[^\x20\x09-\x0D]+",
            lambda text: text.encode().lower().decode(),
        ),
        (
            ASCII_ALPHANUMERIC,
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            lambda text: text.encode().lower().decode(),
        ),
        (LETTERS, r"[^\W\d_]+", str.lower),
    ):
        expected = [re.findall(pattern, lower(text)) for text in texts]
        actual = split_words(pa.array(texts, pa.string()), rule)
        tokens = actual.spellings(np.arange(len(actual.starts)))
        assert np.diff(actual.bounds).tolist() == list(map(len, expected))
        assert tokens.to_pylist() == sum(expected, [])
        assert actual.hashes().tolist() == hash_texts(tokens).tolist()
        assert len(set(actual.hashes())) == len(tokens.unique())


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "a" * 9]), max_size=7), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_words_are_equal(docs, width):
    ngrams = [
        tuple(doc[i : i + width])
        for doc in docs
        if doc
        for i in range(max(1, len(doc) - width + 1))
    ]
    hashes, _ = shingles(
        split_words(pa.array(map(" ".join, docs), pa.string()), NON_WHITESPACE), width
    )
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_unique_with_inverse_sorts_hashes_differing_only_in_low_bits(hashes):
    distinct, inverse = unique_with_inverse(np.array(hashes, np.uint64))
    assert (
        distinct.tolist() == sorted(set(hashes))
        and distinct[inverse].tolist() == hashes
    )


def test_chunk_slices_respect_size_limit_and_cover_input():
    assert list(chunk_slices(np.array([3, 3, 20, 1, 5, 1]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_running_totals_span_partitions_of_a_hot_key(spark):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice([0, 0, 0, 1, 2]), i, rng.randrange(9)) for i in range(300)
    )
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, number int, size long"
    )
    expected = [
        (*row, total)
        for row, total in zip(rows, accumulate((size for *_, size in rows), initial=0))
    ]
    assert_rows_equal(
        frames.with_running_totals(df, ["key", "number"], before=F.col("size")),
        expected,
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [5],
        [None, None],
        [3, 3, 3],
        [*range(40), 7, 7, None, -9, 2**62 + 1, 2**62 + 2],
    ],
)
def test_cyclic_lead_returns_next_row_with_wraparound(spark, keys):
    rows = [(key, f"value {i:02}") for i, key in enumerate(keys)]
    ordered = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    lead_df = frames.with_cyclic_lead(
        spark.createDataFrame(rows, "key long, value string"), "key", F.col("value")
    )
    assert_rows_equal(
        lead_df,
        [
            (*row, next_row[1])
            for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
        ],
    )


@pytest.mark.parametrize("hot_key, variants", [(None, 1000), (2**62 + 1, 1), (150, 3)])
def test_cyclic_lead_splits_hot_key_across_partitions(spark, hot_key, variants):
    rows = [(key, f"single {key}") for key in range(300)] + [
        (hot_key, f"hot {i % variants}") for i in range(2700)
    ]
    ordered = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    lead_df = frames.with_cyclic_lead(
        spark.createDataFrame(rows, "key long, value string"), "key", F.col("value")
    )
    actual = lead_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (*row, next_row[1]) for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert max(Counter(row.task for row in actual).values()) < 1100


def test_tiles_cover_each_probe_target_pair_once_with_bounded_size(spark):
    rows = [
        ("hot", member, 1, member % 3 == 0, member % 5 > 0) for member in range(150)
    ] + [("lone", 0, 1, True, True)]
    df = spark.createDataFrame(
        rows, "key string, member long, load long, is_probe boolean, is_target boolean"
    )
    tiles = defaultdict(list)
    for row in frames.tiles(df, ["key"], "member", 10).collect():
        tiles[row.key, row.tile].append(row)
    pairs = [
        (a.member, b.member)
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a.is_probe and b.is_target
    ]
    assert sorted(pairs) == list(
        product(range(0, 150, 3), (member for member in range(150) if member % 5))
    )
    assert max(map(len, tiles.values())) < 45


@pytest.mark.parametrize("fan_in, passes", [(1000, 3), (3, 1)])
def test_corpus_word_counts_are_independent_of_fan_in_and_passes(spark, fan_in, passes):
    texts = [generate_text(i % 30, i) + " the" for i in range(60)] + [""] * 20

    def parse_block(block):
        hashes = split_words(block["text"], NON_WHITESPACE).hashes()
        return Ngrams(hashes, np.array([[1], [2]]).repeat(len(hashes), axis=1))

    def build_counts_table(block, _, totals):
        tokens = pa.array(" ".join(block["text"].to_pylist()).split(), pa.string())
        return pa.table({"word": tokens, "once": totals[0], "twice": totals[1]})

    corpus = CorpusNgramCounts(
        make_documents_df(spark, texts),
        parse_block,
        block_bytes=600,
        fan_in=fan_in,
        passes=passes,
    )
    counts = Counter(" ".join(texts).split())
    assert corpus.documents == len(texts)
    assert_rows_equal(
        corpus.map_with_totals(
            build_counts_table, "word string, once long, twice long"
        ),
        [(word, counts[word], 2 * counts[word]) for word in counts.elements()],
    )
