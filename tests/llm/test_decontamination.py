"""Tests for the FM-index and the benchmark contamination search built on it."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.arrays import ranges
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpora import (
    collect_sorted_by_id,
    collect_and_check_edge_cases,
    make_empty_corpus,
    make_edge_case_df,
    generate_text,
    make_documents_df,
)

ITEM_SCHEMA = "item_id long, text string"


def word_matches(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(texts, items, width):
    """Yield each text's word count, matched word count, matching item ids, and spans as code point offsets."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = [match[0] for match in word_matches(text)]
        for i in range(max(len(tokens) - width + 1, min(1, len(tokens)))):
            ids_by_ngram[tuple(tokens[i : i + width])].add(item_id)
    lengths = set(map(len, ids_by_ngram))
    for text in texts:
        matches = word_matches(text)
        tokens, hit_positions, item_ids = [match[0] for match in matches], set(), set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if matched_ids := ids_by_ngram.get(tuple(tokens[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    item_ids |= matched_ids
        starts = [
            matches[i].start()
            for i in sorted(hit_positions)
            if i - 1 not in hit_positions
        ]
        ends = [
            matches[i].end()
            for i in sorted(hit_positions)
            if i + 1 not in hit_positions
        ]
        yield len(tokens), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), list(zip(starts, ends))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 2**20]), max_size=150),
    st.lists(st.integers(1, 2), min_size=1, max_size=4),
)
def test_fm_index_matches_linear_scan(symbols, phrase):
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FmIndex(np.array(symbols, int), sample_step=5)
    pattern = np.array([symbol if symbol in symbols else -1 for symbol in phrase])
    positions = index.locate(
        ranges(*index.search(pattern, np.array([0]), np.array([len(phrase)])))
    )
    assert sorted(positions) == [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 20, 1 << 20), (700, 100)])
def test_results_are_independent_of_shard_and_block_size(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(3)

    def random_text(max_words: int) -> str:
        tokens = rng.choices(["a", "B", "é", "É", "😀x"], k=rng.randint(0, max_words))
        return "".join(token + rng.choice([" ", ", ", "\n", "_"]) for token in tokens)

    texts = [random_text(60) for _ in range(60)] + ["a " * 500, "b b", "b b"]
    items = [(item_id, random_text(7) + "é a") for item_id in (1, 2, 10, 10, 33, None)]
    items += [(4, "a a a a a"), (4, "a a a a a"), (5, "b b b b"), (6, None), (7, "...")]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    result = find_contamination(
        make_documents_df(spark, texts), benchmark, 4, shard_bytes, block_bytes
    )
    for row, expected in zip(
        collect_sorted_by_id(result),
        brute_force_contamination(texts, items, 4),
        strict=True,
    ):
        spans = [(span.start, span.end) for span in row.spans]
        assert (row.n_words, row.n_hit, row.item_ids, spans) == expected
        assert row.contaminated == (row.n_hit > 0)
        clean_chars = (
            char
            for i, char in enumerate(row.text)
            if not any(start <= i < end for start, end in spans)
        )
        assert row.clean_text == "".join(clean_chars)


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    texts = [
        row.text
        for row in collect_sorted_by_id(queries.read_documents(spark, sample_folder))
    ]
    expected = brute_force_contamination(
        texts, queries.read_benchmark(spark, sample_folder).collect(), 10
    )
    rows = collect_sorted_by_id(queries.benchmark_contamination(spark, sample_folder))
    for row, (n_words, n_hit, ids, _) in zip(rows, expected, strict=True):
        assert row[1:6] == (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
    assert any(row.contaminated for row in rows)


def test_edge_case_rows(spark):
    items = [
        (1, generate_text(12, 2)),
        (2, generate_text(40, "long 3999")),
        (3, "ø" * 300_000),
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA).selectExpr(
        "*", "1 as row", "2 as block"
    )
    rows = collect_and_check_edge_cases(
        find_contamination(make_edge_case_df(spark, "spans", "N_HIT"), benchmark)
    )
    expected = brute_force_contamination([row.text for row in rows], items, 10)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        expected_row[:3] for expected_row in expected
    ]
    assert all(row.clean_text == row.text for row in rows if not row.contaminated)


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], ITEM_SCHEMA)
    assert find_contamination(make_empty_corpus(spark), empty_df).collect() == []
    assert find_contamination(make_documents_df(spark, ["a b"]), empty_df).first() == (
        0,
        "a b",
        2,
        [],
        [],
        0,
        False,
        "a b",
    )
