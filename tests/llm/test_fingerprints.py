"""Tests for SimHash fingerprints and Hamming-radius search."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.fingerprints import (
    find_hamming_neighbours,
    simhash,
    build_permutation_masks,
)
from shoptrail.llm.words import ALPHANUMERIC, shingles, split_words
from tests.compare import assert_rows_equal, executed_plan
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_empty_corpus,
    make_edge_case_df,
    edge_case_rows,
    generate_text,
    make_documents_df,
)


def expected_edits(documents) -> list[tuple]:
    ordered = sorted(
        ((row[0], row[1] or "") for row in documents),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    edits = []
    for (doc_id, text), (_, next_text) in zip(ordered, ordered[1:] + ordered[:1]):
        edited_text = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        edits.append(
            (doc_id, len(text), hashlib.sha256(edited_text.encode()).hexdigest())
        )
    return edits


def test_simhash_bits_match_weighted_majority_vote(spark):
    texts = [generate_text(seed + 1, seed) + " again and" * seed for seed in range(25)]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            make_documents_df(spark, texts).withColumn("mark", simhash("text"))
        ),
    ):
        terms = Counter(
            shingles(split_words(pa.array([text]), ALPHANUMERIC), 5)[0].tolist()
        ).items()
        votes = [
            sum(
                freq.bit_length() * (1 if term >> bit & 1 else -1)
                for term, freq in terms
            )
            for bit in range(64)
        ]
        assert row.mark % 2**64 == sum(
            1 << bit for bit, vote in enumerate(votes) if vote > 0
        )


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 7), (0, 1)])
def test_finds_all_fingerprints_within_radius(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    ]
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    signed = {
        fp: int.from_bytes(fp.to_bytes(8, "big"), "big", signed=True)
        for fp in fingerprints
    }
    df = spark.createDataFrame(
        [(signed[fp],) for fp in fingerprints] + [(None,)], "fingerprint long"
    )
    expected = [
        (
            signed[a],
            sorted(signed[b] for b in signed if 0 < (a ^ b).bit_count() <= radius),
        )
        for a in signed
    ]
    assert_rows_equal(
        find_hamming_neighbours(df, radius, blocks, tile_size=8), expected
    )


def test_permuted_tables_are_not_broadcast(spark):
    fingerprints_df = spark.range(2000).selectExpr(
        "xxhash64(id div 2) ^ (id % 2) as fingerprint"
    )
    neighbours_df = find_hamming_neighbours(fingerprints_df)
    assert_rows_equal(
        neighbours_df.collect(), [(fp, [fp ^ 1]) for (fp,) in fingerprints_df.collect()]
    )
    assert "BroadcastExchange" not in executed_plan(neighbours_df)


def test_rejects_too_few_blocks_for_radius():
    with pytest.raises(ValueError):
        build_permutation_masks(4, 4)


def test_edited_document_is_more_similar_than_next_document(spark, sample_folder):
    rows = queries.document_fingerprints(spark, sample_folder).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        expected_edits(queries.read_documents(spark, sample_folder).collect()),
    )
    assert mean(row.near_edited > row.near_next for row in rows) > 0.97
    for row in rows:
        assert (
            row.near_edited
            == 1
            - (int(row.fingerprint, 16) ^ int(row.edited_fingerprint, 16)).bit_count()
            / 64
        )


def test_edge_case_rows(spark, tmp_path):
    make_edge_case_df(spark, "fingerprint", "next").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.document_fingerprints(spark, str(tmp_path)).collect()
    assert_rows_equal([row[:3] for row in rows], expected_edits(edge_case_rows()))
    assert len({row.fingerprint for row in rows}) == len(
        {row[1] or "" for row in edge_case_rows()}
    )
    assert all(row.near_edited == 1 for row in rows if row.n_chars < 4)


def test_empty_corpus(spark, tmp_path):
    make_empty_corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.document_fingerprints(spark, str(tmp_path)).collect() == []
