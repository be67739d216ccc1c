"""N-gram language model scoring with deleted interpolation."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.frames import store
from shoptrail.llm.ngram_model import fit_interpolation_weights, score_documents
from tests.events import shuffled
from tests.llm.corpora import (
    collect_sorted_by_id,
    collect_and_check_edge_cases,
    make_empty_corpus,
    make_edge_case_df,
    make_documents_df,
)


class ReferenceNgramModel:
    """In-memory reference implementation of the n-gram model."""

    def __init__(self, training_texts: list[str | None], order: int) -> None:
        self.order = order
        self.ngrams = Counter()
        self.contexts = Counter()
        for text in training_texts:
            for ngram in self.ngrams_of(text):
                for start in range(order):
                    self.ngrams[ngram[start:]] += 1
                    self.contexts[ngram[start:-1]] += 1
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def ngrams_of(self, text: str | None) -> list[tuple]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        tokens = ["start"] * (self.order - 1) + words + ["end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def base(self, text: str | None) -> tuple:
        counts = [self.ngrams[ngram[-1:]] for ngram in self.ngrams_of(text)]
        total = self.contexts[()]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(self.vocabulary) + 1)))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, pytest.approx(score)

    def chance(self, ngram: tuple, weights: np.ndarray) -> float:
        suffixes = [
            ngram[-length:]
            for length in range(1, self.order + 1)
            if self.contexts[ngram[-length:-1]]
        ]
        estimates = [1 / (len(self.vocabulary) + 1)] + [
            self.ngrams[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes
        ]
        bucket = 64 * len(suffixes) + (
            self.contexts[suffixes[-1][:-1]].bit_length() if len(suffixes) > 1 else 0
        )
        return sum(
            weight * estimate for weight, estimate in zip(weights[bucket], estimates)
        )


def generate_markov_text(seed: int) -> str:
    """Generate text in which each word is usually determined by the previous two."""
    rng, token_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randint(0, 50)):
        token_ids.append(
            (token_ids[-1] + 2 * token_ids[-2]) % 11
            if rng.random() < 0.8
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"{rng.choice('wW')}{token_id}" for token_id in token_ids[2:])


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_and_probabilities_sum_to_one(spark, order):
    texts = [generate_markov_text(seed) for seed in range(400)]
    scored_df, weights = score_documents(
        make_documents_df(spark, texts), F.col("doc_id") < 300, order, block_bytes=8000
    )
    reference = ReferenceNgramModel(texts[:300], order)
    rows = collect_sorted_by_id(scored_df)
    for text, row in zip(texts, rows, strict=True):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == reference.base(text)
        probabilities = (
            reference.chance(ngram, weights) for ngram in reference.ngrams_of(text)
        )
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))
    for ngram in reference.ngrams_of("w1 w3 w5 unseen w1 w1"):
        next_tokens = [*reference.vocabulary, "unknown"]
        assert sum(
            reference.chance((*ngram[:-1], token), weights) for token in next_tokens
        ) == pytest.approx(1)
    if order == 3:
        assert sum(row.score for row in rows[300:]) > 0.65 * sum(
            row.base_score for row in rows[300:]
        )


def test_em_recovers_mixture_weights_per_bucket(spark):
    estimates = np.array([[1 / 3, 0.8, 0.0], [1 / 3, 0.2, 0.9], [1 / 3, 0.0, 0.1]])
    mixtures = {129: [0.2, 0.7, 0.1], 133: [0.1, 0.2, 0.7]}
    events = [
        (bucket, *row, round(1e6 * np.dot(row, mix)))
        for bucket, mix in mixtures.items()
        for row in estimates.tolist()
    ]
    events_df = spark.createDataFrame(
        events, "bucket int, p0 double, p1 double, p2 double, tokens long"
    )
    weights = fit_interpolation_weights(store(events_df.coalesce(1), "events"), 2, 1e-5)
    assert weights[[129, 130, 133, 150]] == pytest.approx(
        np.array([mixtures[129]] * 2 + [mixtures[133]] * 2), abs=0.02
    )


def test_sample_corpus_base_scores_match_reference(spark, sample_folder):
    documents = collect_sorted_by_id(queries.read_documents(spark, sample_folder))
    held_out_mask = [zlib.crc32(str(row.doc_id).encode()) % 5 == 1 for row in documents]
    reference = ReferenceNgramModel(
        [
            row.text
            for row, is_held_out in zip(documents, held_out_mask)
            if not is_held_out
        ],
        1,
    )
    rows = collect_sorted_by_id(queries.language_model_scores(spark, sample_folder))
    assert [row[1:6] for row in rows] == [
        (is_held_out, *reference.base(row.text))
        for row, is_held_out in zip(documents, held_out_mask)
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_edge_case_rows(spark):
    rows = collect_and_check_edge_cases(
        score_documents(
            make_edge_case_df(spark, "Score", "n_tokens"), F.col("doc_id") != 8
        )[0]
    )
    reference = ReferenceNgramModel(
        [row.text for row in rows if row.doc_id not in (8, None)], 1
    )
    assert all(
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        == reference.base(row.text)
        for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("deleted_one_in", [1, 2])
def test_edge_case_rows_match_reference_when_held_out_for_weight_fitting(
    spark, deleted_one_in
):
    docs = make_edge_case_df(spark, "deleted", "apart")
    scored_df, weights = score_documents(
        docs, F.col("doc_id") != 7, deleted_one_in=deleted_one_in, block_bytes=1000
    )
    rows = collect_and_check_edge_cases(scored_df)
    reference = ReferenceNgramModel(
        [row.text for row in rows if row.doc_id not in (7, None)], 3
    )
    for row in rows:
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == reference.base(row.text)
        probabilities = (
            reference.chance(ngram, weights) for ngram in reference.ngrams_of(row.text)
        )
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))


def test_weight_fitting_shuffles_only_held_out_texts(spark, tmp_path):
    # Append one long random token so that each text takes far more bytes than its n-grams.
    texts = [
        f"{generate_markov_text(seed)} {random.Random(seed).randbytes(10_000).hex()}"
        for seed in range(400)
    ]
    docs = make_documents_df(spark, texts)
    assert (
        0
        < shuffled(
            spark,
            tmp_path / "events",
            lambda: score_documents(docs, F.lit(True)),
            "Bytes",
        )
        < 400 * 3_000
    )


def test_empty_corpus_and_empty_training_set(spark):
    assert score_documents(make_empty_corpus(spark), F.lit(True))[0].collect() == []
    assert score_documents(make_documents_df(spark, ["a b"]), F.lit(False))[
        0
    ].first() == (0, "a b", 3, 0, 0, 0.0, 0.0, 1.0)
