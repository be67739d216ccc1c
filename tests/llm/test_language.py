"""Language identification."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from shoptrail.llm import queries
from shoptrail.llm.language import identify_language, train_language_model
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    collect_and_check_edge_cases,
    make_empty_corpus,
    make_edge_case_df,
    generate_text,
    make_documents_df,
)

TRAINING_SAMPLES = [
    (generate_text(60, seed, lang), lang) for lang in SYLLABLES for seed in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = spark.createDataFrame(
        [*TRAINING_SAMPLES, ("ignored", None), (None, "north")],
        "text string, lang string",
    )
    return train_language_model(labelled_df, longest_ngram=3, max_entries=6000)


def ngrams(word: str, n: int) -> list[str]:
    if n == 0:
        return [word]
    return [
        gram
        for start in range(len(word) + 3 - n)
        if (gram := f" {word} "[start : start + n]) != " "
    ]


def test_model_keeps_only_log_frequencies_above_floor(model):
    counts = defaultdict(Counter)
    for text, lang in TRAINING_SAMPLES:
        for n in range(4):
            counts[lang, n].update(
                gram for word in text.split() for gram in ngrams(word, n)
            )
    gains = [
        (*key, feature, math.log10(count / feature_counts.total() * 6000 / len(counts)))
        for key, feature_counts in counts.items()
        for feature, count in feature_counts.items()
    ]
    assert_rows_equal(model, [row for row in gains if row[-1] > 0])
    assert model.count() < len(gains)


def test_scores_match_per_word_backoff_reference(spark, model):
    gains = defaultdict(dict)
    for lang, n, feature, gain in model.collect():
        gains[n, feature][lang] = gain
    texts = [
        generate_text(3, seed, lang) for lang in SYLLABLES for seed in range(50, 56)
    ]
    texts += ["JA, que—на! zzz", "øq ñq", "中文"]

    for text, row in zip(
        texts,
        collect_sorted_by_id(identify_language(make_documents_df(spark, texts), model)),
    ):
        tokens, scores, n_scored = (
            re.findall(r"[^\W\d_]+", text.lower()),
            dict.fromkeys(sorted(SYLLABLES), 0.0),
            0,
        )
        for word in tokens:
            backoff_levels = (
                [gains[n, gram] for gram in ngrams(word, n) if (n, gram) in gains]
                for n in (0, 3, 2, 1)
            )
            matches = next(filter(None, backoff_levels), [])
            n_scored += bool(matches)
            for lang in scores:
                scores[lang] += sum(
                    lang_gains.get(lang, 0) for lang_gains in matches
                ) / max(1, len(matches))
        normalizer = sum(
            10 ** ((score - max(scores.values())) / math.sqrt(max(1, n_scored)))
            for score in scores.values()
        )
        assert (row.lang_pred, row.score) == (
            max(scores, key=scores.get),
            pytest.approx(n_scored / len(tokens) / normalizer),
        )


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text(100_000, 1, 'north')} {generate_text(200_000, 2, 'south')}"
    assert (
        identify_language(make_documents_df(spark, [text]), model).first().lang_pred
        == "south"
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        spark.createDataFrame(
            [("same", "b"), ("same", "a")], "text string, lang string"
        )
    )
    assert_rows_equal(
        identify_language(make_documents_df(spark, ["same"]), tied_model),
        [(0, "same", "a", 0.5)],
    )


def test_identifies_held_out_documents(spark, sample_folder):
    predictions_df = queries.language_id(spark, sample_folder).join(
        queries.read_documents(spark, sample_folder), "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    assert sum(row.lang == row.lang_pred for row in rows) / len(rows) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_edge_case_rows(spark):
    docs = make_edge_case_df(spark, "Score", "lang_pred")
    for row in collect_and_check_edge_cases(
        identify_language(docs, train_language_model(docs))
    ):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in ("north", "south") and row.score > 0.5)
            if has_letter
            else row[-2:] == ("und", 0.0)
        )


def test_empty_corpus_and_empty_training_set(spark, model):
    assert identify_language(make_empty_corpus(spark), model).collect() == []
    empty_model = train_language_model(make_empty_corpus(spark))
    assert_rows_equal(
        identify_language(make_documents_df(spark, ["ja"]), empty_model),
        [(0, "ja", "und", 0.0)],
    )
