"""Language identification using word-based backoff.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by
the mean over its longest in-vocabulary character n-grams. A text's score is the mean over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    offsets_to_parent_indices,
    ranges,
    estimate_text_sizes,
    map_text_chunks,
)
from shoptrail.llm.frames import store, sanitize_text
from shoptrail.llm.words import (
    LETTERS,
    WordSpans,
    code_point_offsets,
    hash_spans,
    hash_texts,
    split_words,
)
from shoptrail.storage import release

UNDETERMINED = "und"
_WHOLE_WORD_NGRAM_LENGTH = 0
_COUNTING_CHUNK_BYTES = 6 << 20


def train_language_model(
    labelled_df: DataFrame, longest_ngram: int = 5, max_entries: int = 2_000_000
) -> DataFrame:
    """Train a language identification model on the rows that have both ``text`` and ``lang``.

    The model is a table of ``lang, n, feature, gain``, where ``n`` is the n-gram length, or 0 for a whole word.
    Each language and length gets an equal share ``k`` of ``max_entries`` and keeps the features with a relative
    frequency above ``1 / k``. At most ``k`` features can qualify, so the model size is bounded for any corpus.
    ``gain`` is the log10 frequency relative to that threshold. A missing feature is scored at the threshold.
    """
    texts_df = labelled_df.where("lang is not null").select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "lang string, word string, uses long"
    )
    word_counts_df = store(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("uses").alias("uses")),
        "language-words",
    )
    ngram_counts_df = store(
        _count_ngrams(word_counts_df, longest_ngram), "language-ngrams"
    )
    features_df = word_counts_df.selectExpr(
        "lang", f"{_WHOLE_WORD_NGRAM_LENGTH} as n", "word as feature", "uses"
    ).unionByName(ngram_counts_df)

    totals_df = store(
        features_df.groupBy("lang", "n").agg(F.sum("uses").alias("total")),
        "language-totals",
    )
    entries_per_group = max_entries / max(1, totals_df.count())
    gains_df = features_df.join(totals_df, ["lang", "n"]).withColumn(
        "gain", F.log10(F.col("uses") / F.col("total") * entries_per_group)
    )
    model_df = store(
        gains_df.where("gain > 0").select("lang", "n", "feature", "gain"),
        "language-model",
    )
    release(word_counts_df, ngram_counts_df, totals_df)
    return model_df


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts per language and chunk to avoid shuffling individual word occurrences."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_slices(
                estimate_text_sizes(texts), _COUNTING_CHUNK_BYTES
            ):
                words = split_words(texts[chunk], LETTERS)
                codes, unique_hashes = pd.factorize(words.hashes())
                example_indices = np.empty(len(unique_hashes), np.int64)
                example_indices[codes] = np.arange(len(codes))
                columns = (
                    pa.repeat(lang, len(unique_hashes)),
                    words.spellings(example_indices),
                    pa.array(np.bincount(codes)),
                )
                yield pa.record_batch(list(columns), ["lang", "word", "uses"])


def _count_ngrams(word_counts_df: DataFrame, max_length: int) -> DataFrame:
    """Derive character n-gram counts from word counts. Words are space-padded, but a lone space is not counted."""
    # A regex needs only one pass, whereas each substring call would rescan a very long word from the start.
    ngrams_sql = " || ".join(
        f"regexp_extract_all(marked, '(?=(.{{{n}}})).')"
        for n in range(1, max_length + 1)
    )
    return (
        word_counts_df.selectExpr("lang", "uses", "concat(' ', word, ' ') as marked")
        .selectExpr("lang", "uses", f"explode({ngrams_sql}) as feature")
        .where("feature != ' '")
        .groupBy("lang", F.length("feature").alias("n"), "feature")
        .agg(F.sum("uses").alias("uses"))
    )


@dataclass(frozen=True)
class _FeatureGainIndex:
    """Inverted index from each feature of one n-gram length to the languages that have it and their gains."""

    hashes: pd.Index
    bounds: np.ndarray
    langs: np.ndarray
    gains: np.ndarray

    def add_to(
        self,
        scores: np.ndarray,
        text_indices: np.ndarray,
        feature_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each feature's weighted gains to its text's row in ``scores``, in place."""
        lang_counts = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
        entry_indices = ranges(self.bounds[feature_ids], lang_counts)
        flat_indices = (
            np.repeat(text_indices * scores.shape[1], lang_counts)
            + self.langs[entry_indices]
        )
        weighted_gains = self.gains[entry_indices] * np.repeat(weights, lang_counts)
        scores += np.bincount(flat_indices, weighted_gains, scores.size).reshape(
            scores.shape
        )


def _index_model(model: pa.Table) -> tuple[list[str], dict[int, tuple]]:
    """Return the model's languages and the :class:`_FeatureGainIndex` fields for each n-gram length."""
    languages = sorted(model["lang"].unique().to_pylist())
    index_fields = {}
    for n in model["n"].unique().to_pylist():
        entries = model.filter(pc.equal(model["n"], n))
        hashes = hash_texts(entries["feature"])
        sort_order = np.argsort(hashes)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        lang_ids = pc.index_in(entries["lang"], pa.array(languages)).to_numpy()
        index_fields[n] = (
            pd.Index(unique_hashes),
            lengths_to_offsets(counts),
            lang_ids[sort_order],
            entries["gain"].to_numpy()[sort_order],
        )
    return languages, index_fields


def _score_words(
    words: WordSpans, gain_indexes: dict[int, _FeatureGainIndex], num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total word gain per language, and how many of its words matched any feature."""
    scores = np.zeros((len(words.bounds) - 1, num_languages))
    text_indices = offsets_to_parent_indices(words.bounds)
    unmatched = np.arange(len(words.starts))
    if _WHOLE_WORD_NGRAM_LENGTH in gain_indexes:
        feature_ids = gain_indexes[_WHOLE_WORD_NGRAM_LENGTH].hashes.get_indexer(
            words.hashes()
        )
        matched = unmatched[feature_ids >= 0]
        unmatched = unmatched[feature_ids < 0]
        gain_indexes[_WHOLE_WORD_NGRAM_LENGTH].add_to(
            scores, text_indices[matched], feature_ids[matched], np.ones(len(matched))
        )

    char_offsets = code_point_offsets(words.data)
    padded_starts = np.searchsorted(char_offsets, words.starts[unmatched]) - 1
    padded_lengths = (
        np.searchsorted(char_offsets, words.ends[unmatched]) + 1 - padded_starts
    )
    for n in sorted(gain_indexes.keys() - {_WHOLE_WORD_NGRAM_LENGTH}, reverse=True):
        ngram_counts = np.maximum(padded_lengths - n + 1, 0)
        ngram_starts = ranges(padded_starts, ngram_counts)
        feature_ids = gain_indexes[n].hashes.get_indexer(
            hash_spans(
                words.data, char_offsets[ngram_starts], char_offsets[ngram_starts + n]
            )
        )
        word_indices = np.repeat(np.arange(len(unmatched)), ngram_counts)[
            feature_ids >= 0
        ]
        hits = np.bincount(word_indices, minlength=len(unmatched))
        gain_indexes[n].add_to(
            scores,
            text_indices[unmatched[word_indices]],
            feature_ids[feature_ids >= 0],
            1 / hits[word_indices],
        )
        unmatched = unmatched[hits == 0]
        padded_starts = padded_starts[hits == 0]
        padded_lengths = padded_lengths[hits == 0]
    return scores, np.diff(words.bounds) - np.bincount(
        text_indices[unmatched], minlength=len(scores)
    )


def identify_language(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the whole ``text``, and a confidence ``score`` from 0 to 1.

    ``model`` comes from :func:`train_language_model`. Its size is bounded, so it is broadcast and the corpus is
    not shuffled. The score is the predicted language's posterior, treating ``k`` words as ``sqrt(k)`` independent
    observations, times the fraction of words that match any feature. Text in an unknown script therefore scores 0.

    Ties go to the language that sorts first. If the text is null or has no letters, or the model is empty,
    the result is ``und`` with a score of 0.
    """
    languages, index_fields = _index_model(model.toArrow())
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(index_fields)
    labels = languages or [UNDETERMINED]

    def predict(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = split_words(texts, LETTERS)
        scores, matched_counts = _score_words(
            words,
            {
                n: _FeatureGainIndex(*fields)
                for n, fields in broadcast_fields.value.items()
            },
            len(labels),
        )
        odds = 10 ** (
            (scores - scores.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(matched_counts, 1))[:, None]
        )
        coverage = matched_counts / np.maximum(np.diff(words.bounds), 1)
        return {
            "lang_pred": pa.array(labels).take(scores.argmax(axis=1)),
            "score": coverage / odds.sum(axis=1),
        }

    predictions_df = map_text_chunks(
        docs, sanitize_text(), predict, {"lang_pred": "string", "score": "double"}
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    return predictions_df.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
        }
    )
