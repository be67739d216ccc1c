"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every
order. The weights depend on the context's *bucket*: the length of the longest observed context and the log2
bin of its frequency. They are fitted by expectation-maximisation on a held-out ("deleted") split of the training
texts, using counts from the retained split. Scoring then uses the counts of all training texts, without pruning.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.corpus_counts import BLOCK_BYTES, CorpusNgramCounts, Ngrams
from shoptrail.llm.frames import unwrap_rows, store, sanitize_text
from shoptrail.llm.words import NON_WHITESPACE, extend_ngram_hashes, split_words
from shoptrail.storage import release

_UNUSED, _RETAINED, _DELETED = -1, 0, 1
_END_OF_TEXT = 0
_BUCKETS_PER_LENGTH = 64
_EVENTS_PER_TASK = 400_000
_SCORE_SCHEMA = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class _TokenNgrams(Ngrams):
    """The n-gram ending at each token, concatenated by order; ``bounds`` holds each text's token offsets."""

    bounds: np.ndarray


@dataclass(frozen=True)
class _TokenCounts:
    """Total and distinct token counts for a set of training texts."""

    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_one_in: int = 10,
    tolerance: float = 1e-4,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, np.ndarray]:
    """Train on the rows where ``is_training`` is true, then score the full ``text`` of every row.

    Tokens are whitespace-delimited, ASCII-lowercased words followed by an end-of-text token; null is treated as
    empty. One in ``deleted_one_in`` training texts is held out to fit the weights, with duplicates in the same
    split. Given a token's count ``c``, ``N`` training tokens and vocabulary size ``V``, the added columns are:

    * ``n_tokens``, ``n_known`` (tokens with ``c > 0``) and ``train_tokens`` (``N``);
    * ``base_score``: the sum of ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``, a unigram baseline;
    * ``score``: the model's log10 probability of the text, and its per-token ``perplexity``.

    Out-of-vocabulary words map to one extra token, so every score is 0 if there is no training text. Duplicate
    rows are each counted. A training text's own n-grams are included in the counts, so scores of training and
    non-training texts are not comparable. Returns the scored rows and the weight matrix, with one row per bucket.
    """
    is_held_out = F.pmod(F.xxhash64(sanitize_text()), F.lit(deleted_one_in)) == 0
    split = F.when(
        is_training, F.when(is_held_out, _DELETED).otherwise(_RETAINED)
    ).otherwise(_UNUSED)
    # Avoid carrying the text twice: the passthrough struct only records whether it was non-null.
    passthrough = F.struct("*").withField("text", F.isnotnull("text"))
    input_df = docs.select(
        passthrough.alias("others"), sanitize_text().alias("text"), split.alias("part")
    )
    input_df = input_df.withColumn("deleted", F.col("part") == _DELETED)
    passes = max(1, order - 1)
    corpus = CorpusNgramCounts(
        input_df,
        lambda block: _tokenize(block, order),
        block_bytes,
        passes=passes,
        apart="deleted",
    )

    retained_totals, train_totals = _count_training_tokens(corpus)
    events = _count_held_out_events(
        corpus, order, retained_totals, train_totals.tokens - retained_totals.tokens
    )
    weights = fit_interpolation_weights(events, order, tolerance)
    release(events)

    def score_block(
        block: pa.Table, tokens: _TokenNgrams, totals: np.ndarray
    ) -> pa.Table:
        counts = totals.sum(axis=0).reshape(order, -1)
        buckets, estimates = _estimate_probabilities(
            counts, tokens.bounds, train_totals
        )
        token_metrics = {
            "n_tokens": np.ones(len(buckets), np.int64),
            "n_known": (counts[0] > 0).astype(np.int64),
            "base_score": np.log10(
                (counts[0] + 0.5)
                / (train_totals.tokens + 0.5 * (train_totals.distinct + 1))
            ),
            "score": np.log10((weights[buckets].T * estimates).sum(axis=0)),
        }
        doc_metrics = {
            name: np.add.reduceat(values, tokens.bounds[:-1])
            for name, values in token_metrics.items()
        }
        return pa.table(
            {"others": block["others"], "text": block["text"], **doc_metrics}
        )

    template_df = input_df.select(
        "others",
        "text",
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in _SCORE_SCHEMA.items()),
    )
    scored = corpus.map_with_totals(score_block, template_df.schema).withColumns(
        {
            "input": F.col("others").withField(
                "text", F.when(F.col("others.text"), F.col("text"))
            ),
            "train_tokens": F.lit(train_totals.tokens).cast("long"),
            "perplexity": F.expr("pow(10, -score / n_tokens)"),
        }
    )
    return (
        unwrap_rows(
            scored,
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "perplexity",
        ),
        weights,
    )


def _tokenize(block: pa.Table, order: int) -> _TokenNgrams:
    words = split_words(block["text"], NON_WHITESPACE)
    offsets = words.bounds + np.arange(len(words.bounds))
    ngrams = [np.insert(words.hashes(), words.bounds[1:], _END_OF_TEXT)]
    for length in range(1, order):
        contexts = np.roll(ngrams[-1], 1)
        # Use a distinct start-of-text context for each context length.
        contexts[offsets[:-1]] = length
        ngrams.append(extend_ngram_hashes(contexts, ngrams[0]))
    splits = np.tile(
        np.repeat(block["part"].to_numpy().astype(np.int8), np.diff(offsets)), order
    )
    return _TokenNgrams(
        np.concatenate(ngrams),
        np.stack([splits == _RETAINED, splits == _DELETED]),
        offsets,
    )


def _count_training_tokens(
    corpus: CorpusNgramCounts,
) -> tuple[_TokenCounts, _TokenCounts]:
    """Return the token counts of the retained split and of the full training set."""

    def count_tokens(block: pa.Table) -> pa.Table:
        tokens = _tokenize(block, 1)
        codes, unique_tokens = pd.factorize(tokens.hashes)
        retained, held_out = (
            np.bincount(codes[mask], minlength=len(unique_tokens))
            for mask in tokens.amounts
        )
        counts = pa.table(
            {
                "token": unique_tokens.view(np.int64),
                "retained": retained,
                "trained": retained + held_out,
            }
        )
        return counts.filter(retained + held_out > 0)

    vocabulary = corpus.map(
        count_tokens, "token long, retained long, trained long"
    ).groupBy("token")
    token_counts = vocabulary.agg(
        F.sum("retained").alias("retained"), F.sum("trained").alias("trained")
    )
    agg_exprs = (
        F.expr(f"struct(zeroifnull(sum({column})), count_if({column} > 0))")
        for column in ("retained", "trained")
    )
    retained_totals, train_totals = token_counts.agg(*agg_exprs).first()
    return _TokenCounts(*retained_totals), _TokenCounts(*train_totals)


def _estimate_probabilities(
    counts: np.ndarray, offsets: np.ndarray, totals: _TokenCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability estimates, from uniform to the highest order.

    Every word is followed by exactly one token, so a context's count equals that of the n-gram ending at the
    previous token, and the start-of-text count equals the end-of-text count.
    """
    context_counts = np.roll(counts, (1, 1), axis=(0, 1))
    context_counts[:, offsets[:-1]] = counts[0, -1]
    context_counts[0] = totals.tokens
    usable_orders = np.count_nonzero(context_counts, axis=0)
    frequency = np.take_along_axis(context_counts, usable_orders[None] - 1, axis=0)[0]
    buckets = usable_orders * _BUCKETS_PER_LENGTH + np.where(
        usable_orders > 1, np.frexp(frequency)[1], 0
    )
    uniform = np.full(counts.shape[1], 1 / (totals.distinct + 1))
    return buckets, np.vstack([uniform, counts / np.maximum(context_counts, 1)])


def _count_held_out_events(
    corpus: CorpusNgramCounts,
    order: int,
    retained_totals: _TokenCounts,
    held_out_tokens: int,
) -> DataFrame:
    """Count held-out ``tokens`` by ``bucket`` and estimates ``p0, p1, ...``, computed from the retained counts."""
    prob_cols = [f"p{length}" for length in range(order + 1)]

    def count_block_events(
        block: pa.Table, tokens: _TokenNgrams, totals: np.ndarray
    ) -> pa.Table:
        buckets, estimates = _estimate_probabilities(
            totals[_RETAINED].reshape(order, -1), tokens.bounds, retained_totals
        )
        events = pa.table(
            {"bucket": buckets.astype(np.int32), **dict(zip(prob_cols, estimates))}
        )
        counts = events.group_by(events.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.rename_columns({"count_all": "tokens"})

    schema = ", ".join(
        ["bucket int", *(f"{name} double" for name in prob_cols), "tokens long"]
    )
    events = corpus.map_with_totals(count_block_events, schema, only_apart=True)
    # Events are pre-aggregated per block. Merging them only after the shuffle bounds per-task memory.
    repartitioned = events.repartition(
        held_out_tokens // _EVENTS_PER_TASK + 1, "bucket", *prob_cols
    )
    return store(
        repartitioned.groupBy("bucket", *prob_cols).agg(
            F.sum("tokens").alias("tokens")
        ),
        "deleted-events",
    )


def fit_interpolation_weights(
    events: DataFrame, order: int, tolerance: float
) -> np.ndarray:
    """Fit the weights by EM on held-out ``events`` until an iteration gains less than ``tolerance`` nats per token.

    Each iteration is one aggregation. Every usable estimate gets a pseudocount of one, so its weight never drops
    to zero. A bucket with no events copies the weights of the nearest fitted bucket with the same context length,
    or keeps uniform weights if there is none.
    """
    buckets = np.arange((order + 1) * _BUCKETS_PER_LENGTH)
    usable_mask = (
        np.arange(order + 1) <= buckets[:, None] // _BUCKETS_PER_LENGTH
    ).astype(float)
    weights = usable_mask / usable_mask.sum(axis=1, keepdims=True)
    log_likelihood = -np.inf
    while True:
        bucket_weights = F.from_json(
            F.lit(json.dumps(weights.tolist())), "array<array<double>>"
        )[F.col("bucket")]
        terms = [
            bucket_weights[length] * F.col(f"p{length}") for length in range(order + 1)
        ]
        bucket_stats = (
            events.withColumn("mixture", sum(terms[1:], terms[0]))
            .groupBy("bucket")
            .agg(
                F.sum("tokens").alias("tokens"),
                F.expr("sum(tokens * ln(mixture)) as likelihood"),
                F.array(
                    *(
                        F.sum(F.col("tokens") * term / F.col("mixture"))
                        for term in terms
                    )
                ).alias("credits"),
            )
            .collect()
        )
        for row in bucket_stats:
            expected_counts = usable_mask[row.bucket] + row.credits
            weights[row.bucket] = expected_counts / expected_counts.sum()
        prev_log_likelihood = log_likelihood
        log_likelihood = sum(row.likelihood for row in bucket_stats) / max(
            1, sum(row.tokens for row in bucket_stats)
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break

    fitted_buckets = np.array(sorted(row.bucket for row in bucket_stats), int)
    for bucket in np.setdiff1d(buckets, fitted_buckets):
        candidates = fitted_buckets[
            fitted_buckets // _BUCKETS_PER_LENGTH == bucket // _BUCKETS_PER_LENGTH
        ]
        if candidates.size:
            weights[bucket] = weights[candidates[np.abs(candidates - bucket).argmin()]]
    return weights
