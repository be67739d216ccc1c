"""Source mixing with Sainte-Laguë apportionment."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shoptrail.llm import queries
from shoptrail.llm.frames import store
from shoptrail.llm.mixing import (
    apportion,
    fixed_weights,
    mix_sources,
    explode_mix_segments,
)
from tests.compare import assert_rows_equal, sorted_rows
from tests.llm.corpora import (
    collect_and_check_edge_cases,
    make_empty_corpus,
    make_edge_case_df,
)


def assert_standard_mix(rows) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert (
            row.size == len((row.text or "").encode().split())
            and 0 <= row.taken <= 2 * row.size
        )
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * source_sizes[source]
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        }
        targets |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        if not weights:
            break
    assert all(
        (row.source_size, row.target)
        == (source_sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(
        abs(sampled_words[source] - target) <= 64 for source, target in targets.items()
    )


@pytest.mark.parametrize("seed, seats", [(0, 0), (1, 7), (2, 120), (3, 10_000)])
def test_apportion_matches_sequential_allocation(spark, seed, seats):
    rng = random.Random(seed)
    parties = [
        (key, float(rng.choice([1, 1, 3, 5, 40])), rng.choice([0, 2, 9, 60]))
        for key in range(14)
    ]
    quotients = [
        (-Fraction(weight) / (2 * seat + 1), key)
        for key, weight, limit in parties
        for seat in range(limit)
    ]
    expected_seats = Counter(key for _, key in sorted(quotients)[:seats])
    parties_df = store(
        spark.createDataFrame(parties, "key int, weight double, limit long").coalesce(
            1
        ),
        "parties",
    )
    assert_rows_equal(
        apportion(parties_df, seats),
        [(*party, expected_seats[party[0]]) for party in parties],
    )


def test_mix_preserves_weights_per_shard_and_samples_words_evenly(spark):
    rng = random.Random(4)
    sources = ["hot"] * 200 + ["rare"] * 20 + [None] * 60 + ["unwanted"] * 10
    texts = (
        " ".join(f"{doc_id}.{word}" for word in range(rng.randint(0, 60)))
        for doc_id in range(len(sources))
    )
    rows = list(zip(range(len(sources)), texts, sources))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weighting = fixed_weights({"hot": 1, "rare": 1, None: 1})
    config = {"weighting": weighting, "max_epochs": 3, "block_words": 8, "shards": 7}
    mixed_df = mix_sources(docs, **config)

    word_counts = Counter()
    quotas = defaultdict(Counter)
    for segment in explode_mix_segments(mixed_df).collect():
        word_counts.update(segment.text.split())
        quotas[segment.source][segment.shard] += len(segment.text.split())
    epochs = {
        source: {
            word_counts[word]
            for row in rows
            if row[2] == source
            for word in row[1].split()
        }
        for source in set(sources)
    }
    assert epochs == {"hot": {0, 1}, None: {1, 2}, "rare": {2, 3}, "unwanted": {0}}
    assert abs(quotas["hot"].total() - quotas[None].total()) <= 8
    for quota in quotas.values():
        assert all(
            quota[shard] % 8 == 0 and abs(quota[shard] - quota.total() / 7) < 8
            for shard in range(7)
        )
    assert all(
        row.taken == sum(word_counts[word] for word in row.text.split())
        for row in mixed_df.collect()
    )

    assert sorted_rows(mix_sources(docs.repartition(5), **config)) == sorted_rows(
        mixed_df
    )
    assert sorted_rows(mix_sources(docs, **config, seed=1)) != sorted_rows(mixed_df)


def test_sample_corpus_meets_source_targets(spark, sample_folder):
    mixed_df = queries.source_mix(spark, sample_folder)
    assert_standard_mix(
        mixed_df.join(queries.read_documents(spark, sample_folder), "doc_id").collect()
    )


def test_edge_case_rows(spark):
    assert_standard_mix(
        collect_and_check_edge_cases(
            mix_sources(
                make_edge_case_df(spark, "size", "Target", "weight"),
                **queries.DEFAULT_MIX_CONFIG,
            )
        )
    )


def test_empty_corpus(spark):
    assert (
        mix_sources(make_empty_corpus(spark), **queries.DEFAULT_MIX_CONFIG).collect()
        == []
    )
