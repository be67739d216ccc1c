"""Weighted MinHash near-duplicate detection."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from shoptrail.llm import near_duplicates, queries
from shoptrail.llm.arrays import splitmix64
from shoptrail.llm.frames import tiles
from shoptrail.llm.near_duplicates import (
    NearDuplicateConfig,
    find_near_duplicates,
    find_similarity_edges,
    weighted_minhash,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    collect_and_check_edge_cases,
    edited,
    make_empty_corpus,
    make_edge_case_df,
    generate_text,
    make_documents_df,
    words,
)


def exact_similarities(texts: list[str]) -> dict[tuple[int, int], float]:
    """Return the weighted Jaccard similarity of distinct text pairs sharing a shingle, keyed by first-occurrence indices."""
    counts, inverted_index = {}, defaultdict(list)
    for text in dict.fromkeys(texts):
        tokens, doc_id = re.findall(r"[^\W_]+", text.lower()), texts.index(text)
        counts[doc_id] = Counter(
            tuple(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, min(1, len(tokens))))
        )
        for shingle in counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + len(doc_ids)))
        for shingle, doc_ids in inverted_index.items()
    }
    weights = {}
    for doc_id, doc_counts in counts.items():
        trimmed_idfs = sorted(idf[shingle] for shingle in doc_counts)[
            : len(doc_counts) - len(doc_counts) // 5
        ]
        mean_idf = sum(trimmed_idfs) / max(1, len(trimmed_idfs))
        weights[doc_id] = {
            shingle: (1 + math.log(tf)) * min(1, idf[shingle] / mean_idf)
            for shingle, tf in doc_counts.items()
        }
    totals = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }
    overlaps = Counter()
    for shingle, doc_ids in inverted_index.items():
        for a, b in combinations(doc_ids, 2):
            overlaps[a, b] += min(weights[a][shingle], weights[b][shingle])
    return {
        (a, b): overlap / (totals[a] + totals[b] - overlap)
        for (a, b), overlap in overlaps.items()
    }


def assert_exact_clusters(rows, texts: list[str]) -> None:
    labels = [texts.index(text) for text in texts]
    for (a, b), similarity in exact_similarities(texts).items():
        if similarity >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    expected = [
        (label, labels.count(label), label == doc_id)
        for doc_id, label in enumerate(labels)
    ]
    assert [(row.cluster_id, row.cluster_size, row.is_kept) for row in rows] == expected


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_matches_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    hashes = np.sort(splitmix64(np.arange(60, dtype=np.uint64)))
    weights_a = rng.uniform(0.2, 30, 60)
    weights_b = weights_a * rng.lognormal(0, spread, 60)
    signatures = weighted_minhash(
        np.tile(hashes, 2),
        np.concatenate([weights_a, weights_b]),
        np.array([0, 60, 120]),
        4000,
        seed=7,
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )


def test_large_buckets_match_brute_force_clusters(spark):
    base = generate_text(150, "base")
    chain = words(400, "chain")
    branch = edited(base, 3, "branch")
    texts = [edited(base, seed % 4, seed) for seed in range(80)] + [
        edited(branch, 1, seed) for seed in range(80, 100)
    ]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 200, 10)]
    texts += [
        f"{generate_text(60, 'boilerplate')} {generate_text(40, seed)}"
        for seed in range(30)
    ]
    texts += [generate_text(50, f"clean {seed}") for seed in range(600)] + [
        base.upper() + "!",
        "two words",
        "Two, words.",
    ]
    rows = collect_sorted_by_id(
        find_near_duplicates(
            make_documents_df(spark, texts), NearDuplicateConfig(tile_shingles=2000)
        )
    )
    assert_exact_clusters(rows, texts)
    assert (
        rows[100].cluster_size == 20
        and rows[-1].cluster_size == 2
        and rows[-3].cluster_id == 0
    )


def test_large_cluster_has_linear_edge_count_and_exact_similarities(spark):
    texts = [f"{generate_text(400, 'family')} tail{member}" for member in range(150)]
    edges = find_similarity_edges(
        make_documents_df(spark, texts).toDF("node", "text"),
        NearDuplicateConfig(tile_shingles=10_000),
    ).collect()
    expected = exact_similarities(texts)
    assert 149 <= len(edges) < 3 * 150
    assert all(
        edge.similarity == pytest.approx(expected[min(edge[:2]), max(edge[:2])])
        for edge in edges
    )


def test_templated_docs_below_threshold_scale_linearly_and_match_only_their_duplicates(
    spark, monkeypatch
):
    def tiles_spy(*args):
        tiled_df = tiles(*args)
        row_counts.append(tiled_df.count())
        return tiled_df

    row_counts = []
    template = list(enumerate(words(200, "form")))
    monkeypatch.setattr(near_duplicates, "tiles", tiles_spy)
    texts = [
        " ".join(
            f"x{doc_id}x{pos}" if pos % 30 == 20 else word for pos, word in template
        )
        for doc_id in range(120)
    ]
    texts.append(f"{texts[7]} signed")
    rows = collect_sorted_by_id(
        find_near_duplicates(
            make_documents_df(spark, texts), NearDuplicateConfig(tile_shingles=1000)
        )
    )
    assert_exact_clusters(rows, texts)
    assert [row.cluster_id for row in rows] == [*range(120), 7]
    assert sum(row_counts) < 15 * len(texts)


def test_fallback_pairs_nodes_across_clusters_unless_both_are_individual(spark):
    members = [
        (node, *attributes, 0)
        for node, attributes in enumerate(product(range(3), (False, True)))
    ]
    members_df = spark.createDataFrame(
        members, "node long, label long, is_individual boolean, main long"
    )
    candidates = near_duplicates._build_fallback_candidates(members_df).collect()
    pairs = {
        (a.node, b.node)
        for a, b in product(candidates, candidates)
        if a.pairing == b.pairing and a.is_probe and b.is_target
    }
    for a, b in combinations(members_df.collect(), 2):
        if a.label != b.label:
            assert bool(pairs & {(a.node, b.node), (b.node, a.node)}) != (
                a.is_individual and b.is_individual
            )


def test_clusters_many_near_duplicates_and_downweights_boilerplate_and_repetition(
    spark,
):
    original = generate_text(200, "flood")
    footer = generate_text(40, "footer")
    texts = [original, *(edited(original, 3, seed) for seed in range(199))]
    texts += [f"{generate_text(100, seed)} {footer}" for seed in range(400)] + [
        generate_text(100, 0)
    ]
    texts += [
        generate_text(30, f"chant {seed}") + " buy now" * 300 for seed in range(2)
    ]
    rows = collect_sorted_by_id(find_near_duplicates(make_documents_df(spark, texts)))
    assert [row.cluster_id for row in rows] == [0] * 200 + list(range(200, 600)) + [
        200,
        601,
        602,
    ]


def test_sample_corpus_matches_brute_force_clusters(spark, sample_folder):
    texts = [
        row.text
        for row in collect_sorted_by_id(queries.read_documents(spark, sample_folder))
    ]
    assert_exact_clusters(
        collect_sorted_by_id(queries.near_duplicate_clusters(spark, sample_folder)),
        texts,
    )


def test_edge_case_rows(spark):
    rows = collect_and_check_edge_cases(
        find_near_duplicates(make_edge_case_df(spark, "cluster_id", "Is_Kept"))
    )
    assert sorted(row.text or "" for row in rows if row.is_kept) == sorted(
        {row.text or "" for row in rows}
    )
    empty_text_rows = {
        (row.doc_id, row.cluster_id, row.cluster_size, row.is_kept)
        for row in rows
        if not row.text
    }
    assert empty_text_rows == {(2, 2, 3, True), (3, 2, 3, False), (None, 2, 3, False)}


def test_empty_corpus(spark):
    assert find_near_duplicates(make_empty_corpus(spark)).collect() == []
