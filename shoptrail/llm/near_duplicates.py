"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

1. Exact duplicates collapse into one node, so a heavily copied text is hashed once and does not lower its own IDF.
2. A shingle that occurs ``k`` times in a text has weight ``1 + ln(k)`` times its :func:`relative_idf` over all
   distinct texts. The logarithm stops a single repeated phrase from dominating the text. Each text's signature
   is computed by improved consistent weighted sampling (Ioffe, 2010) and split into bands. Texts that match in
   any band share a bucket and become candidates.
3. Candidates are verified by exact weighted Jaccard similarity, and the clusters are the connected components
   of the verified edges.

Buckets are never expanded into all pairs. Members are first compared with a single leader, which connects nearly
all true duplicates in linear time. Only members still outside the main cluster are then compared with the others,
in tiles of bounded size. Texts with so much unique content that no two of them can match, such as filled-in
forms, are not tiled against each other. The clusters are the same as if every candidate pair had been verified.
In the worst case, a large group of texts just below the threshold needs a quadratic number of tiles, which
happens when the shingles they differ in all occur in other texts too.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    from_list_array,
    splitmix64,
    offsets_to_parent_indices,
    ranges,
    value_counts_per_list,
    to_list_array,
)
from shoptrail.llm.corpus_counts import CorpusNgramCounts, Ngrams
from shoptrail.llm.frames import (
    wrap_with_row_ids,
    unwrap_rows,
    store,
    text_digest,
    tiles,
    sanitize_text,
)
from shoptrail.llm.words import ALPHANUMERIC, extend_ngram_hashes, shingles, split_words
from shoptrail.operators.aggregates import salted_join
from shoptrail.operators.graph import connected_components
from shoptrail.storage import release

_PROFILES = (
    "node long, total double, shared double, load long,"
    " shingles array<long>, weights array<double>, buckets array<long>"
)
# Floating-point tolerance for weight sums, so that a similarity exactly at the threshold still matches.
_ROUNDING = 1e-9
_SHINGLES_IN_CACHE = 1 << 14
_FREQUENCY_BITS = 40
# In the leader pass an extra tile costs only one more copy of the leader, so smaller tiles are used.
_LEADER_TILE_PARTS = 8


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Near-duplicate detection settings. By default, LSH misses 7 in 100,000 pairs exactly at the threshold.

    ``tile_shingles`` is the approximate number of shingles a task holds for each side of a comparison.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    seed: int = 0
    tile_shingles: int = 200_000


@dataclass(frozen=True)
class _Shingles(Ngrams):
    """The distinct shingles of each text, with their term frequencies in ``uses``."""

    uses: np.ndarray
    bounds: np.ndarray


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add ``cluster_id`` (the cluster's smallest ``doc_id``), ``cluster_size`` and ``is_kept``.

    Exactly one row per cluster is kept, one with the smallest id (nulls last). Words are lowercased alphanumeric
    runs, and a text shorter than the shingle width forms a single shingle. A text with no words matches only
    identical texts, and null text is treated as empty. Repeated rows count as duplicates.
    """
    indexed_docs = wrap_with_row_ids(docs, "near-duplicates", digest=text_digest())
    texts = indexed_docs.groupBy("digest").agg(
        F.min("row").alias("node"), F.first(sanitize_text("input.text")).alias("text")
    )
    components = connected_components(
        find_similarity_edges(texts.drop("digest"), settings).select("node", "other")
    )

    sort_key = F.struct(
        F.isnull("input.doc_id"), F.col("input.doc_id").alias("doc_id"), "digest", "row"
    )
    digest_groups = indexed_docs.groupBy("digest").agg(
        F.min("row").alias("node"),
        F.min(sort_key).alias("first"),
        F.count("*").alias("rows"),
    )
    digest_groups = store(_with_component_labels(digest_groups, components), "copies")
    clusters = digest_groups.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("rows").alias("cluster_size")
    )
    clusters = clusters.selectExpr(
        "label", "first.doc_id as cluster_id", "first.row as kept_row", "cluster_size"
    )
    digest_clusters = salted_join(
        digest_groups.select("digest", "label"), clusters, ["label"], "digest"
    )
    row_clusters = salted_join(
        indexed_docs.select("row", "digest"), digest_clusters, ["digest"], "row"
    )
    assignments = row_clusters.selectExpr(
        "row", "cluster_id", "cluster_size", "row = kept_row as is_kept"
    )
    return unwrap_rows(
        indexed_docs.join(assignments, "row"), "cluster_id", "cluster_size", "is_kept"
    )


def find_similarity_edges(texts: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return verified edges (``node, other, similarity``) spanning each cluster of the distinct ``node, text`` rows."""
    corpus = CorpusNgramCounts(
        texts, lambda block: _build_shingles(block, settings.shingle_words)
    )
    corpus_size = corpus.documents
    profiles = corpus.map_with_totals(
        lambda block, doc_shingles, totals: _build_lsh_profiles(
            block, doc_shingles, totals[0], corpus_size, settings
        ),
        _PROFILES,
    )
    profiles = store(profiles, "profiles")
    corpus.release()

    leader_groups = store(
        _assign_bucket_leaders(profiles, settings.threshold), "circles"
    )
    leader_candidates = leader_groups.selectExpr(
        "*",
        "node as label",
        "0 as pairing",
        "node = leader as is_probe",
        "node != leader as is_target",
    )
    leader_settings = replace(
        settings, tile_shingles=max(1, settings.tile_shingles // _LEADER_TILE_PARTS)
    )
    leader_edges = store(
        _verify_candidates(leader_candidates, profiles, leader_settings), "leader-links"
    )

    followers = _with_component_labels(
        leader_groups.where("node != leader"),
        connected_components(leader_edges.select("node", "other")),
    )
    followers = store(followers, "followers")
    component_sizes = followers.groupBy("leader", "label").count()
    main_components = component_sizes.groupBy("leader").agg(
        F.expr("max(struct(count, label)).label as main")
    )
    fallback_candidates = store(
        _build_fallback_candidates(
            salted_join(followers, main_components, ["leader"], "node")
        ),
        "strays",
    )
    fallback_edges = store(
        _verify_candidates(fallback_candidates, profiles, settings), "stray-links"
    )
    release(profiles, leader_groups, followers, fallback_candidates)
    return leader_edges.unionByName(fallback_edges)


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("label", F.coalesce("component", "node"))
        .drop("component")
    )


def _build_shingles(block: pa.Table, width: int) -> _Shingles:
    hashes, counts, offsets = value_counts_per_list(
        *shingles(split_words(block["text"], ALPHANUMERIC), width)
    )
    return _Shingles(hashes, np.ones((1, len(hashes)), bool), counts, offsets)


def relative_idf(
    doc_freqs: np.ndarray, offsets: np.ndarray, corpus_size: int, core_fraction: float
) -> np.ndarray:
    """Return each shingle's IDF divided by the mean IDF of its text's core, capped at 1.

    The IDF is ``1 + ln((1 + N) / (1 + n))``, where ``n`` of the ``N`` texts contain the shingle. The core is the
    most frequent ``core_fraction`` of a text's shingles, which is what a near duplicate retains of its original.
    With plain IDF, each additional copy would down-weight the original's shingles while its edits kept full weight,
    so the largest duplicate groups would go undetected. After normalisation an edit never outweighs an average
    core shingle, while boilerplate, which is more frequent than that, is still down-weighted.
    """

    def idf(doc_freq: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + corpus_size) / (1 + doc_freq))

    text_indices = offsets_to_parent_indices(offsets)
    sorted_freqs = (
        np.sort(text_indices << _FREQUENCY_BITS | doc_freqs)
        & (1 << _FREQUENCY_BITS) - 1
    )
    core_sizes = np.ceil(core_fraction * np.diff(offsets) - _ROUNDING).clip(1)
    in_core = np.arange(len(text_indices)) >= (offsets[1:] - core_sizes)[text_indices]
    core_idf = (
        np.bincount(text_indices[in_core], idf(sorted_freqs[in_core]), len(core_sizes))
        / core_sizes
    )
    return np.minimum(idf(doc_freqs) / core_idf[text_indices], 1)


def _build_lsh_profiles(
    block: pa.Table,
    doc_shingles: _Shingles,
    doc_freqs: np.ndarray,
    corpus_size: int,
    settings: NearDuplicateConfig,
) -> pa.Table:
    """Compute the LSH buckets, total weight and shared shingles of each text that could have a match.

    A text's similarity to any other is at most the fraction of its weight on shingles shared with other texts.
    Texts whose fraction is below the threshold can be safely pruned, and unique shingles matter only by their sum.
    """
    weights = (1 + np.log(doc_shingles.uses)) * relative_idf(
        doc_freqs, doc_shingles.bounds, corpus_size, settings.threshold
    )
    text_indices = offsets_to_parent_indices(doc_shingles.bounds)
    is_shared = doc_freqs > 1
    total_weight, shared_weight = (
        np.bincount(text_indices, values, len(block))
        for values in (weights, weights * is_shared)
    )
    eligible = (total_weight > 0) & (
        shared_weight >= (settings.threshold - _ROUNDING) * total_weight
    )

    shingle_mask = eligible[text_indices]
    signatures = weighted_minhash(
        doc_shingles.hashes[shingle_mask],
        weights[shingle_mask],
        lengths_to_offsets(np.diff(doc_shingles.bounds)[eligible]),
        settings.bands * settings.band_samples,
        settings.seed,
    )
    buckets = signatures.reshape(-1, settings.band_samples).sum(axis=1).view(np.int64)
    lengths = np.bincount(text_indices[is_shared], minlength=len(block))[eligible]
    return pa.table(
        {
            "node": block["node"].filter(eligible),
            "total": total_weight[eligible].astype(float),
            "shared": shared_weight[eligible].astype(float),
            "load": lengths + settings.bands,
            "shingles": to_list_array(
                doc_shingles.hashes[shingle_mask & is_shared].view(np.int64),
                lengths_to_offsets(lengths),
            ),
            "weights": to_list_array(
                weights[shingle_mask & is_shared], lengths_to_offsets(lengths)
            ),
            "buckets": to_list_array(
                buckets, np.arange(len(lengths) + 1) * settings.bands
            ),
        }
    )


def weighted_minhash(
    hashes: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    num_samples: int,
    seed: int,
) -> np.ndarray:
    """Draw ``num_samples`` improved consistent weighted samples from each non-empty, ascending list of ``hashes``.

    Two lists collide in a sample with probability equal to their weighted Jaccard similarity. An element's random
    variables are derived from its hash, so they are identical across tasks. Variable names follow Ioffe (2010).
    """
    samples = np.empty((len(offsets) - 1, num_samples), np.uint64)
    salts = extend_ngram_hashes(
        splitmix64(np.full(num_samples, seed).view(np.uint64)),
        np.arange(num_samples, dtype=np.uint64),
    )
    for list_slice in chunk_slices(np.diff(offsets), _SHINGLES_IN_CACHE):
        value_slice = slice(offsets[list_slice.start], offsets[list_slice.stop])
        log_weights = np.log(weights[value_slice]).astype(np.float32)
        indices = np.arange(len(log_weights))
        for sample_idx, salt in enumerate(salts):
            bits = splitmix64(hashes[value_slice] ^ salt)
            u1, u2, u3, u4, beta = *_bits_to_uniforms(bits, 3), *_bits_to_uniforms(
                splitmix64(bits), 2
            )
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            t = np.floor(log_weights / r + beta)
            a = c * np.exp(r * (beta - t - 1))
            # Positive floats sort like their bit patterns, so one reduction finds the smallest `a` and its index.
            argmin = np.minimum.reduceat(
                a.view(np.int32).astype(np.int64) << 32 | indices,
                offsets[list_slice] - value_slice.start,
            )
            argmin &= 0xFFFFFFFF
            samples[list_slice, sample_idx] = extend_ngram_hashes(
                bits[argmin], t[argmin].astype(np.int64).view(np.uint64)
            )
    return samples


def _bits_to_uniforms(bits: np.ndarray, count: int) -> list[np.ndarray]:
    """Derive up to three independent uniform variates in (0, 1), each from 21 of the random ``bits``."""
    fields = (
        (bits >> 21 * field).astype(np.int32) & 0x1FFFFF for field in range(count)
    )
    return [(field.astype(np.float32) + 0.5) * 2.0**-21 for field in fields]


def _assign_bucket_leaders(profiles: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every bucket it shares with another node.

    The leader is the member with the smallest fraction of unique content, most likely the original. It tends to
    be the leader in many bands, so a single comparison per member covers all of them.

    Two texts with shared-weight fractions ``a`` and ``b`` have a similarity of at most ``1 / (1 / a + 1 / b - 1)``.
    ``is_individual`` flags a text if two texts with its fraction would fall below the threshold.
    """
    bucket_members = profiles.select(
        "node",
        "load",
        F.expr("shared / total as share"),
        F.explode("buckets").alias("bucket"),
    )
    leader = F.expr("max(struct(share, node)).node as leader")
    leaders = bucket_members.groupBy("bucket").agg(
        leader, F.count("*").alias("members")
    )
    flagged = bucket_members.withColumn(
        "is_individual", F.expr("share / (2 - share)") < threshold - 2 * _ROUNDING
    )
    with_leaders = salted_join(
        flagged.drop("share"), leaders.where("members > 1"), ["bucket"], "node"
    )
    return with_leaders.select("leader", "node", "load", "is_individual").distinct()


def _build_fallback_candidates(followers: DataFrame) -> DataFrame:
    """Assign probe/target roles pairing each text outside ``main`` with all others, unless both are ``is_individual``."""
    against_all = "struct(0 as pairing, label != main and not is_individual as is_probe, true as is_target)"
    against_main = (
        "struct(1 as pairing, label != main and is_individual as is_probe,"
        " label = main and not is_individual as is_target)"
    )
    return followers.selectExpr(
        "*", f"inline(array({against_all}, {against_main}))"
    ).where("is_probe or is_target")


def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return edges from each group's probes to its similar candidate targets that have a different ``label``."""
    group_keys = ["leader", "pairing"]
    tiled = tiles(candidates, group_keys, "node", settings.tile_shingles).join(
        profiles.drop("load"), "node"
    )
    return tiled.groupBy(*group_keys, "tile").applyInArrow(
        lambda tile: _build_tile_spanning_forest(tile, settings.threshold - _ROUNDING),
        "node long, other long, similarity double",
    )


def _build_tile_spanning_forest(tile: pa.Table, threshold: float) -> pa.Table:
    """Build a spanning forest of the tile's verified pairs, skipping texts that are already connected."""
    nodes, total_weight, shared_weight, is_probe, is_target = (
        tile[name].to_numpy()
        for name in ("node", "total", "shared", "is_probe", "is_target")
    )
    labels = tile["label"].to_numpy().copy()
    buckets = from_list_array(tile["buckets"])[0].reshape(len(tile), -1)
    weights, offsets = from_list_array(tile["weights"])
    codes, unique_shingles = pd.factorize(from_list_array(tile["shingles"])[0])
    lengths = np.diff(offsets)
    probe_weights = np.zeros(len(unique_shingles))
    edges = []
    for probe in np.flatnonzero(is_probe):
        max_overlap = np.minimum(shared_weight, shared_weight[probe])
        can_match = max_overlap >= threshold * (
            total_weight + total_weight[probe] - max_overlap
        )
        targets = np.flatnonzero(is_target & (labels != labels[probe]) & can_match)
        targets = targets[(buckets[targets] == buckets[probe]).any(axis=1)]
        if not targets.size:
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        target_indices = ranges(offsets[targets], lengths[targets])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[codes[target_indices]], weights[target_indices]
        )
        overlap = np.add.reduceat(
            min_weights, lengths_to_offsets(lengths[targets])[:-1]
        )
        probe_weights[codes[probe_slice]] = 0
        similarity = overlap / (total_weight[probe] + total_weight[targets] - overlap)
        targets, similarity = (
            targets[similarity >= threshold],
            similarity[similarity >= threshold],
        )
        matched_labels, first_indices = np.unique(labels[targets], return_index=True)
        edges += (
            {
                "node": nodes[probe],
                "other": nodes[targets[i]],
                "similarity": similarity[i],
            }
            for i in first_indices
        )
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.Table.from_pylist(
        edges,
        pa.schema(
            {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
        ),
    )
