"""SimHash fingerprints (Charikar, 2002) and neighbour search within a Hamming radius (Manku et al., 2007)."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    CHUNK_BYTES,
    chunk_slices,
    offsets_to_parent_indices,
    value_counts_per_list,
    estimate_text_sizes,
)
from shoptrail.llm.frames import store, tiles, sanitize_text
from shoptrail.llm.words import ALPHANUMERIC, hash_texts, shingles, split_words

FINGERPRINT_BITS = 64
# Lookup table from each byte value to the signs of its bits: +1 if set, -1 otherwise.
_BYTE_TO_BIT_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
)


def simhash(text_col: str, shingle_size: int = 5) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text in ``text_col``.

    Terms are shingles of ``shingle_size`` lowercased alphanumeric words, or all words of a shorter text. A term
    with frequency ``n`` has weight ``1 + floor(log2(n))``, which is added to or subtracted from each bit's sum
    according to the term's hash. A bit is set only if its sum is positive. A text without words gets a plain hash,
    so it matches only exact duplicates. Null is treated as empty. The result does not depend on other rows.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(estimate_text_sizes(texts), CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(texts[chunk], shingle_size) for chunk in chunks]
            )
        )

    return F.arrow_udf(process_batch, "long")(sanitize_text(text_col))


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    terms, term_counts, offsets = value_counts_per_list(
        *shingles(split_words(texts, ALPHANUMERIC), shingle_size)
    )
    weights = np.frexp(term_counts)[1].astype(float)
    bin_offsets = offsets_to_parent_indices(offsets) * 256
    # Summing the weights by byte value first takes one pass per byte instead of one per bit.
    bit_sums = [
        np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BIT_SIGNS
        for byte in terms.view(np.uint8).reshape(-1, 8).T
    ]
    fingerprints = np.packbits(np.hstack(bit_sums) > 0).view("<i8")
    has_no_words = np.diff(offsets) == 0
    fingerprints[has_no_words] = hash_texts(texts.filter(has_no_words)).view(np.int64)
    return fingerprints


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def build_permutation_masks(radius: int, num_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each permuted table, selecting the blocks that form its prefix.

    Fingerprints within ``radius`` differ in at most that many blocks, so they share a prefix in at least one table.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {FINGERPRINT_BITS}")
    boundaries = [
        1 << FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    masks = map(
        sum,
        combinations(
            (high - low for low, high in zip(boundaries, boundaries[1:])),
            num_blocks - radius,
        ),
    )
    return [mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks]


def find_hamming_neighbours(
    df: DataFrame, radius: int = 3, num_blocks: int = 6, tile_size: int = 256
) -> DataFrame:
    """Return each distinct non-null ``fingerprint`` with its sorted ``neighbours``: all others within ``radius``.

    Only fingerprints that share a prefix in some table are compared. The default prefixes are about 32 bits, which
    suits billions of documents. Skewed prefix buckets are split into tiles of about ``tile_size`` by ``tile_size``,
    and each neighbour list is bounded by the size of a Hamming ball, regardless of corpus size.
    """
    distinct_df = store(df.select("fingerprint").dropna().distinct(), "fingerprints")
    bucket_keys = (
        F.xxhash64(F.col("fingerprint").bitwiseAND(mask), F.lit(mask))
        for mask in build_permutation_masks(radius, num_blocks)
    )
    entries_df = distinct_df.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("front")
    )
    entries_df = entries_df.selectExpr(
        "*", "1 as load", "true as is_probe", "true as is_target"
    )
    tiled_df = tiles(entries_df, ["front"], "fingerprint", tile_size)
    candidates_df = tiled_df.groupBy("front", "tile").agg(
        F.expr("collect_list(fingerprint) filter (where is_probe) as probes"),
        F.expr("collect_list(fingerprint) filter (where is_target) as targets"),
    )

    def match_targets(probe: Column) -> Column:
        matches = F.filter(
            "targets", lambda target: distance(probe, target).between(1, radius)
        )
        return F.struct(probe.alias("fingerprint"), matches.alias("near"))

    matched_df = candidates_df.select(
        F.inline(F.transform("probes", match_targets))
    ).filter("size(near) > 0")
    neighbours = F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))))
    with_unmatched_df = matched_df.unionByName(distinct_df, allowMissingColumns=True)
    return with_unmatched_df.groupBy("fingerprint").agg(neighbours.alias("neighbours"))
