"""NumPy and Arrow helpers for vectorized processing within a Spark task.

Ragged lists are stored as one flat array plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text processed per chunk. This bounds a task's working memory unless a single text is larger.
CHUNK_BYTES = 1 << 20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct unsigned 64-bit hashes and the inverse indices that reconstruct the input.

    Sorting values is ten times as fast as an argsort, so each index is packed into the low bits of its hash.
    A second sort, which is linear on nearly sorted input, fixes the few entries whose order depended on those bits.
    """
    if not hashes.size:
        return hashes, np.empty(0, np.int64)
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes - hashes.min()
    packed <<= 64 - max(1, int(packed.max()).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes.take(order)
    is_run_start = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_hashes.compress(is_run_start), inverse


def value_counts_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values, their counts within the list, and the new list offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values)
    is_run_start[offsets[offsets < len(values)]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts],
        np.diff(run_starts, append=len(values)),
        np.searchsorted(run_starts, offsets),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow column of numeric lists to flat values and offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def estimate_text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus a per-row overhead, so that chunks of empty texts are also bounded."""
    return pc.binary_length(texts).to_numpy() + 64


def map_text_chunks(
    df: DataFrame,
    text_col: Column,
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: Mapping[str, str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to size-bounded chunks of the non-null ``text_col``."""
    names = list(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        outputs = (
            func(texts[chunk])
            for chunk in chunk_slices(estimate_text_sizes(texts), chunk_bytes)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays([out[name] for name in names], names)
                for out in outputs
            ]
        )

    fields = ", ".join(f"{name}: {dtype}" for name, dtype in schema.items())
    # Mark the UDF nondeterministic; otherwise a filter on an output column would make Spark evaluate it twice.
    result = F.arrow_udf(process_batch, f"struct<{fields}>").asNondeterministic()(
        text_col
    )
    passthrough_cols = (
        F.col("input")[name].alias(name)
        for name in df.columns
        if name.lower() not in schema
    )
    return df.select(F.struct("*").alias("input"), result.alias("result")).select(
        *passthrough_cols, "result.*"
    )
