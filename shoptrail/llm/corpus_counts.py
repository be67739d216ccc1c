"""Compute the exact corpus-wide count of every n-gram in every document.

The counts are too large to broadcast, and a join with one row per n-gram shuffles many times the corpus size.
Instead, documents are grouped into blocks. Each block sends its distinct n-grams once, sorted and range-partitioned
into segments of the hash space. Each segment is aggregated in one group, and the totals are returned in request
order, so they need neither keys nor document ids. A frequent n-gram costs one entry per block and causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    unique_with_inverse,
    estimate_text_sizes,
)
from shoptrail.llm.frames import store
from shoptrail.session import get_shuffle_partitions
from shoptrail.storage import release

BLOCK_BYTES = 4 << 20
FAN_IN = 8192

_BLOCK_SCHEMA = "documents long, apart boolean, payload binary"
_REQUEST_SCHEMA = "segment long, sender long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "segment long, sender long, totals binary"


@dataclass(frozen=True)
class Ngrams:
    """A block's n-gram ``hashes`` and their counter increments (one row of ``amounts`` per counter)."""

    hashes: np.ndarray
    amounts: np.ndarray


class CorpusNgramCounts:
    """Materialized document blocks and the corpus-wide totals of the n-grams that ``extract_ngrams`` returns.

    ``df`` has a non-null ``text`` and any other columns. No task holds more than about one block's n-grams.
    Each of the ``passes`` counts an equal range of the hash space, which reduces shuffle disk usage accordingly.
    ``apart`` optionally names a non-null boolean column. Flagged documents go into separate blocks, so they can
    be processed on their own.
    """

    def __init__(
        self,
        df: DataFrame,
        extract_ngrams: Callable[[pa.Table], Ngrams],
        block_bytes: int = BLOCK_BYTES,
        fan_in: int = FAN_IN,
        passes: int = 1,
        apart: str | None = None,
    ) -> None:
        serialized_df = df.mapInArrow(
            lambda batches: _serialize_blocks(batches, block_bytes, apart),
            _BLOCK_SCHEMA,
        )
        numbered_df = serialized_df.withColumn(
            "number", F.monotonically_increasing_id()
        )
        # Flagged blocks get negative sender ids, so their responses can also be filtered by sign.
        blocks_df = numbered_df.selectExpr(
            "documents", "payload", "if(apart, -1 - number, number) as sender"
        )
        self._parse = extract_ngrams
        self._blocks = store(blocks_df, "blocks")
        num_blocks, self.documents = self._blocks.agg(
            F.count("*"), F.zeroifnull(F.sum("documents"))
        ).first()
        num_segments = passes * -(
            -min(fan_in, max(num_blocks, get_shuffle_partitions(df.sparkSession)))
            // passes
        )

        def build_requests(
            pass_index: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            low = _hash_range_end(pass_index - 1, passes) + 1
            high = _hash_range_end(pass_index, passes)
            for sender, block in _deserialize_blocks(batches):
                ngrams = extract_ngrams(block)
                in_range = np.flatnonzero(
                    (ngrams.hashes >= low) & (ngrams.hashes <= high)
                )
                hashes, counts, _ = _sum_by_hash(
                    ngrams.hashes.take(in_range), ngrams.amounts.take(in_range, axis=1)
                )
                yield from _partition_requests(
                    hashes, counts, sender, num_segments
                ).to_batches()

        request_dfs = (
            self._blocks.mapInArrow(partial(build_requests, i), _REQUEST_SCHEMA)
            for i in range(passes)
        )
        self._replies = [
            store(
                _tree_aggregate_requests(request_df, num_blocks, num_segments, fan_in),
                "block-totals",
            )
            for request_df in request_dfs
        ]

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block of documents and return the resulting rows."""

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block in _deserialize_blocks(batches):
                yield from func(block).to_batches()

        return self._blocks.mapInArrow(process_blocks, schema)

    def map_with_totals(
        self,
        func: Callable[[pa.Table, Ngrams, np.ndarray], pa.Table],
        schema: StructType | str,
        only_apart: bool = False,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the block's n-grams and their totals, shaped like ``amounts``.

        With ``only_apart``, only flagged blocks are shuffled and processed. Totals still cover the whole corpus.
        """
        extract_ngrams = self._parse

        def process_block(serialized: pa.Table, responses: pa.Table) -> pa.Table:
            ((_, block),) = _deserialize_blocks(serialized.to_batches())
            ngrams = extract_ngrams(block)
            _, inverse = unique_with_inverse(ngrams.hashes)
            return func(
                block,
                ngrams,
                _decode_response_totals(responses, len(ngrams.amounts)).take(
                    inverse, axis=1
                ),
            )

        blocks_df = self._blocks
        responses_df = reduce(DataFrame.union, self._replies)
        if only_apart:
            blocks_df = blocks_df.filter("sender < 0")
            responses_df = responses_df.filter("sender < 0")
        return (
            blocks_df.groupBy("sender")
            .cogroup(responses_df.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )

    def release(self) -> None:
        """Release the materialized blocks and totals."""
        release(self._blocks, *self._replies)


def _tree_aggregate_requests(
    requests_df: DataFrame, num_senders: int, num_segments: int, fan_in: int
) -> DataFrame:
    """Return a response to each request with the totals across all senders.

    Tree aggregation limits each group to about ``fan_in`` senders. Above that, intermediate relays merge their
    senders' requests, forward them in finer segments, and route the responses back.
    """
    num_relays = -(-num_senders // fan_in)
    if num_relays <= 1:
        return requests_df.groupBy("segment").applyInArrow(
            lambda requests: _build_responses(requests, None), _RESPONSE_SCHEMA
        )

    num_splits = min(num_relays, fan_in)
    grouped = requests_df.withColumn(
        "relay", F.pmod(F.xxhash64("sender"), F.lit(num_relays))
    ).groupBy("segment", "relay")
    forwarded_df = grouped.applyInArrow(
        lambda key, requests: _partition_requests(
            *_merge(requests)[:2], key[1].as_py(), num_segments * num_splits
        ),
        _REQUEST_SCHEMA,
    )
    responses_df = _tree_aggregate_requests(
        forwarded_df, num_relays, num_segments * num_splits, fan_in
    )
    responses_df = responses_df.selectExpr(
        "segment as part",
        f"segment div {num_splits} as whole",
        "sender as relay",
        "totals",
    )
    return grouped.cogroup(responses_df.groupBy("whole", "relay")).applyInArrow(
        lambda requests, responses: _build_responses(
            requests, responses.rename_columns({"part": "segment"})
        ),
        _RESPONSE_SCHEMA,
    )


def _sum_by_hash(
    hashes: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their sums per counter, and the inverse indices."""
    distinct, inverse = unique_with_inverse(hashes)
    return (
        distinct,
        np.array(
            [np.bincount(inverse, amount, len(distinct)) for amount in amounts],
            np.int64,
        ),
        inverse,
    )


def _hash_range_end(index: int, num_ranges: int) -> int:
    """Return the inclusive upper bound of range ``index`` when the hash space is split into equal ranges."""
    return (((index + 1) << 64) - 1) // num_ranges


def _partition_requests(
    hashes: np.ndarray, counts: np.ndarray, sender: int, num_segments: int
) -> pa.Table:
    """Partition the sorted ``hashes`` into one delta-encoded request per non-empty segment."""
    requests = []
    start = 0
    while start < len(hashes):
        segment = int(hashes[start]) * num_segments >> 64
        end = int(
            np.searchsorted(
                hashes, np.uint64(_hash_range_end(segment, num_segments)), side="right"
            )
        )
        deltas = np.diff(hashes[start:end], prepend=np.uint64(0))
        encoded = {
            "gaps": _compress_integers(deltas),
            "counts": _compress_integers(counts[:, start:end]),
        }
        requests.append({"segment": segment, "sender": sender, **encoded})
        start = end
    schema = pa.schema(
        {
            "segment": pa.int64(),
            "sender": pa.int64(),
            "gaps": pa.binary(),
            "counts": pa.binary(),
        }
    )
    return pa.Table.from_pylist(requests, schema)


def _merge(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Decode the requests and apply :func:`_sum_by_hash`, splitting the inverse indices by request."""
    hashes = [
        np.cumsum(_decompress_integers(deltas), dtype=np.uint64)
        for deltas in requests["gaps"]
    ]
    offsets = lengths_to_offsets(
        np.array([len(request_hashes) for request_hashes in hashes])
    )
    counts = [
        _decompress_integers(encoded).reshape(-1, len(request_hashes))
        for encoded, request_hashes in zip(requests["counts"], hashes)
    ]
    distinct, sums, inverse = _sum_by_hash(np.concatenate(hashes), np.hstack(counts))
    return distinct, sums, np.split(inverse, offsets[1:-1])


def _build_responses(requests: pa.Table, parent_responses: pa.Table | None) -> pa.Table:
    """Build one response per request from the local sums or, for a relay, from ``parent_responses``."""
    _, sums, inverses = _merge(requests)
    totals = (
        sums
        if parent_responses is None
        else _decode_response_totals(parent_responses, len(sums))
    )
    encoded_totals = pa.array(
        [_compress_integers(totals.take(inverse, axis=1)) for inverse in inverses],
        pa.binary(),
    )
    return requests.select(["segment", "sender"]).append_column(
        "totals", encoded_totals
    )


def _decode_response_totals(responses: pa.Table, num_counters: int) -> np.ndarray:
    """Decode the totals of all hashes requested by one sender, with one row per counter."""
    segment_totals = [
        _decompress_integers(totals).reshape(num_counters, -1)
        for totals in responses.sort_by("segment")["totals"]
    ]
    return np.hstack(
        [np.empty((num_counters, 0), np.int64), *segment_totals], dtype=np.int64
    )


def _compress_integers(integers: np.ndarray) -> bytes:
    """Encode non-negative integers as their byte width followed by their zstd-compressed byte planes."""
    downcast = integers.ravel().astype(np.min_scalar_type(integers.max()))
    planes = np.ascontiguousarray(
        downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    )
    return bytes([downcast.itemsize]) + zstandard.compress(planes, 1)


def _decompress_integers(encoded: pa.BinaryScalar) -> np.ndarray:
    width = encoded.as_buffer()[0]
    planes = zstandard.decompress(encoded.as_buffer()[1:])
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(width, -1), axis=1)
        .view(f"<u{width}")
        .ravel()
    )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, apart: str | None
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition into blocks, each a compressed Arrow table of rows with the same ``apart`` flag."""

    def serialize(block: pa.Table, flag: bool) -> pa.RecordBatch:
        payload = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            payload, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(block.combine_chunks())
        fields = {
            "documents": len(block),
            "apart": flag,
            "payload": payload.getvalue().to_pybytes(),
        }
        return pa.RecordBatch.from_pylist([fields])

    buffers: dict[bool, pa.Table] = {}
    for batch in batches:
        for flag, new_rows in _split_by_flag(pa.table(batch), apart, block_bytes):
            table = (
                pa.concat_tables([buffers[flag], new_rows])
                if flag in buffers
                else new_rows
            )
            *full_chunks, last_chunk = chunk_slices(
                estimate_text_sizes(table["text"]), block_bytes
            )
            yield from (serialize(table[chunk], flag) for chunk in full_chunks)
            buffers[flag] = table[last_chunk]
    yield from (serialize(table, flag) for flag, table in buffers.items())


def _split_by_flag(
    table: pa.Table, flag_col: str | None, chunk_bytes: int
) -> Iterator[tuple[bool, pa.Table]]:
    """Split the rows by ``flag_col``, if given. Filtering copies data, so it is done one chunk at a time."""
    if flag_col is None:
        yield False, table
        return
    for chunk in chunk_slices(estimate_text_sizes(table["text"]), chunk_bytes):
        flags = table[flag_col][chunk]
        for flag in flags.unique():
            yield flag.as_py(), table[chunk].filter(pc.equal(flags, flag))


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        for sender, payload in zip(batch["sender"], batch["payload"]):
            yield sender.as_py(), pa.ipc.open_stream(payload.as_buffer()).read_all()
