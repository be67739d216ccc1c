"""Partition ordered rows into contiguous shards, minimising the size of the largest shard.

Each row gets a byte offset from a running total of sizes, and a shard may end only at a group boundary (the
``border`` column). A binary search finds the smallest capacity at which greedy packing covers all rows.

The boundaries stay in a DataFrame. The search runs on a summary of it: the first and last boundary in each cell
of a grid, with the relaxed constraint that a shard can end anywhere between the two. This gives a lower bound on
the capacity, so if all split points fall on known boundaries they are optimal. Otherwise the cells around the
remaining split points are subdivided in one aggregation, and the search is repeated. Each refinement collects a
bounded number of rows per shard to the driver, and the grid depth is logarithmic in the corpus size.

Greedy packing leaves all unused capacity in the last shard. The split points are then moved back, within the
same capacity, to rebalance the shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    bisect_right_column,
    wrap_with_row_ids,
    unwrap_rows,
    with_running_totals,
    store,
    text_digest,
)
from shoptrail.storage import release

# Refinement splits a cell into 2**_DIVISION_BITS parts. The _NEIGHBOURS cells on either side are refined too,
# because the split points may move into them in the next iteration.
_DIVISION_BITS = 5
_NEIGHBOURS = 3


class _BoundaryCell(NamedTuple):
    """Summary of the group boundaries that differ only in their lowest ``bits`` bits."""

    first: int
    last: int
    borders: int
    bits: int


def assign_shards(
    df: DataFrame, size: Column, group: Column, order: Column, shards: int
) -> DataFrame:
    """Add ``size``, a 0-based ``shard`` and ``slot``, the row's consecutive 0-based index within its shard.

    Rows are ordered by ``group`` and then ``order``, with nulls first and ties in input order. Shards are
    contiguous in that order, never split a group, and minimise the largest sum of ``size``; a size that is null
    or below 1 counts as 1. A group larger than the capacity gets its own shard, so that one oversized group does
    not skew the others. Trailing shards stay empty if there are too few groups to fill them.
    """
    indexed_df = wrap_with_row_ids(
        df,
        "sharding",
        size=F.greatest(size.cast("long"), F.lit(1)),
        group=group,
        order=order,
    )
    offsets_df = with_running_totals(
        indexed_df.drop("input"),
        ["group", "order", "row"],
        offset=F.col("size"),
        place=F.lit(1),
    )
    offsets_df = store(offsets_df.drop("order"), "sharding-line")
    borders = store(
        offsets_df.groupBy("group")
        .agg(F.expr("max(offset + size) as border"))
        .drop("group"),
        "sharding-borders",
    )
    splits = find_minimax_boundaries(borders, shards)
    release(borders)

    assigned_df = offsets_df.select(
        "row", "place", bisect_right_column("offset", splits[:-1]).alias("shard")
    )
    shard_starts_df = assigned_df.groupBy("shard").agg(
        F.min("place").alias("first_place")
    )
    slots_df = assigned_df.join(F.broadcast(shard_starts_df), "shard").selectExpr(
        "row", "shard", "place - first_place as slot"
    )
    return unwrap_rows(indexed_df.join(slots_df, "row"), "size", "shard", "slot")


def document_size_bytes(record_overhead: int = 16) -> Column:
    """Return a document's size in a shard: the UTF-8 length of ``text`` (0 if null) plus the record overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + record_overhead


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Run :func:`assign_shards` by stored size. Identical texts form one group; group order is pseudo-random."""
    return assign_shards(
        docs, document_size_bytes(), text_digest(), F.col("doc_id"), shards
    )


def write_shards(sharded_df: DataFrame, path: str, shards: int) -> None:
    """Write each shard as one Parquet file sorted by slot, under ``shard=N`` in a new directory."""
    sorted_df = sharded_df.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(borders: DataFrame, shards: int) -> list[int]:
    """Return each shard's end offset, chosen from distinct positive ``border`` values. The first shard starts at 0."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    total_size = borders.agg(F.max("border")).first()[0]
    if total_size is None:
        return []
    cells = _outline(
        borders, F.lit(max(0, (total_size // shards).bit_length() - _DIVISION_BITS))
    )
    while True:
        cell_starts = [cell.first for cell in cells]
        capacity = bisect_left(
            range(total_size),
            True,
            key=lambda size: _pack_shards_greedily(cells, cell_starts, size, shards)[-1]
            == total_size,
        )
        splits = _pack_shards_greedily(cells, cell_starts, capacity, shards)
        split_locations = (
            (bisect_right(cell_starts, split) - 1, split) for split in splits
        )
        unresolved_indices = [
            idx
            for idx, split in split_locations
            if split not in (cells[idx].first, cells[idx].last)
        ]
        if not unresolved_indices:
            return _rebalance_boundaries(
                splits,
                sorted({*cell_starts, *(cell.last for cell in cells)}),
                capacity,
                shards,
            )
        nearby_cells = {
            cell
            for idx in unresolved_indices
            for cell in cells[max(0, idx - _NEIGHBOURS) : idx + _NEIGHBOURS + 1]
        }
        cells_to_refine = {cell for cell in nearby_cells if cell.borders > 2}
        cells = sorted(
            [
                *(set(cells) - cells_to_refine),
                *_outline(borders, _refined_grid_bits(cells_to_refine)),
            ]
        )


def _pack_shards_greedily(
    cells: Sequence[_BoundaryCell],
    cell_starts: Sequence[int],
    capacity: int,
    shards: int,
) -> list[int]:
    """Return the shard end offsets when each shard is filled up to ``capacity``, with at least one group."""
    splits, position = [], 0
    while len(splits) < shards and position < cells[-1].last:
        next_idx = bisect_right(cell_starts, position)
        if next_idx and position < cells[next_idx - 1].last:
            min_end = (
                position + 1
                if cells[next_idx - 1].borders > 2
                else cells[next_idx - 1].last
            )
        else:
            min_end = cell_starts[next_idx]
        limit = max(position + capacity, min_end)
        cell = cells[bisect_right(cell_starts, limit) - 1]
        position = (
            cell.last
            if cell.last <= limit
            else limit if cell.borders > 2 else cell.first
        )
        splits.append(position)
    return splits


def _rebalance_boundaries(
    greedy_splits: Sequence[int], known: Sequence[int], capacity: int, shards: int
) -> list[int]:
    """Move each shard's start to the ``known`` boundary closest to an even split, from the last shard backwards.

    A shard starts no later than in ``greedy_splits``, so the preceding rows still fit, and no earlier than
    ``capacity`` allows. If skewed group sizes would shrink the smallest shard further, the greedy splits are kept.
    """
    oversized_shards = [
        (end, size)
        for end, size in zip(greedy_splits, _shard_sizes(greedy_splits))
        if size > capacity
    ]
    splits = [
        *greedy_splits,
        *[greedy_splits[-1]] * (min(shards, len(known)) - len(greedy_splits)),
    ]
    for shard in range(len(splits) - 1, 0, -1):
        end = splits[shard]
        oversized_sizes = [
            size for boundary, size in oversized_shards if boundary <= end
        ]
        target_start = end - (end - sum(oversized_sizes)) / max(
            1, shard + 1 - len(oversized_sizes)
        )
        max_idx = min(
            bisect_left(known, splits[shard - 1]), bisect_left(known, end) - 1
        )
        min_idx = min(max_idx, max(bisect_left(known, end - capacity), shard - 1))
        splits[shard - 1] = min(
            known[min_idx : max_idx + 1], key=lambda start: abs(start - target_start)
        )
    return max(
        splits,
        list(greedy_splits),
        key=lambda ends: (len(ends), min(_shard_sizes(ends))),
    )


def _shard_sizes(splits: Sequence[int]) -> list[int]:
    return [end - start for start, end in pairwise([0, *splits])]


def _refined_grid_bits(cells: set[_BoundaryCell]) -> Column:
    """Return the bit width of the next finer grid for boundaries inside ``cells``, and null for all others."""
    cases = []
    for bits in {cell.bits for cell in cells}:
        cell_ids = ", ".join(
            f"{cell.first >> bits}L" for cell in cells if cell.bits == bits
        )
        cases.append(
            f"when shiftright(border, {bits}) in ({cell_ids}) then {max(0, bits - _DIVISION_BITS)}"
        )
    return F.expr(f"case {' '.join(cases)} end")


def _outline(borders: DataFrame, bits: Column) -> list[_BoundaryCell]:
    cells_df = (
        borders.withColumn("bits", bits)
        .filter("bits is not null")
        .groupBy("bits", F.expr("shiftright(border, bits)"))
        .agg(
            F.min("border").alias("first"),
            F.max("border").alias("last"),
            F.count("*").alias("borders"),
        )
    )
    return sorted(
        _BoundaryCell(*row) for row in cells_df.select(*_BoundaryCell._fields).collect()
    )
