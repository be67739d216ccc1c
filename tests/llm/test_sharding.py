"""Minimax contiguous sharding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pytest

from shoptrail.llm import queries, sharding
from shoptrail.llm.sharding import (
    find_minimax_boundaries,
    shard_documents,
    write_shards,
)
from tests.compare import executed_plan
from tests.llm.corpora import (
    collect_and_check_edge_cases,
    make_empty_corpus,
    make_edge_case_df,
    generate_text,
    make_documents_df,
)


def compute_shard_sizes(spark, sizes: list[int], num_shards: int) -> list[int]:
    offsets = list(accumulate(sizes))
    boundaries = find_minimax_boundaries(
        spark.createDataFrame(zip(offsets), "border long").coalesce(1), num_shards
    )
    assert (
        set(boundaries) <= set(offsets)
        and boundaries[-1] == offsets[-1]
        and len(boundaries) <= num_shards
    )
    return [end - start for start, end in pairwise([0, *boundaries])]


def assert_well_formed(rows) -> None:
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
        assert row.size == len((row.text or "").encode()) + 16
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize("seed", range(6))
def test_boundaries_minimize_max_shard_size(spark, seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(1.2) * 3) for _ in range(rng.randint(1, 200))]
    num_shards = rng.randint(1, 7)
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def minimax_size(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[end] - prefix_sums[start],
                minimax_size(end, remaining_shards - 1),
            )
            for end in range(start, len(prefix_sums))
        )

    assert max(compute_shard_sizes(spark, sizes, num_shards)) == minimax_size(
        0, num_shards
    )


def test_large_input_is_split_optimally_while_collecting_few_offsets(
    spark, monkeypatch
):
    rng = random.Random(0)
    collected = []
    original_outline = sharding._outline
    monkeypatch.setattr(
        sharding,
        "_outline",
        lambda *args: collected.append(original_outline(*args)) or collected[-1],
    )
    sizes = [rng.randint(1, 5000) for _ in range(100_000)]
    reduced_capacity = max(compute_shard_sizes(spark, sizes, 6)) - 1
    shards_needed = 1
    load = 0
    for size in sizes:
        shards_needed, load = (
            (shards_needed, load + size)
            if load + size <= reduced_capacity
            else (shards_needed + 1, size)
        )
    assert shards_needed > 6
    assert sum(map(len, collected)) < len(sizes) / 20


def test_skewed_group_leaves_other_shards_balanced(spark):
    assert compute_shard_sizes(spark, [10] * 20 + [5000] + [10] * 20, 5) == [
        100,
        100,
        5000,
        100,
        100,
    ]


@pytest.mark.parametrize(
    "groups, expected",
    [(21, [40, 40, 40, 40, 50]), (6, [10, 10, 10, 10, 20]), (2, [10, 10])],
)
def test_spare_capacity_is_spread_across_shards(spark, groups, expected):
    assert sorted(compute_shard_sizes(spark, [10] * groups, 5)) == expected


def test_written_shards_round_trip_in_slot_order(spark, tmp_path):
    texts = [generate_text(seed % 40, seed) for seed in range(100)] + ["copy"] * 50
    write_shards(
        shard_documents(make_documents_df(spark, texts), 5), str(tmp_path / "shards"), 5
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    rows_per_file = [spark.read.parquet(str(file)).collect() for file in files]
    assert [file.parent.name for file in files] == [
        f"shard={shard}" for shard in range(5)
    ]
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in rows_per_file
    )
    assert sorted(row.text for rows in rows_per_file for row in rows) == sorted(texts)


def test_sample_corpus_is_balanced_across_40_shards(spark, sample_folder):
    result_df = queries.balanced_shards(spark, sample_folder)
    rows = result_df.join(
        queries.read_documents(spark, sample_folder), "doc_id"
    ).collect()
    assert_well_formed(rows)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert 0.7 * sum(sizes) / 40 < min(sizes) and max(sizes) < 1.15 * sum(sizes) / 40
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)
    assert "Python" not in executed_plan(result_df)


def test_edge_case_rows(spark):
    assert_well_formed(
        collect_and_check_edge_cases(
            shard_documents(make_edge_case_df(spark, "size", "Shard", "slot"), 40)
        )
    )


def test_empty_corpus(spark):
    assert shard_documents(make_empty_corpus(spark), 3).collect() == []
