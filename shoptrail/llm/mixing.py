"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Each source gets a target: its weighted share of the budget, capped at ``max_epochs`` times its size.
2. The budget is split into equal blocks, allocated by highest quotient ``weight / (2 * allocated blocks + 1)``.
   This gives each source an integer number of blocks, and likewise an integer quota in each output shard.
3. A source's documents are shuffled by seed into a circular sequence, and its blocks are read consecutively from
   a seeded starting block. No word is repeated until every word has been used once, and few documents are split.

Sources stay in a DataFrame throughout, and document offsets are computed as distributed running totals. There may
be millions of sources, and a single one may hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    index_range,
    wrap_with_row_ids,
    unwrap_rows,
    with_running_totals,
    store,
)
from shoptrail.operators.aggregates import salted_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name; the ``None`` key matches the null source."""
    entries = (
        item
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    )
    weight_map = F.create_map(*map(F.lit, entries)).cast("map<string, double>")
    weight = F.when(F.isnull("source"), F.lit(weights.get(None))).otherwise(
        weight_map[F.col("source")]
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources, ordered by name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            turn=F.lit(1),
        )
        weight = F.lit([float(value) for value in weights])[
            (F.col("turn") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("unnamed", "turn")

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 32,
    shards: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Select the words each document contributes to a mix of ``budget`` times the corpus size. Adds these columns:

    * ``size``: the whitespace-delimited word count of ``text``, unless the ``size`` argument is given; 0 if null;
    * ``source_size`` and ``target``: the total and target word counts of the document's ``source``;
    * ``pieces``: the selected segments of the document, as ``shard``, ``first_word`` and exclusive ``end_word``;
    * ``taken``: the total word count of those segments, at most ``max_epochs`` times the document's size.

    Null is treated as a regular source. Sources with no words or no positive weight contribute nothing; if the
    rest cannot fill the budget, each contributes up to its cap. Duplicate rows are separate documents. The result
    is independent of row order and partitioning, except that rows with the same id, source and size may be swapped.
    """
    doc_size = F.zeroifnull(word_count() if size is None else size).cast("long")
    indexed_docs = wrap_with_row_ids(
        docs,
        "mixing",
        size=doc_size,
        source=F.col("source"),
        draw=F.xxhash64("doc_id", F.lit(seed)),
    )
    # Wrap the source in a struct to make the join key null-safe.
    sizes = indexed_docs.select("row", "size", "draw", F.struct("source").alias("key"))
    doc_offsets = store(
        with_running_totals(
            sizes, ["key", "draw", "size", "row"], offset=F.col("size")
        ),
        "mixing-line",
    )

    sources = doc_offsets.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("origin")
    )
    sources = weighting(
        store(sources.withColumn("source", F.col("key.source")), "mixing-sources")
    )
    plan = _plan_source_targets(sources, budget, max_epochs, block_words)

    segments = _build_document_segments(max_epochs, block_words, shards, seed)
    planned = salted_join(doc_offsets, plan, ["key"], "row").withColumn(
        "pieces", segments
    )
    selected_words = F.aggregate(
        "pieces",
        F.lit(0).cast("long"),
        lambda acc, segment: acc + segment.end_word - segment.first_word,
    )
    allocations = planned.select(
        "row", "source_size", "target", "pieces", selected_words.alias("taken")
    )
    return unwrap_rows(
        indexed_docs.join(allocations, "row"),
        "size",
        "source_size",
        "target",
        "pieces",
        "taken",
    )


def word_count() -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return F.regexp_count("text", F.lit(_WORD_PATTERN))


def explode_mix_segments(mixed_docs: DataFrame) -> DataFrame:
    """Return one row per segment selected by :func:`mix_sources`, with its ``text`` and ``shard``."""
    segments = mixed_docs.select(F.struct("*").alias("input"), F.inline("pieces"))
    words = F.split(
        F.regexp_replace("input.text", r"^[\x20\x09-\x0D]+", ""), _WORD_START_PATTERN
    )
    segment_words = F.slice(
        words,
        (F.col("first_word") + 1).cast("int"),
        F.expr("int(end_word - first_word)"),
    )
    text = F.when(
        F.expr("end_word - first_word = input.size"), F.col("input.text")
    ).otherwise(F.array_join(segment_words, ""))
    return unwrap_rows(segments.withColumn("text", text), "text", "shard")


def _plan_source_targets(
    sources: DataFrame, budget: float, max_epochs: int, block_words: int
) -> DataFrame:
    """Add each source's ``target`` word count and its number of allocated ``blocks``."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    sources = store(
        sources.withColumns({"weight": weight, "limit": limit}), "mixing-weights"
    )
    budget_words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least(
        F.col("limit").cast("double"),
        F.col("weight") * _solve_scale_factor(sources, budget_words),
    )
    block_limits = sources.withColumns(
        {"target": target, "limit": F.expr(f"`limit` div {block_words}")}
    )
    return store(
        apportion(block_limits, round(budget_words / block_words)).withColumnRenamed(
            "seats", "blocks"
        ),
        "mixing-plan",
    )


def _solve_scale_factor(parties: DataFrame, total: float) -> float:
    """Find the factor at which ``min(limit, weight * factor)`` sums to ``total``, or every limit is reached."""
    factor, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("limit") <= F.col("weight") * factor
        num_capped, capped_total, uncapped_weight = parties.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("limit"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return factor
        factor = max(factor, (total - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def apportion(parties: DataFrame, seats: int) -> DataFrame:
    """Add the Sainte-Laguë ``seats`` allocation for each party (a unique ``key``, a ``weight`` and a ``limit``).

    Ties go to the smaller key. Rounding changes a party's allocation by at most half a seat, so two divisors give
    a lower and an upper bound on it. Only the seats between those bounds, at most about two per party, are ranked
    by quotient.
    """
    slack = parties.count() / 2 + 1

    def round_allocation(total: float) -> Column:
        return F.least(
            "limit",
            F.floor(F.col("weight") * _solve_scale_factor(parties, total) + 0.5),
        )

    seat_bounds = parties.withColumns(
        {
            "safe": round_allocation(seats - slack),
            "enough": round_allocation(seats + slack),
        }
    )
    remaining_seats = seats - (seat_bounds.agg(F.sum("safe")).first()[0] or 0)
    candidate_seats = seat_bounds.select(
        "key",
        "weight",
        "safe",
        F.explode(index_range(F.expr("enough - safe"))).alias("extra"),
    )
    priorities = candidate_seats.selectExpr(
        "key", "-weight / (2 * (safe + extra) + 1) as priority"
    )
    ranked = with_running_totals(priorities, ["priority", "key"], place=F.lit(1))
    extra_seats = (
        ranked.filter(F.col("place") < remaining_seats)
        .groupBy("key")
        .agg(F.count("*").alias("won"))
    )
    return seat_bounds.join(extra_seats, "key", "left").select(
        *parties.columns, F.expr("safe + zeroifnull(won) as seats")
    )


def blocks_before_shard(blocks: Column, shard: Column, shards: int) -> Column:
    """Count a source's blocks in the shards before ``shard``; consecutive differences give the per-shard quotas.

    This is the divisor form of Sainte-Laguë: the source's proportional share of those shards, rounded to the
    nearest block. Every prefix of the shards therefore has the same proportions as the full mix.
    """
    return _integer_divide(2 * blocks * shard + shards, F.lit(2 * shards))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _build_document_segments(
    max_epochs: int, block_words: int, shards: int, seed: int
) -> Column:
    """Return the segments of a document that fall within its source's blocks, split at shard boundaries."""
    blocks = F.col("blocks")
    source_size = F.col("source_size")
    size = F.col("size")
    first_block = F.pmod(
        F.xxhash64("key", F.lit(seed)),
        _integer_divide(source_size - 1, F.lit(block_words)) + 1,
    )
    relative_offset = F.pmod(
        F.col("offset") - F.col("origin") - first_block * block_words, source_size
    )

    def get_shard(word_offset: Column) -> Column:
        return _integer_divide(
            (2 * _integer_divide(word_offset, F.lit(block_words)) + 1) * shards - 1,
            2 * blocks,
        )

    def build_epoch_segments(doc_start: Column) -> Column:
        start = F.greatest(doc_start, F.lit(0))
        end = F.least(doc_start + size, blocks * block_words)

        def build_segment(shard: Column) -> Column:
            shard_start, shard_end = (
                blocks_before_shard(blocks, shard + step, shards) * block_words
                for step in (0, 1)
            )
            return F.struct(
                shard.cast("int").alias("shard"),
                (F.greatest(start, shard_start) - doc_start).alias("first_word"),
                (F.least(end, shard_end) - doc_start).alias("end_word"),
            )

        return F.when(
            start < end,
            F.transform(
                F.sequence(get_shard(start), get_shard(end - 1)), build_segment
            ),
        )

    # Epoch -1 covers the tail of the document in which the first block starts.
    doc_starts = F.transform(
        F.sequence(F.lit(-1), F.lit(max_epochs - 1)),
        lambda epoch: relative_offset + epoch * source_size,
    )
    return F.coalesce(
        F.when(
            blocks > 0,
            F.flatten(F.array_compact(F.transform(doc_starts, build_epoch_segments))),
        ),
        F.array(),
    )
