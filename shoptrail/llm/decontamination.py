"""Detect and remove benchmark contamination in a corpus, using one FM-index per shard.

Each task splits its documents into size-bounded shards, indexes each shard's words, and searches the index for
every benchmark window. The corpus is not shuffled, so duplicates and common passages cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_list_array,
    map_text_chunks,
)
from shoptrail.llm.fm_index import FmIndex
from shoptrail.llm.frames import (
    index_range,
    let,
    wrap_with_row_ids,
    unwrap_rows,
    with_running_totals,
    store,
    sanitize_text,
)
from shoptrail.llm.spans import replace_spans
from shoptrail.llm.words import (
    ASCII_ALPHANUMERIC,
    WordSpans,
    code_point_offsets,
    shingles,
    split_words,
    window_starts,
)
from shoptrail.storage import release

_SPAN_FIELDS = "start", "end", "first_word", "end_word"
_SPANS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
)
_FINDINGS_SCHEMA = {
    "n_words": "bigint",
    "new_spans": _SPANS_SCHEMA,
    "new_item_ids": "array<string>",
}
_END_OF_TEXT, _FIRST_WORD_SYMBOL = 1, 2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the passages in each ``text`` that match a window from ``benchmark_df`` (``item_id, text``).

    Words are delimited by ASCII control characters, whitespace and punctuation, and A to Z are lowercased. A window
    is ``window_words`` consecutive words of an item, or all words of a shorter item. The added columns are:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    * ``spans``: the runs of matched words, by code point (``start, end``) and by word (``first_word, end_word``);
    * ``item_ids``: the sorted distinct ids, as strings, of the items with a matching window;
    * ``contaminated``, and ``clean_text``, which is the text with the spans removed.

    A null or empty text has no words, and an item without words matches nothing. An item with a null id still
    matches but is omitted from ``item_ids``. Items are deduplicated; duplicate documents each get the same result.

    The benchmark is broadcast in blocks of ``benchmark_block_bytes``, with one pass over the corpus per block.
    """
    empty_findings = {
        "spans": F.array().cast(_SPANS_SCHEMA),
        "item_ids": F.array().cast("array<string>"),
    }
    findings_df = checkpoint_df = docs_df.select(
        F.struct("*").alias("input")
    ).withColumns(empty_findings)
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, benchmark_block_bytes)
    ):
        if block_index:
            findings_df = store(findings_df, "contamination")
            release(checkpoint_df)
            checkpoint_df = findings_df
        findings_df = _add_findings(
            findings_df, _build_window_index(items, window_words), shard_bytes
        )

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    summary_cols = {
        "n_hit": n_hit,
        "contaminated": F.size("spans") > 0,
        "clean_text": replace_spans(F.col("input.text"), F.col("spans")),
    }
    return unwrap_rows(
        findings_df.withColumns(summary_cols),
        "n_words",
        "spans",
        "item_ids",
        *summary_cols,
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks, each no larger than ``block_bytes`` plus one item."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    offsets_df = with_running_totals(
        wrap_with_row_ids(items_df, "benchmark"),
        ["row"],
        offset=F.octet_length("input.text") + 16,
    )
    blocks_df = store(
        offsets_df.selectExpr(f"offset div {block_bytes} as block", "input.*"),
        "benchmark-blocks",
    )
    for block_id in sorted(
        row.block for row in blocks_df.select("block").distinct().collect()
    ) or [0]:
        yield blocks_df.where(F.col("block") == block_id).toArrow()


def _build_window_index(
    items: pa.Table, window_words: int
) -> dict[str, np.ndarray | list[str]]:
    """Build an inverted index from each distinct window, stored as a span of word hashes, to its benchmark items."""
    words = split_words(items["text"], ASCII_ALPHANUMERIC)
    starts, offsets = window_starts(words.bounds, window_words)
    item_indices = offsets_to_parent_indices(offsets)
    _, first_indices, window_ids = np.unique(
        shingles(words, window_words)[0], return_index=True, return_inverse=True
    )
    id_codes, ids = pd.factorize(
        np.array(items["item_id"].to_pylist(), object), sort=True
    )
    window_items, item_offsets = _distinct_values_per_list(
        window_ids, id_codes[item_indices], len(first_indices)
    )
    return {
        "words": words.hashes(),
        "starts": starts[first_indices],
        "lengths": np.minimum(np.diff(words.bounds), window_words)[
            item_indices[first_indices]
        ],
        "items": window_items,
        "item_bounds": item_offsets,
        "item_ids": list(ids),
    }


def _distinct_values_per_list(
    parent_indices: np.ndarray, values: np.ndarray, num_lists: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's sorted distinct non-negative values and the list offsets."""
    pairs = np.unique((parent_indices << 32 | values)[values >= 0])
    return pairs & 0xFFFFFFFF, lengths_to_offsets(
        np.bincount(pairs >> 32, minlength=num_lists)
    )


def _add_findings(findings_df: DataFrame, windows: dict, shard_bytes: int) -> DataFrame:
    broadcast_windows = findings_df.sparkSession.sparkContext.broadcast(windows)
    searched_df = map_text_chunks(
        findings_df,
        sanitize_text("input.text"),
        lambda shard: _search_shard(shard, broadcast_windows.value),
        _FINDINGS_SCHEMA,
        shard_bytes,
    )
    return searched_df.select(
        "input",
        "n_words",
        let(F.concat("spans", "new_spans"), _merge_spans).alias("spans"),
        F.sort_array(F.array_union("item_ids", "new_item_ids")).alias("item_ids"),
    )


def _search_shard(texts: pa.Array, windows: dict) -> dict[str, np.ndarray | pa.Array]:
    words = split_words(texts, ASCII_ALPHANUMERIC)
    codes, vocabulary = pd.factorize(words.hashes())
    index = FmIndex(
        np.insert(codes + _FIRST_WORD_SYMBOL, words.bounds[1:], _END_OF_TEXT)
    )

    query_codes = pd.Index(vocabulary).get_indexer(windows["words"])
    symbols = np.where(query_codes < 0, -1, query_codes + _FIRST_WORD_SYMBOL)
    first_suffix, match_counts = index.search(
        symbols, windows["starts"], windows["lengths"]
    )
    window_ids = np.repeat(np.arange(len(match_counts)), match_counts)
    positions = index.locate(ranges(first_suffix, match_counts))
    text_indices = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), positions, side="right"
        )
        - 1
    )

    text_windows, offsets = _distinct_values_per_list(
        text_indices, window_ids, len(texts)
    )
    item_counts = np.diff(windows["item_bounds"])[text_windows]
    items = windows["items"][ranges(windows["item_bounds"][text_windows], item_counts)]
    items, offsets = _distinct_values_per_list(
        np.repeat(offsets_to_parent_indices(offsets), item_counts), items, len(texts)
    )
    return {
        "n_words": np.diff(words.bounds),
        "new_spans": _build_match_spans(
            words, positions, windows["lengths"][window_ids], text_indices
        ),
        "new_item_ids": to_list_array(
            pa.array(windows["item_ids"], pa.string()).take(items), offsets
        ),
    }


def _build_match_spans(
    words: WordSpans,
    positions: np.ndarray,
    lengths: np.ndarray,
    text_indices: np.ndarray,
) -> pa.Array:
    """Return the merged match spans of each text. ``positions`` counts each end-of-text marker as a word."""
    order = np.argsort(positions)
    positions = positions[order]
    text_indices = text_indices[order]
    running_max_end = np.maximum.accumulate(positions + lengths[order])
    is_span_start = positions > np.concatenate([[-1], running_max_end])[:-1]
    text_indices = text_indices[is_span_start]
    first_word = positions[is_span_start] - text_indices
    end_word = running_max_end[np.roll(is_span_start, -1)] - text_indices

    char_offsets = code_point_offsets(words.data)
    text_start_char = np.searchsorted(char_offsets, words.text_starts[text_indices])
    fields = [
        np.searchsorted(char_offsets, byte_offsets) - text_start_char
        for byte_offsets in (words.starts[first_word], words.ends[end_word - 1])
    ]
    fields += [
        first_word - words.bounds[text_indices],
        end_word - words.bounds[text_indices],
    ]
    offsets = lengths_to_offsets(
        np.bincount(text_indices, minlength=len(words.bounds) - 1)
    )
    return to_list_array(pa.StructArray.from_arrays(fields, _SPAN_FIELDS), offsets)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    When starts and ends are sorted independently, every gap lies between an end and the next start.
    """

    def merge_endpoints(endpoints: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            is_gap = (
                F.get(endpoints.starts, index).first_word
                > F.get(endpoints.ends, index - 1).end_word
            )
            return F.coalesce(is_gap, F.lit(True))

        def build_span(first: Column, last: Column) -> Column:
            last_end = endpoints.ends[last]
            return (
                endpoints.starts[first]
                .withField("end", last_end.end)
                .withField("end_word", last_end.end_word)
            )

        indices = index_range(F.size(spans))
        return F.zip_with(
            F.filter(indices, has_gap_before),
            F.filter(indices, lambda index: has_gap_before(index + 1)),
            build_span,
        )

    ends = F.transform(
        spans,
        lambda span: F.struct(span.end.alias("end"), span.end_word.alias("end_word")),
    )
    return let(
        F.struct(F.sort_array(spans).alias("starts"), F.sort_array(ends).alias("ends")),
        merge_endpoints,
    )
