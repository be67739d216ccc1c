"""Corpus-wide passage deduplication using sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import index_range, let, wrap_with_row_ids, unwrap_rows

_WHITE_SPACE = " \t\r\x0b\x0c"


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all lines in duplicate windows of ``window_lines`` consecutive lines, keeping the first occurrence.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines are skipped when
    building windows and are removed only if they fall inside a removed window. Occurrences are ordered by
    ``doc_id``, nulls last, then by position in the text, so duplicates within a document are also removed.
    Among rows with the same ID, one is treated as the first. Adds the following columns:

    * ``n_lines`` and ``n_removed``;
    * ``removed_spans``: the merged runs of removed lines, as zero-based ``first_line`` and exclusive ``end_line``;
    * ``clean_text``: the remaining lines, unchanged.

    A null text stays null and has no lines. A text with fewer non-blank lines than a window is left unchanged.

    Only the first occurrence of each window is joined back to its document; all other windows are duplicates.
    This takes one aggregation with map-side combine and no join on the window hash, so common passages cause no skew.
    """
    lines = F.split("text", "\n")
    wrapped_df = wrap_with_row_ids(
        docs,
        "line-dedup",
        windows=let(
            lines, lambda doc_lines: _hash_line_windows(doc_lines, window_lines)
        ),
    )

    content_hash = F.xxhash64("windows.hash").alias("content")
    occurrences_df = wrapped_df.select(
        "row", "input.doc_id", content_hash, "windows.hash"
    )
    occurrences_df = occurrences_df.select(
        "row", "doc_id", "content", F.posexplode("hash")
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "content", "row", "pos")
    first_occurrences_df = occurrences_df.groupBy("col").agg(
        F.min(sort_key).alias("first")
    )
    retained_windows_df = first_occurrences_df.groupBy("first.row").agg(
        F.collect_list("first.pos").alias("own")
    )

    duplicate_indices = F.array_except(
        index_range(F.size("windows")), F.coalesce("own", F.array())
    )
    windows = F.col("windows")
    duplicate_lines = F.flatten(
        F.transform(
            duplicate_indices,
            lambda i: F.sequence(windows[i].first_line, windows[i].last_line),
        )
    )
    marked_df = wrapped_df.join(retained_windows_df, "row", "left").select(
        "input",
        F.split("input.text", "\n").alias("lines"),
        F.sort_array(F.array_distinct(duplicate_lines)).alias("removed"),
    )
    retained_lines = F.array_except(index_range(F.size("lines")), "removed")
    output_columns = {
        "n_lines": F.zeroifnull(F.array_size("lines")).cast("long"),
        "n_removed": F.size("removed").cast("long"),
        "removed_spans": let(F.col("removed"), _merge_consecutive_lines),
        "clean_text": F.when(
            F.size("removed") > 0,
            let(
                F.col("lines"),
                lambda doc_lines: F.array_join(
                    F.transform(retained_lines, lambda i: doc_lines[i]), "\n"
                ),
            ),
        ).otherwise(F.col("input.text")),
    }
    return unwrap_rows(marked_df.withColumns(output_columns), *output_columns)


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return the 96-bit ``hash``, ``first_line`` and ``last_line`` of each window of ``window_size`` non-blank lines."""

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_WHITE_SPACE)).alias("text"),
            line_number.alias("number"),
        )

    def build_windows(non_blank_lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            texts = [
                non_blank_lines[start + offset].text for offset in range(window_size)
            ]
            return F.struct(
                F.struct(
                    F.xxhash64(*texts).alias("high"), F.hash(*texts).alias("low")
                ).alias("hash"),
                non_blank_lines[start].number.alias("first_line"),
                non_blank_lines[start + window_size - 1].number.alias("last_line"),
            )

        return F.transform(
            index_range(F.size(non_blank_lines) - window_size + 1), hash_window
        )

    return let(
        F.filter(F.transform(lines, trim_and_number), lambda line: line.text != ""),
        build_windows,
    )


def _merge_consecutive_lines(numbers: Column) -> Column:
    """Merge ascending, distinct line numbers into spans of consecutive lines."""
    starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(
            first.alias("first_line"), (last + 1).alias("end_line")
        ),
    )
