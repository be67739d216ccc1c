"""Text spans: structs with a ``start`` and an exclusive ``end``, measured in code points."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace spans in the text, merging overlapping ones. Spans must be sorted by start; null text stays null."""

    def replace_in_text(value: str | None, text_spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += value[cursor : span["start"]], replacement
            cursor = max(cursor, span["end"])
        return "".join([*parts, value[cursor:]]) if text_spans else value

    def replace_in_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return F.arrow_udf(replace_in_batch, "string")(F.make_valid_utf8(text), spans)
