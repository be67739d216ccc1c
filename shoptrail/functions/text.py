"""String helpers for blank checks, id lists, search keywords and composite keys."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column

TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
"""Characters treated as whitespace: U+0000 through U+0020. The full-width space is not included."""


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the string contains a character above U+0020. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(r"[^\x00-\x20]")


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return F.when(is_not_blank(text), as_column(text))


def split_id_list(text: ColumnOrName) -> Column:
    """Split a comma-separated list into non-empty entries, without trimming or deduplicating. Null yields ``[]``."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ","), "")


def normalize_keyword(text: ColumnOrName) -> Column:
    """Trim a search keyword and lowercase its ASCII letters, leaving other letters unchanged."""
    return F.translate(
        F.btrim(text, F.lit(TRIM_CHARS)), string.ascii_uppercase, string.ascii_lowercase
    )


def digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest of a string as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def composite_key(parts: Sequence[ColumnOrName], separator: str = "_") -> Column:
    """Concatenate values into one string key, for stores and displays that do not support multi-column keys."""
    return F.concat_ws(separator, *parts)


def split_composite_key(
    key: ColumnOrName,
    part_names: Sequence[str],
    separator: str = "_",
    free_part: str | None = None,
) -> Column:
    """Parse a :func:`composite_key` into a struct of named, non-empty parts, or null if the key is malformed.

    The separator must be a single character. Only one part, ``free_part``, may contain it, which keeps
    the split unambiguous.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be a single character")
    escaped_sep = re.escape(separator)
    groups = [
        "(.+)" if name == free_part else f"([^{escaped_sep}]+)" for name in part_names
    ]
    pattern = rf"(?s)\A{escaped_sep.join(groups)}\z"
    part_cols = [
        F.regexp_extract(key, pattern, group_index).alias(name)
        for group_index, name in enumerate(part_names, 1)
    ]
    return F.when(as_column(key).rlike(pattern), F.struct(*part_cols))
