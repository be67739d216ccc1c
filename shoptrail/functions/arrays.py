"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName


def adjacent_pairs(values: ColumnOrName) -> Column:
    """Return each pair of consecutive elements as a struct with ``earlier`` and ``later`` fields."""
    pair_count = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, pair_count),
        F.slice(values, 2, pair_count),
        lambda earlier, later: F.struct(earlier.alias("earlier"), later.alias("later")),
    )
