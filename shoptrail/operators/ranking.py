"""Top-N ranking operators. Sort keys must define a total order, since ties at the cutoff are not included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName
from shoptrail.functions.jsontext import pairs_to_json


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank_no``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank_no``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows per
    task (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(f"rank_no <= {int(n)}")


def collect_ranking(
    ranked_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Collect the output of :func:`top_n_per_group` into one ``ranking`` array per group, in rank order."""
    entries = F.sort_array(F.collect_list(F.struct("rank_no", *fields)))
    return ranked_df.groupBy(*keys).agg(entries.alias("ranking"))


def ranking_to_json(
    ranked_df: DataFrame, keys: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Serialize each :func:`top_n_per_group` group to a ``json`` column of single-key objects in rank order."""
    rankings_df = collect_ranking(ranked_df, keys, [name_col, value_col])
    return rankings_df.select(
        *keys, pairs_to_json("ranking", name_col, value_col).alias("json")
    )
