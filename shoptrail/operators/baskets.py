"""Market basket analysis: find items that are frequently ordered together."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import split_id_list
from shoptrail.operators.actions import is_order
from shoptrail.operators.aggregates import aggregate_for_skew_join
from shoptrail.schemas import create_empty_df
from shoptrail.session import get_shuffle_partitions
from shoptrail.storage import materialize, materialize_with_metrics

_TILE_SIZE = 128


@dataclass(frozen=True)
class MiningResult:
    """Result rows of a mining step and the total number of input baskets."""

    rows: DataFrame
    basket_count: int


def build_order_baskets(actions_df: DataFrame, ids_col: str) -> DataFrame:
    """Build one basket per order, with the sorted distinct IDs in ``ids_col`` as ``items``. Skip empty baskets."""
    orders_df = actions_df.filter(is_order() & F.col(ids_col).rlike("[^,]"))
    return orders_df.select(
        F.sort_array(F.array_distinct(split_id_list(ids_col))).alias("items")
    )


def find_frequent_pairs(baskets_df: DataFrame, min_baskets: int = 2) -> MiningResult:
    """Find all item pairs that co-occur in at least ``min_baskets`` baskets, with exact counts.

    Each row has ``item_a < item_b``, ``pair_baskets``, ``baskets_a`` and ``baskets_b``.
    """
    deduplicated = _deduplicate_baskets(baskets_df)
    return MiningResult(
        _count_frequent_pairs(deduplicated.rows, min_baskets), deduplicated.basket_count
    )


def build_item_edges(baskets_df: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Build a sparser edge list with the same connected components as :func:`find_frequent_pairs`.

    A basket whose copies meet the minimum support connects all its items, so each is linked only to the first.
    Other edges are enumerated from the lower-degree side, as Chiba and Nishizeki (1985) do for cycles. If an
    item's degree exceeds a basket's size, it is paired with that basket's items. Otherwise the basket is
    intersected with the item's smaller baskets, giving the same problem with one fewer shared basket required.
    Large overlapping baskets therefore also reduce to star graphs.
    """
    basket_items_df = _deduplicate_baskets(baskets_df).rows.selectExpr(
        "cast(array() as array<bigint>) as inside",
        f"{int(min_baskets)}L as needed",
        "basket.id as basket",
        "copies",
        "explode(items) as item",
    )
    edge_dfs = [_build_star_edges(basket_items_df.filter("copies >= needed"))]
    for _ in range(min_baskets - 1):
        degrees_df = materialize(
            _with_item_degrees(basket_items_df.filter("copies < needed")),
            "basket-members",
        )
        other_items_df = degrees_df.selectExpr(
            "inside", "basket", "struct(degree, item) as other"
        )
        pairs_df = (
            degrees_df.filter("degree > size")
            .join(other_items_df, ["inside", "basket"])
            .filter("other < struct(degree, item)")
            .groupBy("inside", "needed", "item", F.col("other.item").alias("other"))
            .agg(F.expr("sum(copies) as shared"))
            .filter("shared >= needed")
            .selectExpr(
                "least(item, other) as item_a", "greatest(item, other) as item_b"
            )
        )
        other_baskets_df = degrees_df.selectExpr(
            "inside", "item", "struct(size, basket, copies) as other"
        )
        basket_items_df = (
            degrees_df.filter("degree <= size")
            .join(other_baskets_df, ["inside", "item"])
            .filter("other < struct(size, basket, copies)")
            .selectExpr(
                "inside || array(basket) as inside",
                "needed - copies as needed",
                "other.*",
                "item",
            )
            .drop("size")
        )
        edge_dfs += pairs_df, _build_star_edges(
            basket_items_df.filter("copies >= needed")
        )
    return reduce(DataFrame.union, edge_dfs)


def _build_star_edges(basket_items_df: DataFrame) -> DataFrame:
    min_items_df = aggregate_for_skew_join(
        basket_items_df, ["inside", "basket"], F.expr("min(item) as item_a")
    )
    return (
        basket_items_df.join(min_items_df, ["inside", "basket"])
        .filter("item != item_a")
        .selectExpr("item_a", "item as item_b")
    )


def _with_item_degrees(basket_items_df: DataFrame) -> DataFrame:
    """Keep frequent items and add ``degree`` (distinct baskets per item) and ``size`` (frequent items per basket)."""
    item_stats_df = aggregate_for_skew_join(
        basket_items_df,
        ["inside", "item"],
        F.expr("count(*) as degree"),
        F.expr("sum(copies) as baskets"),
    )
    frequent_df = (
        basket_items_df.join(item_stats_df, ["inside", "item"])
        .filter("baskets >= needed")
        .drop("baskets")
    )
    return frequent_df.join(
        aggregate_for_skew_join(
            frequent_df, ["inside", "basket"], F.expr("count(*) as size")
        ),
        ["inside", "basket"],
    )


def _deduplicate_baskets(baskets_df: DataFrame) -> MiningResult:
    """Deduplicate baskets, adding a ``copies`` count and a unique ``basket`` key that sorts by size."""
    basket_key_sql = "named_struct('size', size(items), 'id', monotonically_increasing_id()) as basket"
    deduplicated_df = (
        baskets_df.groupBy("items")
        .agg(F.expr("count(*) as copies"))
        .selectExpr("*", basket_key_sql)
    )
    # Materializing also pins the generated IDs, which could change on recomputation.
    deduplicated_df, metrics = materialize_with_metrics(
        deduplicated_df, "baskets", total=F.expr("coalesce(sum(copies), 0)")
    )
    return MiningResult(deduplicated_df, metrics["total"])


def _count_frequent_pairs(deduplicated_df: DataFrame, min_baskets: int) -> DataFrame:
    """Count frequent pairs without generating every pair in every basket.

    Infrequent items are pruned, and each item is excluded from its largest basket. A frequent pair also
    occurs in a smaller basket, so it still becomes a candidate, and the one basket that may be missing from
    its count is looked up afterwards. A single very large basket therefore generates no pairs. This is the
    prefix filter used in set-similarity joins.
    """
    basket_items_df = deduplicated_df.selectExpr(
        "basket", "copies", "explode(items) as item"
    )
    item_stats_df = basket_items_df.groupBy("item").agg(
        F.expr("sum(copies) as baskets"), F.expr("max(basket) as largest")
    )
    item_stats_df = materialize(
        item_stats_df.filter(f"baskets >= {min_baskets}"), "items"
    )

    # A basket whose copies meet the minimum support makes its pairs frequent by itself, so it must not be pruned.
    prunable_sql = f"copies < {min_baskets}"
    pruned_baskets_df = (
        basket_items_df.join(item_stats_df, "item")
        .filter(f"not (basket = largest and {prunable_sql})")
        .groupBy("basket.id", "copies")
        .agg(F.expr("sort_array(collect_list(item)) as items"))
    )
    candidates_df = (
        _count_pairs(pruned_baskets_df)
        .join(item_stats_df.toDF("item_a", "baskets_a", "largest_a"), "item_a")
        .join(item_stats_df.toDF("item_b", "baskets_b", "largest_b"), "item_b")
        .selectExpr(
            "*",
            "least(largest_a, largest_b).id as basket_id",
            "if(largest_a <= largest_b, item_b, item_a) as item",
        )
    )
    missed_counts_df = basket_items_df.filter(prunable_sql).selectExpr(
        "basket.id as basket_id", "item", "copies as missed"
    )
    pairs_df = candidates_df.join(
        missed_counts_df, ["basket_id", "item"], "left"
    ).selectExpr(
        "item_a",
        "item_b",
        "seen + coalesce(missed, 0) as pair_baskets",
        "baskets_a",
        "baskets_b",
    )
    return pairs_df.filter(f"pair_baskets >= {min_baskets}")


def _count_pairs(baskets_df: DataFrame) -> DataFrame:
    """Count pairs within sorted ``items`` arrays. Long arrays are split into tiles distributed across tasks."""
    tile_size = _TILE_SIZE
    tiles_df = (
        baskets_df.selectExpr(
            "*", f"explode(sequence(1, size(items), {tile_size})) as top"
        )
        .selectExpr("*", f"explode(sequence(top, size(items), {tile_size})) as edge")
        .selectExpr(
            "copies",
            f"slice(items, top, {tile_size}) as down",
            f"slice(items, edge, {tile_size}) as across",
        )
        .repartition(get_shuffle_partitions(baskets_df.sparkSession), "down", "across")
    )
    return (
        tiles_df.selectExpr("copies", "explode(down) as item_a", "across")
        .selectExpr("copies", "item_a", "explode(across) as item_b")
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(copies) as seen"))
    )


def find_frequent_itemsets(
    baskets_df: DataFrame, min_support: float, min_baskets: int
) -> MiningResult:
    """Find itemsets of any size that meet both the ``min_support`` fraction and the ``min_baskets`` count.

    Each row has the sorted ``items`` and their ``basket_count``.
    """
    spark = baskets_df.sparkSession
    baskets_df, metrics = materialize_with_metrics(
        baskets_df, "baskets", total=F.count("*")
    )
    basket_count = metrics["total"]
    min_count = max(
        1, min_baskets, math.ceil(Fraction(str(min_support)) * basket_count)
    )
    if min_count > basket_count:
        return MiningResult(
            create_empty_df(
                spark, {"items": "array<string>", "basket_count": "bigint"}
            ),
            basket_count,
        )
    # FPGrowth rounds its support threshold up to a count; subtracting 0.5 makes that exactly `min_count`.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=get_shuffle_partitions(spark),
    )
    itemsets_df = fp_growth.fit(baskets_df).freqItemsets
    return MiningResult(
        itemsets_df.selectExpr("sort_array(items) as items", "freq as basket_count"),
        basket_count,
    )
