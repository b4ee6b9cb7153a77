"""Exact co-occurrence counts of frequent item pairs, without expanding huge baskets.

Three optimizations reduce the work without losing any frequent pair:

* Support pruning: an item in fewer than `min_baskets` baskets is in no frequent pair.
* Prefix filtering: each item is excluded from its `min_baskets - 1` largest baskets (after
  Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). A frequent
  pair is still generated from the smallest basket that it shares, and is then looked up in the
  excluded ones. The very largest baskets are therefore only probed, never self-joined.
* Tiling: the rest of a large basket is split into tiles of bounded size, spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
)

from starmill.operators.joins import lookup
from starmill.runtime.staging import stage

# A tile yields about half a million pairs at most, a fraction of a second of work.
TILE_ITEMS = 1024


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs `item_a < item_b` that occur together in at least `min_baskets` baskets.

    `basket_items` must be unique on (`basket`, `item`) and is read several times. The result has
    the number of `shared` baskets and each item's support count, `baskets_a` and `baskets_b`.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    support = stage(item_counts.filter(col("baskets") >= min_baskets))
    frequent_items = lookup(basket_items, support.select("item"), "item")
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    wide_baskets = stage(basket_sizes.filter(col("size") > tile_items))

    if wide_baskets.isEmpty():
        pair_counts = _count_in_tiles(
            frequent_items.withColumn("size", lit(1)), tile_items
        )
    else:
        pair_counts = _count_with_wide_baskets(
            frequent_items, wide_baskets, min_baskets, tile_items
        )

    pairs = pair_counts.filter(col("shared") >= min_baskets)
    for side in "ab":
        pairs = lookup(
            pairs, support.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs


def _count_in_tiles(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Count pairs within tiles. A basket's items are hashed into blocks; a tile is two blocks."""
    num_blocks_expr = f"int(ceil(coalesce(size, 1) / {tile_items}))"
    tiled = basket_items.selectExpr(
        "basket",
        "item",
        f"pmod(hash(item), {num_blocks_expr}) AS own",
        f"explode(sequence(0, {num_blocks_expr} - 1)) AS other",
    )
    left = tiled.toDF("basket", "item_a", "block_a", "block_b")
    right = tiled.toDF("basket", "item_b", "block_b", "block_a")

    # Both sides grow with the data, and a sort-merge join distributes the tiles across all tasks.
    tile_keys = ["basket", "block_a", "block_b"]
    pairs = left.join(right.hint("merge"), tile_keys).filter("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("shared"))


def _count_with_wide_baskets(
    basket_items: DataFrame, wide_baskets: DataFrame, min_baskets: int, tile_items: int
) -> DataFrame:
    with_sizes = stage(lookup(basket_items, wide_baskets, "basket", "left"))
    wide_basket_items = with_sizes.filter("size IS NOT NULL")
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = wide_basket_items.withColumn("place", row_number().over(size_window))
    excluded = stage(ranked.filter(col("place") < min_baskets).select("basket", "item"))

    candidates = _count_in_tiles(
        with_sizes.join(excluded, ["basket", "item"], "anti"), tile_items
    )
    excluded_by_item = excluded.groupBy("item").agg(collect_list("basket"))
    for side in "ab":
        item_col = f"item_{side}"
        candidates = lookup(
            candidates,
            excluded_by_item.toDF(item_col, f"withheld_{side}"),
            item_col,
            "left",
        )
    unchecked_baskets = array_union(
        coalesce("withheld_a", array()), coalesce("withheld_b", array())
    )
    viable_pairs = stage(
        candidates.select(
            "item_a", "item_b", "shared", unchecked_baskets.alias("unseen")
        ).filter(col("shared") + size("unseen") >= min_baskets)
    )

    matches = viable_pairs.select("item_a", "item_b", explode("unseen").alias("basket"))
    for side in "ab":
        matches = lookup(
            matches,
            wide_basket_items,
            {"basket": "basket", f"item_{side}": "item"},
            "semi",
        )
    counts = viable_pairs.drop("unseen").union(
        matches.select("item_a", "item_b", lit(1))
    )
    return counts.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))
