"""Check frequent pair mining against a brute-force count of all pairs."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from starmill.operators.pairs import frequent_pairs
from tests.support.rows import make_df, listed


@pytest.mark.parametrize(
    ("min_baskets", "tile_items"), [(1, 4), (3, 1), (5, 4), (5, 12), (5, 100)]
)
def test_frequent_pairs_match_brute_force_for_any_basket_size(
    spark, min_baskets, tile_items
):
    rng = Random(tile_items)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 4, 9, 14, 22])) for _ in range(25)
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (a, b, n, support[a], support[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )

    basket_items_df = make_df(
        spark,
        "basket int, item int",
        [(n, i) for n, basket in enumerate(baskets) for i in basket],
    )
    assert (
        expected
        and listed(frequent_pairs(basket_items_df, min_baskets, tile_items)) == expected
    )


def test_oversized_basket_is_probed_without_enumerating_its_pairs(spark):
    """Enumerating all pairs of the 200,000 frequent items in basket -1 would yield 20 billion rows."""
    items_df = spark.range(200_000).selectExpr("id AS item")
    basket_items_df = items_df.selectExpr(
        "item", "explode(array(-1, item div 2 * 4, item div 2 * 4 + 1)) AS basket"
    )
    pairs_df = frequent_pairs(basket_items_df, min_baskets=3)
    grouped_pairs = pairs_df.selectExpr("item_b - item_a AS apart", "shared").groupBy(
        "apart", "shared"
    )
    assert listed(grouped_pairs.count()) == [(1, 3, 100_000)]
