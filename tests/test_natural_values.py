"""Fact rows that include ``source_product_id`` need no join to the product dimension."""

from __future__ import annotations

from starmill.model.star import PRODUCTS_DIM
from starmill.operators.frames import conform_to_schema
from starmill.plans import fact
from tests.support.plans import get_explain_output
from tests.support.rows import make_df, listed


def test_resolving_from_source_product_id_matches_dimension_lookup(spark, warehouse):
    draft = warehouse.begin()
    products_df = make_df(
        spark, "dwh_pro_key bigint, product_id bigint", [(0, 0), (1, 70), (2, 70)]
    )
    draft.replace(PRODUCTS_DIM, conform_to_schema(products_df, PRODUCTS_DIM, fill=True))
    fact_rows = [(1, 70, 1), (2, 70, 2), (3, 80, 0), (4, None, 0)]
    fact_df = make_df(
        spark, "order_id int, source_product_id bigint, product_id bigint", fact_rows
    )
    resolved_df = fact.resolve_natural_values(fact_df, draft).drop("source_product_id")
    assert "Join" not in get_explain_output(resolved_df)
    joined_df = fact.resolve_natural_values(fact_df.drop("source_product_id"), draft)
    assert (
        listed(resolved_df) == listed(joined_df) == [(1, 70), (2, 70), (3, 0), (4, 0)]
    )
