"""Property-based tests of deduplication against a pure Python reference implementation."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from starmill.operators.survivors import mark_duplicates, survivors
from tests.support.rows import make_df, listed

SCHEMA = "k int, a int, b string"
rows = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.none() | st.integers(-1, 1),
        st.sampled_from([None, "", "Z", "a", "é"]),
    ),
    max_size=30,
)


def get_max_row_per_key(input_rows):
    sorted_rows = sorted(
        input_rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return list({row[0]: row for row in sorted_rows}.values())


@given(rows)
def test_keeps_max_row_per_key_regardless_of_selected_columns(spark, input_rows):
    df = make_df(spark, SCHEMA, input_rows).repartition(3)
    assert listed(survivors(df, ["k"], ["a", "b"])) == get_max_row_per_key(input_rows)
    assert listed(survivors(df, ["k"], ["a", "b"], ["b"])) == [
        (k, b) for k, _, b in get_max_row_per_key(input_rows)
    ]


@given(rows)
def test_marks_all_but_one_row_per_key_as_duplicates(spark, input_rows):
    indexed_df = make_df(
        spark,
        f"{SCHEMA}, id int",
        [(*row, row_id) for row_id, row in enumerate(input_rows)],
    )
    marked_df = mark_duplicates(indexed_df, ["k"], ["a", "b"], "id")
    assert marked_df.count() == len(input_rows)
    assert listed(
        marked_df.filter("NOT is_duplicate"), "k", "a", "b"
    ) == get_max_row_per_key(input_rows)
