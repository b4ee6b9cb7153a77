from __future__ import annotations

import random

import duckdb
import pytest

from starmill.llm import queries, stages, statements
from starmill.llm.line_dedup import remove_repeated_lines
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, table
from tests.support.comparison import assert_same_rows


def brute_force_line_dedup(texts, min_run):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed = set()
        for start in range(len(non_blank) - min_run + 1):
            indices, run = zip(*non_blank[start : start + min_run])
            if run in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield None if text is None else deduped_text, len(removed)


def test_removes_duplicate_runs_unless_shorter_than_min_run(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\n\n c\r\nd\ne\ny\na\nb", "a\nb\nc", "d\ne\nz"]
    rows = (
        remove_repeated_lines(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.text, row.removed_runs) for row in rows] == [
        (texts[0], []),
        ("x\ny\na\nb", [(2, 6)]),
        ("", [(1, 3)]),
        (texts[3], []),
    ]


@pytest.mark.parametrize(("min_run", "gram_lines"), [(1, 1), (3, 2), (3, 1), (5, 2)])
def test_winnowing_matches_brute_force(spark, min_run, gram_lines):
    rng = random.Random(min_run + gram_lines)
    lines = ["a", "b", "c", " c", "d e", "é", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)]
    texts += EDGE_CASE_TEXTS
    result_df = remove_repeated_lines(make_documents(spark, texts), min_run, gram_lines)
    actual = result_df.orderBy("doc_id").select("text", "n_removed_lines").collect()
    assert actual == list(brute_force_line_dedup(texts, min_run))


def test_query_and_stage_remove_one_and_two_line_duplicates(spark, tmp_path):
    texts = [
        "a\nb\nc",
        "x\n b\r\ny",
        "a\n\nb",
        "c",
        "z\n\nz\nw",
        "p\nc\n\na\nq",
        "a\n\nb\n\nc",
    ]
    expected = [texts[0], "x\ny", "", "", "z\n\nw", "p\n\nq", ""]
    docs_df = make_documents(spark, texts)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    query_df = queries.query_line_dedup(spark, str(tmp_path))
    assert [row.text for row in query_df.orderBy("doc_id").collect()] == expected
    stage_df = stages.line_dedup(spark, docs_df, str(tmp_path))
    assert sorted(stage_df.collect()) == [
        (doc_id, text) for doc_id, text in enumerate(expected) if text
    ]


def test_handles_null_and_duplicate_ids(spark):
    text = "a\nb\nc"
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "p\nq\nr")]
    result_df = remove_repeated_lines(table(spark, rows, "doc_id long, text string"))
    assert sorted(
        map(tuple, result_df.select("doc_id", "text").collect()), key=str
    ) == sorted([*rows[:3], (2, ""), (2, ""), rows[5]], key=str)


def test_handles_document_with_many_lines(spark):
    lines = [f"line {i}" for i in range(100_000)]
    edited = [f"new {i}" if i % 4 == 0 else line for i, line in enumerate(lines)]
    result_df = remove_repeated_lines(
        make_documents(spark, ["\n".join(lines), "\n".join(edited)])
    )
    assert result_df.filter("doc_id = 1").first().text == "\n".join(edited[::4])


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    actual = queries.query_line_dedup(spark, data_dir).toArrow()
    assert_same_rows(connection, actual, statements.LINE_DEDUP_SQL)
