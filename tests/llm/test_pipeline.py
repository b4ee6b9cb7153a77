from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starmill.llm import queries
from starmill.llm.frames import settle
from starmill.llm.html_text import extract_main_text
from starmill.llm.line_dedup import remove_repeated_lines
from starmill.llm.repetition import judge_repetition
from starmill.llm.segments import get_tokenizer_path
from starmill.llm.sentence_pieces import decode_ids, encode_texts
from starmill.llm.substring_dedup import remove_repeated_passages
from starmill.llm.url_filter import classify_urls
from tests.llm.support import EDGE_CASE_TEXTS, random_words, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
MODEL_PATH = get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
CONFLICTING_COLUMNS = (
    "_work0 _WORK1 doc variant row count kept n_words fingerprint component_id runs repeats ids "
    "removed_runs n_removed_lines n_removed_words pool start host rule soft_terms a.b"
).split()


def make_edge_case_documents(spark):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    valid_row = (50, " ".join(random_words(1, 80)), "en", "web", 5)
    rows += [
        valid_row,
        valid_row,
        (None, " ".join(random_words(2, 80)), None, None, None),
        (None,) * 5,
    ]
    return table(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    lines = [" ".join(random_words(seed, 12)) for seed in range(6)]
    story = " ".join(random_words(10, 40))
    passage = " ".join(random_words(11, 60))
    texts = {
        1: "too short",
        2: "\n".join(lines[:3] * 2),
        3: "\n".join(lines[:4]),
        4: "\n".join([*lines[:3], lines[4]]),
        5: "\n".join(lines[1:4]),
        6: story,
        7: story.replace("a", "A"),
        8: passage,
        9: f"{lines[5]} {passage}",
    }
    docs_df = table(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        SCHEMA,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_stage = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs_df = settle(apply(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [
        [3, 4, 5, 6, 7, 8, 9],
        [3, 4, 6, 7, 8, 9],
        [3, 4, 6, 8, 9],
        [3, 4, 6, 8, 9],
    ]
    expected_texts = {3: texts[3], 4: lines[4], 6: story, 8: passage, 9: lines[5]}
    assert sorted(docs_df.collect()) == [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in expected_texts.items()
    ]

    expected_pieces = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).collect()
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        expected_pieces
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[:-1])
def test_filter_stages_preserve_valid_rows_and_schema(spark, name, apply):
    docs_df = make_edge_case_documents(spark)
    result_df = apply(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert (
        result_df.filter("doc_id = 50").collect()
        == docs_df.filter("doc_id = 50").collect()
    )


def test_packing_treats_each_row_as_a_document(spark):
    docs_df = make_edge_case_documents(spark)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert pieces_df.filter("start = 0").count() == docs_df.count()


def test_empty_input_produces_no_pieces(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (judge_repetition, {"kept", "n_words"}),
        (remove_repeated_lines, {"removed_runs", "n_removed_lines"}),
        (remove_repeated_passages, {"n_removed_words"}),
        (lambda df: classify_urls(df, url_col="text"), {"host", "rule", "soft_terms"}),
        (lambda df: extract_main_text(df, html_col="text"), set()),
        (lambda df: decode_ids(encode_texts(df, MODEL_PATH), MODEL_PATH), {"ids"}),
    ],
)
def test_operators_overwrite_only_output_columns_and_preserve_row_count(
    spark, operator, replaced
):
    docs_df = make_edge_case_documents(spark)
    rows = operator(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert {
        name for row in rows for name in CONFLICTING_COLUMNS if row[name] != "own"
    } == replaced
    assert operator(table(spark, [], SCHEMA)).collect() == []
