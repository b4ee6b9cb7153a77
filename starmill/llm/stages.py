"""Pipeline stages that transform a raw `documents` table into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns. Nulls, ties and duplicate rows are handled as documented by the
underlying operator, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from starmill.llm.line_dedup import remove_all_repeated_lines
from starmill.llm.packing import pack_documents
from starmill.llm.repetition import drop_repetitive
from starmill.llm.segments import get_tokenizer_path
from starmill.llm.simhash import drop_near_duplicates
from starmill.llm.substring_dedup import remove_repeated_passages
from starmill.llm.words import WORD_PATTERN

TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short or repetitive."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank."""
    return _apply_text_removal(docs, remove_all_repeated_lines, "n_removed_lines")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest-id document in each SimHash group, linked by Hamming distance <= 2."""
    return drop_near_duplicates(docs, max_distance=2, shingle_words=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, and drop documents this leaves blank."""
    return _apply_text_removal(docs, remove_repeated_passages, "n_removed_words")


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of at most 2,048 tokens."""
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), END_ID)


def _apply_text_removal(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], removed_count_col: str
) -> DataFrame:
    """Apply `operator` to `text`, update `n_chars` on changed rows and drop those left blank."""
    metadata = struct("*").withField("text", lit(""))
    cleaned_df = operator(docs.select("doc_id", "text", metadata.alias("row")))
    is_unchanged = col(removed_count_col) == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        row = row.withField("n_chars", n_chars)
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(row.alias("row")).select("row.*")
