"""Queries that run each operator on a full table, given a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from starmill.llm import stages
from starmill.llm.html_text import extract_main_text
from starmill.llm.line_dedup import remove_all_repeated_lines
from starmill.llm.quotations import build_dialogues, link_replies
from starmill.llm.repetition import RepetitionThresholds, judge_repetition
from starmill.llm.segments import get_tokenizer_path
from starmill.llm.sentence_pieces import round_trip
from starmill.llm.simhash import find_near_duplicate_groups
from starmill.llm.substring_dedup import remove_repeated_passages
from starmill.llm.top_k import find_top_inner_products
from starmill.llm.url_filter import UrlRule, classify_urls

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def query_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs of lines that occur earlier in the corpus from each document."""
    return remove_all_repeated_lines(_read_document_texts(spark, data_dir))


def query_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every 20th id, excluding self-matches.

    Components are floored to multiples of 1/64, so scores are exact. Non-finite ones become null.
    """
    scaled_sql = "64 * double(x)"
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        f"transform(embedding, x -> if(abs({scaled_sql}) < 1e18, floor({scaled_sql}), NULL)) AS vector",
    )
    return find_top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20, skip_own=True
    )


def query_sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return round_trip(
        _read_document_texts(spark, data_dir), get_tokenizer_path(SENTENCEPIECE_MODEL)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def query_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    return stages.packing(
        spark, _read_document_texts(spark, data_dir), data_dir
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_id",
    )


def query_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups_df = find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), max_distance=2, shingle_words=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def query_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule or terms."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def query_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier passage from each document."""
    return remove_repeated_passages(_read_document_texts(spark, data_dir))


def query_repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return judge_repetition(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *RepetitionThresholds().by_share,
    )


def query_chat_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation to ChatML dialogues in reply order, with quoted text removed."""
    return build_dialogues(link_replies(read_table(spark, data_dir, "conversations")))
