"""Helpers for building small test DataFrames. All text here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "  Two\twords \r\n",
    "no\u00a0break and\u2003wide spaces\x1c are not\x85 separators",
    "É è ß İ 漢字 🙂 \x00 \ufffd ▁marked▁ <s> </s> <|endoftext|>",
    "a\x0bb\x0cc\rd #*$%&|<>",
    "same " * 300,
    "line of text\n" * 40,
    "x" * 5000,
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are very unlikely to repeat within a call or across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopé", k=6)) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
