"""Filter raw documents, deduplicate them in three stages, and pack them into training sequences.

spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmill.llm import stages
from starmill.llm.frames import settle
from starmill.llm.queries import read_table
from starmill.runtime.session import build_session
from starmill.runtime.staging import staging_scope

STAGES = [
    ("quality_rules", stages.quality_rules),
    ("line_dedup", stages.line_dedup),
    ("simhash_near_dedup", stages.near_dedup),
    ("substring_dedup", stages.substring_dedup),
    ("packing", stages.packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each stage to the `documents` table in `sf_dir` and return the packed output.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor does not trigger recomputation of earlier stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = settle(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with staging_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
