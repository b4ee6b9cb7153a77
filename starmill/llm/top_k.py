"""Exact top-k maximum inner product search over integer vectors, bucketed by norm.

The method follows Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product"
(2015). Vectors are sorted by norm and split into equal-sized shards regardless of skew, and queries
are split into blocks. Searching the shard with the largest norms gives each query a score
threshold. The query is then routed only to shards whose norms are large enough to reach that
threshold. Each task searches one query block against one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from starmill.llm.frames import settle
from starmill.llm.workers import ship_library
from starmill.operators.numbering import assign_keys

# The inner product of two vectors within this norm fits in 64 bits.
MAX_NORM = 3e9
# Above this local cosine threshold, checking a few coordinates prunes most of a bucket.
COORDINATE_THRESHOLD = 0.8
FOCUS_COORDINATES = 4
# Bounds are computed in floating point and widened by this much; scores are exact.
_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 128
_MAX_NORM_SAMPLES = 1024
_NO_SCORE, _NO_ID = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class SearchLayout:
    """Number of rows per vector shard, per bucket within a shard, and per query block."""

    shard_rows: int = 16_384
    bucket_rows: int = 2048
    block_rows: int = 4096


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own: bool = False,
    layout: SearchLayout = SearchLayout(),
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` top vectors per query.

    Both inputs have an integer id and an integer array column. Ties go to the smaller id. With
    `skip_own`, the vector with the query's own id is excluded. Vectors with fewer dimensions are
    zero-padded. A row is ignored if its id, its vector or any component is null, or if its norm
    exceeds `MAX_NORM`. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(vectors.sparkSession)
    valid_vectors = settle(_prepare_vectors(vectors, id_col, vector_col))
    shards = assign_keys(valid_vectors, "place", after=-1, order=[desc("length"), "id"])
    shards = shards.withColumn("shard", expr(f"place div {layout.shard_rows}"))
    blocks = assign_keys(
        _prepare_vectors(queries, id_col, vector_col), "place", after=-1
    )
    blocks = blocks.withColumn("block", expr(f"place div {layout.block_rows}"))
    last_block = max(blocks.count() - 1, 0) // layout.block_rows

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, skip_own, layout.bucket_rows)

    def search(routed_queries: DataFrame, target_shards: DataFrame) -> DataFrame:
        left = routed_queries.select(
            "block", "shard", "id", "vector", "bar_score", "bar_id"
        )
        right = target_shards.selectExpr(
            f"explode(sequence(0L, {last_block}L)) AS block",
            "shard",
            "id",
            "vector",
            "place",
        )
        tiles = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
        return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")

    default_thresholds = {"bar_score": lit(_NO_SCORE), "bar_id": lit(_NO_ID)}
    first_shard_queries = blocks.withColumns(
        {"shard": lit(0).cast("long"), **default_thresholds}
    )
    initial_results = settle(
        _select_top_k(search(first_shard_queries, shards.filter("shard = 0")), k)
    )

    thresholds = initial_results.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar_score", "vec_id AS bar_id"
    )
    queries_with_thresholds = blocks.join(thresholds, "id", "left").withColumns(
        {name: coalesce(name, default) for name, default in default_thresholds.items()}
    )
    remaining_results = search(
        _route_to_remaining_shards(queries_with_thresholds, shards, layout.shard_rows),
        shards.filter("shard > 0"),
    )
    return _select_top_k(initial_results.drop("rank").unionByName(remaining_results), k)


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    return (
        vectors.filter(col("id").isNotNull() & (norm <= MAX_NORM))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _route_to_remaining_shards(
    queries: DataFrame, shards: DataFrame, shard_rows: int
) -> DataFrame:
    """Pair each query with every `shard` after the first that could reach its score threshold.

    The maximum norm is collected for at most `_MAX_NORM_SAMPLES` evenly spaced shards.
    """
    shard_count = math.ceil(shards.count() / shard_rows)
    stride = max(1, math.ceil(shard_count / _MAX_NORM_SAMPLES))
    sampled_rows = (
        shards.filter(col("place") % (stride * shard_rows) == 0)
        .select("length")
        .collect()
    )
    max_norms = lit([row.length * (1 + _TOLERANCE) for row in sampled_rows]).cast(
        "array<double>"
    )
    eligible_count = F.size(
        F.filter(max_norms, lambda norm: norm * col("length") >= col("bar_score"))
    )
    last_shard = least(eligible_count.cast("long") * stride, lit(shard_count)) - 1
    return queries.withColumn(
        "shard", explode(when(last_shard > 0, sequence(lit(1), last_shard)))
    )


class _VectorMatrix:
    """A table of vectors as a dense matrix, with their ids, norms and unit vectors."""

    def __init__(self, table: pa.Table, width: int) -> None:
        vectors = table["vector"].combine_chunks()
        self.ids = table["id"].to_numpy()
        self.values = np.zeros((len(vectors), width))
        has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
        self.values[has_value] = vectors.flatten().to_numpy()
        self.lengths = np.linalg.norm(self.values, axis=1)
        self.directions = self.values / np.maximum(self.lengths, 1)[:, None]


class _TopKResults:
    """The running top `k` results per query, and the threshold a new result must beat."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        self.bar_scores = queries["bar_score"].to_numpy().copy()
        self._bar_ids = queries["bar_id"].to_numpy().copy()
        self._k = k
        self._entries = [np.empty((3, 0), np.int64)]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        thresholds = self.bar_scores[query_indices, None]
        is_candidate = (scores > thresholds) | (
            (scores == thresholds) & (ids < self._bar_ids[query_indices, None])
        )
        is_candidate &= scores > _NO_SCORE
        if np.count_nonzero(is_candidate) > 4 * self._k * len(query_indices):
            is_candidate &= (
                scores >= np.partition(scores, -self._k, axis=1)[:, [-self._k]]
            )
        rows, columns = np.nonzero(is_candidate)
        entries = np.array([query_indices[rows], ids[columns], scores[rows, columns]])
        self._entries.append(self._best(entries)[0])

    def raise_bars(self) -> np.ndarray:
        """Update the thresholds and return the top `k` as three rows: query index, id and score."""
        top_entries, ranks = self._best(np.hstack(self._entries))
        query_indices, ids, scores = top_entries[:, ranks == self._k - 1]
        self.bar_scores[query_indices], self._bar_ids[query_indices] = scores, ids
        self._entries = [top_entries]
        return top_entries

    def _best(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        return entries[:, ranks < self._k], ranks[ranks < self._k]


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own: bool, bucket_rows: int
) -> pa.Table:
    sizes = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_block, shard)
    )
    width = max(size or 1 for size in sizes)
    queries = _VectorMatrix(query_block, width)
    top_k = _TopKResults(query_block, k)
    shard = shard.sort_by("place")
    for start in range(0, len(shard), bucket_rows):
        bucket = _VectorMatrix(shard.slice(start, bucket_rows), width)
        for rows, columns in _generate_candidates(queries, bucket, top_k.bar_scores):
            # float64 multiplication is fastest, and is exact while no partial sum exceeds 2**53.
            score_bound = queries.lengths[rows].max() * bucket.lengths.max()
            dtype = np.float64 if score_bound < 2**52 else np.int64
            products = (
                queries.values[rows].astype(dtype)
                @ bucket.values[columns].astype(dtype).T
            )
            scores = products.astype(np.int64)
            if skip_own:
                scores[queries.ids[rows, None] == bucket.ids[columns]] = _NO_SCORE
            top_k.offer(rows, bucket.ids[columns], scores)
        top_k.raise_bars()
    rows, ids, scores = top_k.raise_bars()
    return pa.table({"query_id": queries.ids[rows], "vec_id": ids, "score": scores})


def _generate_candidates(
    queries: _VectorMatrix, bucket: _VectorMatrix, score_thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of each query batch and of the vectors any of its queries could match.

    A query's local threshold is the cosine that the bucket's largest-norm vector needs to reach the
    query's score threshold. Above 1, the bucket is skipped. High local thresholds use coordinate
    pruning and low ones use norm pruning.
    """
    max_norm = bucket.lengths.max()
    local_thresholds = (
        score_thresholds / np.maximum(queries.lengths * max_norm, 1) - _TOLERANCE
    )
    order = np.argsort(local_thresholds)
    low, high = np.searchsorted(
        local_thresholds[order], [COORDINATE_THRESHOLD, 1], "right"
    )
    for start in range(0, low, _QUERY_BATCH_SIZE):
        rows = order[start : min(start + _QUERY_BATCH_SIZE, low)]
        yield rows, np.flatnonzero(
            bucket.lengths >= local_thresholds[rows[0]] * max_norm
        )
    for start in range(low, high, _QUERY_BATCH_SIZE):
        rows = order[start : min(start + _QUERY_BATCH_SIZE, high)]
        feasible = _coordinate_pruning_mask(
            queries.directions[rows], bucket.directions, local_thresholds[rows]
        )
        yield rows, np.flatnonzero(feasible.any(axis=0))


def _coordinate_pruning_mask(
    queries: np.ndarray, vectors: np.ndarray, cosine_thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the unit vectors that could still reach each query's cosine threshold.

    Only the query's largest coordinates are checked. The angle between two vectors is at least the
    difference between their angles to any axis.
    """
    feasible = np.ones((len(queries), len(vectors)), bool)
    max_angles = np.arccos(cosine_thresholds)
    for axes in np.argsort(-np.abs(queries), axis=1)[:, :FOCUS_COORDINATES].T:
        angles = np.arccos(np.clip(queries[np.arange(len(queries)), axes], -1, 1))
        lower_bounds = np.cos(np.minimum(angles + max_angles, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(angles - max_angles, 0)) + _TOLERANCE
        coordinates = vectors.T[axes]
        feasible &= (coordinates >= lower_bounds[:, None]) & (
            coordinates <= upper_bounds[:, None]
        )
    return feasible
