"""Segment customers by k-means clustering of RFM scores instead of thresholding at the mean."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, lit

from starmill.runtime.staging import stage

_SCORES = ("recency", "frequency", "monetary")
_Z_SCORE_COLUMNS = [f"{score}_z" for score in _SCORES]

# If a fit leaves a cluster empty, retry with the next seed.
_SEEDS = range(1, 11)


def standardize_scores(scores: DataFrame) -> DataFrame:
    """Return the z-score of each RFM score after a signed log transform; 0 if it is constant."""
    log_scores = stage(
        scores.selectExpr(
            "customer_id", *(f"signum({s}) * log1p(abs({s})) AS {s}" for s in _SCORES)
        )
    )
    stats = log_scores.selectExpr(
        *(f"struct(avg({s}), stddev_pop({s}), min({s}) < max({s}))" for s in _SCORES)
    ).first()
    z_scores = (
        ((col(score_col) - mean) / stddev if has_variance else lit(0.0)).alias(z_col)
        for score_col, z_col, (mean, stddev, has_variance) in zip(
            _SCORES, _Z_SCORE_COLUMNS, stats
        )
    )
    return log_scores.select("customer_id", *z_scores)


def cluster_customers(scores: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each customer's z-scores and k-means `cluster`. Cluster 1 has the highest spend."""
    scaled = standardize_scores(scores)
    if scaled.isEmpty():
        return scaled.withColumn("cluster", lit(1))
    vectors = VectorAssembler(
        inputCols=_Z_SCORE_COLUMNS, outputCol="features"
    ).transform(scaled)
    predictions = _fit_kmeans(vectors, num_clusters).transform(vectors)

    spend_by_cluster = dict(
        predictions.groupBy("prediction").agg(avg("monetary_z")).collect()
    )
    ranked_clusters = sorted(spend_by_cluster, key=spend_by_cluster.get, reverse=True)
    cluster_rank = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return predictions.select(*scaled.columns, cluster_rank.alias("cluster"))


def _fit_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with `num_clusters` non-empty clusters, or one per distinct point if fewer."""
    expected_clusters = (
        vectors.select(*_Z_SCORE_COLUMNS).distinct().limit(num_clusters).count()
    )
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=5e-3).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"each of {len(_SEEDS)} starts left one of {expected_clusters} clusters empty"
    )
