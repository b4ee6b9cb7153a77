"""Logistic regression scoring, with a fallback for empty or single-class training data."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmill.runtime.staging import new_staging_path, stage


def with_probability(
    df: DataFrame, train_df: DataFrame, featurizer: Transformer, output_col: str
) -> DataFrame:
    """Fit a model on `train_df` and add the positive-class probability to `df` as `output_col`.

    Training rows have a boolean `outcome` and a `weight`, the number of observations in the row.
    If either class is missing, no model can be fitted and all rows get the smoothed positive rate.
    """
    train_df = stage(train_df.withColumn("label", col("outcome").cast("double")))
    total_weight, positive_weight = train_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if positive_weight in (0, total_weight):
        return df.withColumn(
            output_col, lit((positive_weight + 1) / (total_weight + 2))
        )

    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = estimator.fit(featurizer.transform(train_df))

    # Save and reload: a newly fitted model references its session, which is not always
    # serializable for executors.
    model_path = new_staging_path(df.sparkSession, "model")
    model.save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(
        featurizer.transform(df)
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
