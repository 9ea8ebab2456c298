"""Boosted regression trees pooled over all tickers (Spark MLlib), and the
split-count importance of their features.

Rows are the nine-feature bars with the close five bars ahead as target,
split 80/20 per ticker by position and min-max scaled per ticker on its
training rows.  One model is trained on every ticker's training rows at once;
MLlib distributes the tree building over the cluster.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantpanel.operators import features as feat
from quantpanel.plans.panel import load_clean_bars
from quantpanel.plans.stored import table_state
from quantpanel.session import ensure_checkpoint_dir, run_dir

FEATURES = feat.FEATURES9


def tree_rows(clean: DataFrame, horizon: int = 5) -> DataFrame:
    """Scaled features, unscaled target and split for every complete bar."""
    return scaled_rows(clean, F.lead("close", horizon).over(feat.by_code()), "target")


def scaled_rows(clean: DataFrame, outcome: Column, name: str) -> DataFrame:
    """code, date, split, the ``outcome`` and nine scaled features of every bar that has them all.

    Bars are split 80/20 per code and scaled by the code's train rows, all in
    windows over one shuffle.  A code without train rows has null features.
    """
    rows = feat.complete_rows(feat.with_moving_averages(clean).withColumn(name, outcome), [*FEATURES, name])
    rows = feat.with_split(rows)
    train = Window.partitionBy("code")
    bounds = lambda of, c: of(F.when(F.col("split") == "train", F.col(c))).over(train)
    scaled = {c: F.when(bounds(F.max, c) == bounds(F.min, c), 0.0).otherwise(
        (F.col(c) - bounds(F.min, c)) / (bounds(F.max, c) - bounds(F.min, c))) for c in FEATURES}
    return rows.select("code", "date", "split", name, *[x.alias(c) for c, x in scaled.items()])


#: Most training rows of one partition; with nine features these take about 200 MB.
PARTITION_ROWS = 1_000_000


def fit_boosted(rows: DataFrame, max_depth: int = 5, step_size: float = 0.1, max_iter: int = 100,
                seed: int = 7) -> GBTRegressionModel:
    """Train on every code's train rows.

    The assembled training set is checkpointed, as each of the ``max_iter``
    rounds scans it.  It is spread over one partition per core, which keeps the
    cost of a round low, and over more where a partition would exceed
    ``PARTITION_ROWS``.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    train = rows.where(F.col("split") == "train")
    n = max(spark.sparkContext.defaultParallelism, train.count() // PARTITION_ROWS)
    assembled = (VectorAssembler(inputCols=FEATURES, outputCol="fv").transform(train)
                 .select("fv", "target").repartition(n).checkpoint(eager=True))
    gbt = GBTRegressor(featuresCol="fv", labelCol="target", maxDepth=max_depth, stepSize=step_size,
                       maxIter=max_iter, lossType="squared", seed=seed)
    return gbt.fit(assembled)


def predict_boosted(model: GBTRegressionModel, rows: DataFrame) -> DataFrame:
    """Predictions for every test row; features that a code without train rows lacks count as unknown."""
    test = VectorAssembler(inputCols=FEATURES, outputCol="fv", handleInvalid="keep").transform(rows.where(F.col("split") == "test"))
    return model.transform(test).select("code", "date", F.col("target").alias("actual"),
                                        F.col("prediction").alias("predicted"))


def boosted_regression(spark: SparkSession, clean: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train the pooled model, save it, and predict every test row."""
    rows = tree_rows(clean)
    model = fit_boosted(rows)
    model.write().overwrite().save(model_path or os.path.join(run_dir(spark, "boosted_regression"), "model"))
    return predict_boosted(model, rows)


def split_counts(spark: SparkSession, model_path: str, features=FEATURES) -> DataFrame:
    """Number of splits that use each feature, read from the saved model's node table.

    Leaves carry feature index -1 and are left out.  Features never used get 0.
    """
    nodes = spark.read.parquet(os.path.join(model_path, "data"))
    used = (nodes.where(F.col("nodeData.split.featureIndex") >= 0)
            .groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(F.count(F.lit(1)).alias("n_splits")))
    names = spark.createDataFrame(list(enumerate(features)), "idx int, feature string")
    counted = names.join(used, "idx", "left").select("feature", F.coalesce("n_splits", F.lit(0)).alias("n_splits"))
    w = F.row_number().over(Window.orderBy(F.desc("n_splits"), "feature"))
    return counted.withColumn("rank", w.cast("int")).select("rank", "feature", "n_splits")


_MODELS: dict = {}


def trained_model(spark: SparkSession, base_dir: str) -> tuple[GBTRegressionModel, str, DataFrame]:
    """The pooled model over ``base_dir``, trained and saved once per state of its prices: (model, path, rows)."""
    key = (spark.sparkContext.applicationId, table_state(spark, f"{base_dir}/prices.parquet"))
    if key not in _MODELS:
        rows = tree_rows(load_clean_bars(spark, base_dir)).checkpoint(eager=True)
        model = fit_boosted(rows)
        path = os.path.join(run_dir(spark, "boosted_regression"), "model")
        model.write().overwrite().save(path)
        _MODELS[key] = (model, path, rows)
    return _MODELS[key]


def run_boosted_regression(spark, base_dir):
    model, _, rows = trained_model(spark, base_dir)
    return predict_boosted(model, rows)


def run_feature_importance(spark, base_dir):
    _, path, _ = trained_model(spark, base_dir)
    return split_counts(spark, path)
