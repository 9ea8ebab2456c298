"""One direction classifier over all tickers, and how well it does.

The model says how likely the close five bars later is higher.  It is trained
on the train rows of all codes together, so short series are scored too.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.operators import features as feat
from quantpanel.operators.metrics import direction_metrics
from quantpanel.plans.panel import load_clean_bars
from quantpanel.plans.stored import stored
from quantpanel.plans.trees import FEATURES, scaled_rows
from quantpanel.session import ensure_checkpoint_dir, run_dir

THRESHOLDS = (0.4, 0.5, 0.6)


def direction_rows(clean: DataFrame, horizon: int = 5) -> DataFrame:
    """Scaled features, split and label of every complete bar whose later close is known."""
    later = F.lead("close", horizon).over(feat.by_code())
    return scaled_rows(clean, (later > F.col("close")).cast("int"), "label").fillna(0.0, FEATURES)


def pooled_direction(clean: DataFrame, model_path: str) -> DataFrame:
    """code, date, label and score of every test row; the fitted model is saved.

    Without any train row there is no model and the result is empty.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="fv").transform(direction_rows(clean)).select(
        "code", "date", "split", "label", "fv").checkpoint(eager=True)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    if train.isEmpty():
        return test.select("code", "date", "label", F.lit(0.0).alias("score")).limit(0)
    model = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=50, regParam=0.001).fit(train)
    model.write().overwrite().save(model_path)
    return model.transform(test).select("code", "date", "label", vector_to_array("probability")[1].alias("score"))


def direction_report(scores: DataFrame, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Confusion counts and ratios at each threshold, per code and over all rows (scope 'all', code '')."""
    scopes = F.array(F.struct(F.lit("code").alias("scope"), F.col("code").alias("code")),
                     F.struct(F.lit("all").alias("scope"), F.lit("").alias("code")))
    rows = scores.select("label", "score", F.inline(scopes)).withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
    return direction_metrics(rows, threshold=F.col("threshold"), by=("scope", "code", "threshold"))


def run_pooled_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each test bar's close is higher five bars later."""
    return stored(spark, base_dir, "pooled_direction", lambda: pooled_direction(
        load_clean_bars(spark, base_dir), f"{run_dir(spark, 'pooled_direction')}/model"))


def run_pooled_direction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return direction_report(run_pooled_direction(spark, base_dir))
