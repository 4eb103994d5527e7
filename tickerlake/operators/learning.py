"""Learning whether a bar closes up from its same-day headlines.

Examples are bars with at least one same-day article; their features are the
distinct words of every title, summary and provider of those articles,
hashed into a binary bag of words weighted by inverse document frequency,
and the model is a logistic regression - all Spark ML stages, trained and scored on the
cluster. Training uses bars before a cut-off time, testing the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.sources import sinks

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FEATURES = 1 << 16


def bar_examples(events: DataFrame, stock_analytics: DataFrame) -> DataFrame:
    """One row per bar with news: the distinct words of its articles and its label.

    Words are gathered as a set per bar (map-side partial aggregation), so a
    bar with very many articles contributes at most its vocabulary.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")),
                               F.coalesce("summary", F.lit("")),
                               F.coalesce("provider", F.lit(""))))
    words = events.where(F.col("title").isNotNull()).select(
        "ticker", "event_time", F.explode(F.split(text, r"[^\p{L}\p{N}]+")).alias("word"))
    # Split text has at least one part, so a bar stays when its articles have no word.
    per_bar = words.groupBy("ticker", "event_time").agg(
        F.collect_set(F.nullif("word", F.lit(""))).alias("words"))
    labels = stock_analytics.select(
        "ticker", "event_time",
        F.when(F.col("day_status") == "GAIN", 1.0).otherwise(0.0).alias("label"))
    return per_bar.join(labels, ["ticker", "event_time"])


def text_model() -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=FEATURES, binary=True),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_and_score(spark: SparkSession, examples: DataFrame, model_path: str,
                    cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Fit on bars before ``cutoff``, store the model, score both splits.

    Returns (split, examples, baseline_accuracy, accuracy); the baseline always
    predicts the majority label of the training split. Every pass of the training reads
    the examples, so they are stored first, at ``<model_path>-examples``.
    """
    examples = sinks.materialize(spark, examples, f"{model_path}-examples")
    split = F.when(F.col("event_time") < F.lit(cutoff), "train").otherwise("test")
    data = examples.withColumn("split", split)
    train = data.where(F.col("split") == "train")
    text_model().fit(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    majority = train.agg(F.avg("label")).first()[0]
    majority_label = 1.0 if majority is not None and majority >= 0.5 else 0.0
    scored = model.transform(data)
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("examples"),
                 F.avg((F.col("label") == majority_label).cast("double")).alias("baseline_accuracy"),
                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))
