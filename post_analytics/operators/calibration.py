"""Turning a model's probabilities into the shares that really occur."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Calibration:
    """Held-out scores with ``calibrated`` beside ``probability``, each model's held-out errors, and the fitted functions."""

    scores: DataFrame
    errors: DataFrame
    functions: dict[str, IsotonicRegressionModel]


def latest_scores(scores: DataFrame) -> DataFrame:
    """The latest score of each post and model, once."""
    newest = Window.partitionBy("post_id", "model_id").orderBy(F.desc("scored_at"), "probability", "label")
    return scores.withColumn("k", F.row_number().over(newest)).where("k = 1").drop("k")


def calibrate(scores: DataFrame, held_out_hours: int = 168) -> Calibration:
    """Fit each model's calibration to its earlier scores and correct those of the latest ``held_out_hours``.

    The calibration is the non-decreasing function of the probability that is closest to the labels,
    straight between fitted probabilities and constant beyond them; null for a model without earlier scores.
    Scores are summed up by probability before fitting. There is one fit for each model id.
    """
    end = scores.agg((F.max("scored_at") - F.expr(f"INTERVAL {int(held_out_hours)} HOURS")).alias("held_out_from"))
    latest = latest_scores(scores).crossJoin(F.broadcast(end))  # one row
    held = latest.where("scored_at > held_out_from").select("post_id", "model_id", "label", "probability")
    earlier = latest.where("scored_at <= held_out_from").groupBy("model_id", "probability")
    points = earlier.agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("n")).checkpoint()
    fitting = IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="n", predictionCol="calibrated")
    names = [row["model_id"] for row in points.select("model_id").distinct().collect()]
    functions = {name: fitting.fit(points.where(F.col("model_id") == name)) for name in sorted(names)}
    parts = [held.where(~F.col("model_id").isin(names)).withColumn("calibrated", F.lit(None).cast("double"))]
    parts += [f.transform(held.where(F.col("model_id") == name)) for name, f in functions.items()]
    corrected = parts[0]
    for part in parts[1:]:
        corrected = corrected.unionByName(part)
    error = {c: F.avg(F.pow(F.col(c) - F.col("label"), 2)) for c in ("probability", "calibrated")}
    errors = corrected.groupBy("model_id").agg(error["probability"].alias("before"), error["calibrated"].alias("after"))
    return Calibration(corrected, errors, functions)
