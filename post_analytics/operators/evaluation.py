"""Evaluating predictions: right and wrong rows, counts and accuracy.

A row is correct when ``prediction`` equals ``label`` (null-safe), so the
correct and incorrect rows always partition the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_correct(label: str = "label", prediction: str = "prediction") -> Column:
    """True where the prediction equals the label (null-safe)."""
    return F.col(label).eqNullSafe(F.col(prediction))


def correct_rows(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows the model got right, all columns unchanged."""
    return scored.where(is_correct(label, prediction))


def incorrect_rows(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows the model got wrong, all columns unchanged."""
    return scored.where(~is_correct(label, prediction))


def outcome_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One pass: all, correct and incorrect rows."""
    hit = is_correct(label, prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(hit).alias("n_correct"),
        F.count_if(~hit).alias("n_incorrect"),
    )


def accuracy(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    with_correct: bool = False,
) -> DataFrame:
    """``n``, accuracy and error (1 - accuracy), overall or per ``by`` group.

    Accuracy is null for an empty input rather than NaN.
    """
    hit = is_correct(label, prediction)
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_correct:
        aggs.append(F.count_if(hit).alias("n_correct"))
    aggs.append(F.avg(hit.cast("double")).alias("accuracy"))
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return grouped.withColumn("error", F.lit(1.0) - F.col("accuracy"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """The latest score of each post by each model, once."""
    latest = F.max(F.struct("scored_at", "label", "prediction", "probability"))
    return scores.groupBy("post_id", "model_id").agg(latest.alias("last")).select("post_id", "model_id", "last.*")


def confusion_and_auc(scored: DataFrame, by: list[str]) -> DataFrame:
    """Confusion counts, precision, recall and the exact area under the ROC curve per group.

    The area is the share of pairs of a positive and a negative row in which the positive
    one has the higher probability; equal ones count half. Rows are dealt out by ranges of
    probability and each range counts its own pairs, so a large group is never in one task.
    Ratios over nothing are null.
    """
    positive, predicted = F.col("label") == 1.0, F.col("prediction") == 1.0
    outcomes = {"tp": positive & predicted, "fp": ~positive & predicted, "fn": positive & ~predicted, "tn": ~positive & ~predicted}
    counted = scored.groupBy(*by, "probability").agg(*(F.count_if(is_met).alias(name) for name, is_met in outcomes.items()))
    # Stored, since the ranges of a recomputed shuffle may differ.
    dealt = counted.repartitionByRange(*by, "probability").withColumn("range", F.spark_partition_id()).checkpoint()

    high, low = (F.col("tp") + F.col("fn")).cast("double"), (F.col("fp") + F.col("tn")).cast("double")
    lower = Window.partitionBy(*by, "range").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    won = high * (F.coalesce(F.sum(low).over(lower), F.lit(0.0)) + low / 2)
    ranges = dealt.withColumn("won", won).groupBy(*by, "range").agg(F.sum("won").alias("won"), *(F.sum(c).alias(c) for c in outcomes))
    earlier = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("won") + high * F.coalesce(F.sum(low).over(earlier), F.lit(0.0))
    totals = ranges.withColumn("won", won).groupBy(*by).agg(F.sum("won").alias("won"), *(F.sum(c).alias(c) for c in outcomes))
    return totals.select(
        *by,
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
        *outcomes,
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall"),
        F.try_divide("won", high * low).alias("auc"),
    )
