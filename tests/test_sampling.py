import math

from pyspark.sql import functions as F

from post_analytics.operators import evaluation, sampling


def test_seeded_sample_repeats_across_partitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "id")
    a = {r.id for r in sampling.sample_seeded(df, 0.3, 1).collect()}
    b = {r.id for r in sampling.sample_seeded(df.repartition(7).orderBy(F.rand(3)), 0.3, 1).collect()}
    c = {r.id for r in sampling.sample_seeded(df, 0.3, 2).collect()}
    assert a == b and a != c
    assert abs(len(a) - 6000) <= 4 * math.sqrt(20000 * 0.3 * 0.7)


def test_split_is_disjoint_complete_and_independent_of_sample(spark):
    df = spark.range(20000)
    sided = sampling.with_side(df, (0.7, 0.3))
    counts = {r.side: r["count"] for r in sided.groupBy("side").count().collect()}
    assert sum(counts.values()) == 20000
    assert abs(counts["train"] - 14000) <= 4 * math.sqrt(20000 * 0.21)
    sample = sampling.sample_seeded(df, 0.3, 1)
    in_train = sampling.with_side(sample, (0.7, 0.3)).where("side = 'train'").count()
    assert abs(in_train / sample.count() - 0.7) < 0.05


def test_unseeded_sample_is_a_sub_multiset(spark):
    df = spark.range(1000).union(spark.range(1000))
    got = sampling.sample_random(df, 0.1).groupBy("id").count().where("count > 2").count()
    assert got == 0


def test_correct_and_incorrect_partition_the_rows(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (0.0, 1.0), (None, 1.0), (None, None), (0.0, 0.0)], "label double, prediction double"
    )
    right, wrong = evaluation.correct_rows(df).count(), evaluation.incorrect_rows(df).count()
    assert right + wrong == 5
    row = evaluation.outcome_counts(df).first()
    assert (row.n, row.n_correct, row.n_incorrect) == (5, 3, 2)
    empty = evaluation.accuracy(df.limit(0)).first()
    assert empty.n == 0 and empty.accuracy is None


def test_accuracy_equals_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = [(float(i % 2), float((i // 3) % 2)) for i in range(100)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = evaluation.accuracy(df).first().accuracy
    theirs = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    assert abs(ours - theirs) < 1e-12
