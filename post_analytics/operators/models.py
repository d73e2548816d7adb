"""Has-media classifiers: pipelines, scoring in label terms, persistence and
explanation of fitted trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from post_analytics.operators import features as fx
from post_analytics.operators.word_vectors import WordVectorModel, WordVectors

INDEXED_LABEL = "indexedLabel"


def tree_pipeline(
    word_vectors: WordVectors | WordVectorModel | None = None,
    indexer: Transformer | None = None,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 1,
) -> Pipeline:
    """Tokens -> label index -> size-3 word vectors -> Gini decision tree.

    Pass fitted word vectors or a fitted indexer to reuse them unchanged.
    """
    tree = DecisionTreeClassifier(
        labelCol=INDEXED_LABEL,
        featuresCol="wordvecs",
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        seed=seed,
    )
    return Pipeline(
        stages=[
            fx.fill_text_stage(),
            fx.tokenizer_stage(),
            indexer or fx.label_indexer(),
            word_vectors or WordVectors(seed=seed),
            tree,
        ]
    )


def linear_pipeline(max_iter: int = 10, reg_param: float = 0.01, threshold: float = 0.5) -> Pipeline:
    """Tokens -> hashed term counts -> L2 logistic regression on the raw label."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        threshold=threshold,
        standardization=False,
    )
    return Pipeline(stages=[fx.fill_text_stage(), fx.tokenizer_stage(), fx.hashing_tf_stage(), lr])


def find_stage(model: PipelineModel, kind: type) -> Transformer | None:
    """The last stage of ``model`` of type ``kind``, found by type rather than position."""
    for stage in reversed(model.stages):
        if isinstance(stage, kind):
            return stage
    return None


def require_two_classes(model: PipelineModel) -> PipelineModel:
    """Fail when the fitted label index saw only one class."""
    indexer = find_stage(model, StringIndexerModel)
    if indexer is not None and len(indexer.labels) < 2:
        raise ValueError(f"training data holds one class only ({indexer.labels}); a classifier needs both")
    return model


def decoded(prediction: Column, labels: list[str]) -> Column:
    """Map an index-space prediction back to its label value."""
    out = None
    for i, label in enumerate(labels):
        value = F.lit(float(label))
        out = F.when(prediction == float(i), value) if out is None else out.when(prediction == float(i), value)
    return out


def score(model: PipelineModel, df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Apply ``model`` and return predictions as labels (1.0 / 0.0), whatever index the model used.

    No label column is needed. Works on batch and streaming DataFrames.
    """
    scored = model.transform(df)
    indexer = find_stage(model, StringIndexerModel)
    if indexer is not None:
        scored = scored.withColumn(prediction, decoded(F.col(prediction), list(indexer.labels)))
    return scored


def save_model(model: PipelineModel, path: str) -> str:
    """Save ``model`` to ``path``, replacing an earlier model there; returns the path."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str, require_tree: bool = False) -> PipelineModel:
    """Load a saved pipeline; with ``require_tree``, it must end in a decision tree."""
    model = PipelineModel.load(path)
    if require_tree and not isinstance(model.stages[-1], DecisionTreeClassificationModel):
        raise TypeError(f"model at {path} does not end in a decision tree classifier")
    return model


@dataclass
class TreeSummary:
    depth: int
    num_nodes: int
    rules: str


def tree_summary(model: PipelineModel) -> TreeSummary:
    """Depth, node count and rules of the model's decision tree."""
    tree = find_stage(model, DecisionTreeClassificationModel)
    if tree is None:
        raise TypeError("model has no decision tree stage")
    return TreeSummary(tree.depth, tree.numNodes, tree.toDebugString)


def tree_leaves(model: PipelineModel, training: DataFrame, label: str = "label") -> DataFrame:
    """Per leaf reached by the rows: ``leaf``, its predicted label, rows and correct rows."""
    tree = find_stage(model, DecisionTreeClassificationModel)
    if tree is None:
        raise TypeError("model has no decision tree stage")
    with_leaf = tree.copy().setLeafCol("leaf")
    stages = [with_leaf if s is tree else s for s in model.stages]
    scored = score(PipelineModel(stages=stages), training)
    return scored.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.max("prediction").alias("prediction"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == F.col("prediction")).alias("n_correct"),
    )
