"""Random forests and boosted trees that Spark fits itself, as one saved pipeline from columns to probability.

Fitting reads a uniform, seeded sample of at most about MAX_FIT_ROWS clicks; scoring covers all rows,
in batch and in streams.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.models.fitting import MAX_FIT_ROWS, drawn

#: Candidate split values of one input; codes have many values, so more than Spark's default.
BINS = 256
#: Forest trees grow to this depth unless their nodes are pure.
FOREST_DEPTH = 12
#: Tasks of each pass over the sample. Resampling depends on how rows are dealt, so this is
#: fixed: the same seed then gives the same model.
FIT_TASKS = 8

#: Columns that a model adds to its rows, besides "probability".
_ADDED = ("features", "rawPrediction", "prediction")


def boosted_trees(label: str, rounds: int, learning_rate: float, seed: int = 0) -> GBTClassifier:
    """Depth-3 trees with logistic loss."""
    return GBTClassifier(labelCol=label, maxIter=rounds, stepSize=learning_rate, maxDepth=3, maxBins=BINS, seed=seed)


def random_forest(label: str, trees: int, seed: int = 0) -> RandomForestClassifier:
    """Trees on bootstrap samples; each split chooses among the square root of the number of inputs."""
    return RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=FOREST_DEPTH, maxBins=BINS,
                                  featureSubsetStrategy="sqrt", seed=seed)


def fit(rows: DataFrame, inputs: list[str], learner, key: str = "click_seq", fit_rows: int = MAX_FIT_ROWS) -> PipelineModel:
    """Fit a learner on a sample of the rows; missing inputs must have been filled."""
    sample = rows.where(drawn(rows, key, fit_rows)).select(key, *inputs, learner.getLabelCol()) \
        .repartition(FIT_TASKS, key).sortWithinPartitions(key).persist()
    try:
        return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), learner]).fit(sample)
    finally:
        sample.unpersist()


def with_probability(rows: DataFrame, model: PipelineModel, name: str = "probability") -> DataFrame:
    """Add the probability of a download."""
    return model.transform(rows).drop(*_ADDED).withColumn("probability", vector_to_array("probability")[1]) \
        .withColumnRenamed("probability", name)
