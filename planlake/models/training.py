"""Shared training utilities: reproducible weighted samples and a categorical classifier."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from planlake.session import materialize_with_metrics

log = logging.getLogger(__name__)

SAMPLES_PER_TASK = 10_000

# Feature hashing bounds the model size regardless of cardinality and handles unseen categories.
NUM_HASHED_FEATURES = 2_048
MAX_ITERATIONS = 30
# Regularisation strength as an equivalent number of examples, so it weakens as the data grows.
PRIOR_EXAMPLES = 5


@dataclass(frozen=True)
class WeightedSamples:
    """Distinct training rows, each with its occurrence count in the ``weight`` column."""

    rows: DataFrame
    n_cases: int
    n_examples: int


def build_weighted_samples(
    examples: DataFrame, columns: Sequence[str]
) -> WeightedSamples:
    """Deduplicate examples into weighted samples so the solver only processes distinct rows.

    Samples are partitioned and sorted by value, so seeded runs are reproducible regardless of the
    input partitioning.
    """
    weighted = examples.groupBy(*columns).agg(count("*").alias("weight"))
    samples, (n_distinct, n_examples) = materialize_with_metrics(
        weighted, count("*"), F.sum("weight")
    )
    partitioned = samples.repartition(1 + n_distinct // SAMPLES_PER_TASK, *columns)
    return WeightedSamples(
        partitioned.sortWithinPartitions(*columns), n_distinct, n_examples
    )


def train_classifier(
    examples: DataFrame, feature_columns: Sequence[str], model_path: str
) -> PipelineModel | None:
    """Train a logistic regression to predict the numeric ``label`` from string features.

    Save the model to ``model_path`` and return the reloaded copy, or ``None`` if there are no
    training examples.
    """
    samples = build_weighted_samples(examples, ["label", *feature_columns])
    if samples.n_examples == 0:
        return None
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_EXAMPLES / samples.n_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = Pipeline(stages=[hasher, regression]).fit(samples.rows)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The regression stopped at its limit of %d iterations", MAX_ITERATIONS
        )
    model.save(model_path)
    return PipelineModel.load(model_path)
