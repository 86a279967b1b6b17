"""MLlib random forests for dense features."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.vectors import get_feature_dimension
from tablewright.ml.classifiers import Untrained
from tablewright.runtime.frames import cached
from tablewright.runtime.sizing import num_blocks_for, deterministic_num_blocks
from tablewright.runtime.storage import get_checkpoint_dir

# Minimum work that justifies a task's overhead, measured as rows times trees trained concurrently.
MIN_TREE_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
MAX_VALUES_PER_TASK = 32_000_000
MLLIB_COLUMNS = {"featuresCol": "_vector", "predictionCol": "_prediction"}


@dataclass(frozen=True)
class MLlibPredictor:
    """MLlib model wrapper that outputs the probability of label 1 if available, else the prediction."""

    model: Model

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Return `df` with predictions added in the `output` column."""
        scored = self.model.transform(df.withColumn("_vector", _as_vector()))
        prediction = F.col("_prediction")
        if "_probability" in scored.columns:
            prediction = F.coalesce(
                F.get(vector_to_array(F.col("_probability")), 1), F.lit(0.0)
            )
        temp_columns = set(scored.columns) - set(df.columns)
        return scored.withColumn(output, prediction).drop(*temp_columns)


def forest_classifier(
    num_trees: int = 100, max_depth: int = 8, seed: int = 42, **params
) -> Estimator:
    """Create a random forest classifier using Gini impurity and bootstrap sampling."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        probabilityCol="_probability",
        rawPredictionCol="_votes",
        **MLLIB_COLUMNS,
        **params,
    )


def fit_mllib(estimator: Estimator, examples: DataFrame) -> MLlibPredictor | Untrained:
    """Fit an estimator that uses `MLLIB_COLUMNS`.

    Bootstrap sampling depends on partitioning and row order, so rows are first repartitioned and
    sorted by id. This makes the model independent of the input file layout and of task retries.
    """
    get_checkpoint_dir(examples.sparkSession)
    num_rows = examples.count()
    if not num_rows:
        return Untrained()
    concurrent_trees = estimator.getNumTrees() if estimator.hasParam("numTrees") else 1
    max_rows = min(
        MAX_ROWS_PER_TASK,
        MAX_VALUES_PER_TASK // max(get_feature_dimension(examples), 1),
    )
    num_partitions = deterministic_num_blocks(
        num_rows, num_blocks_for(MIN_TREE_ROWS_PER_TASK, concurrent_trees), max_rows
    )
    train_df = (
        examples.repartition(num_partitions, "id")
        .sortWithinPartitions("id")
        .select(_as_vector().alias("_vector"), "label")
    )
    with cached(train_df):
        return MLlibPredictor(estimator.fit(train_df))


def _as_vector() -> Column:
    """Convert `features` to an MLlib vector. MLlib needs at least one feature, so [] becomes [0]."""
    return array_to_vector(F.expr("IF(size(features) > 0, features, array(0D))"))
