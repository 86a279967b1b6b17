"""Survival classification queries on the passengers dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import metrics
from tablewright.ml.classifiers import fit_logistic
from tablewright.ml.preprocessing import fit_preprocessor
from tablewright.operators import sampling
from tablewright.plans.studies.workbench import Experiment, compare_classifiers
from tablewright.runtime.frames import cached
from tablewright.runtime.storage import create_temp_path
from tablewright.sources.parquet import read_table

NUMERIC = ("pclass", "age", "sibsp", "parch", "fare")
CATEGORICAL = ("sex", "embarked", "alone")


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return a deterministic train/test split of labelled passengers, stratified by survival."""
    labelled = (
        read_table(spark, data_dir, "passengers")
        .select("passenger_id", "survived")
        .dropna()
    )
    return sampling.stratified_split(
        labelled, "passenger_id", "survived", test_share, seed
    )


def fitted_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on labelled rows and return all passengers' features in long format."""
    passengers = read_table(spark, data_dir, "passengers")
    preprocessor = fit_preprocessor(
        passengers.dropna(subset="survived"), NUMERIC, CATEGORICAL
    )
    feature_names = F.lit(preprocessor.names).cast("array<string>")
    return (
        preprocessor.transform(passengers)
        .select("passenger_id", F.posexplode("features").alias("slot", "value"))
        .select(
            "passenger_id",
            "slot",
            F.get(feature_names, "slot").alias("feature"),
            "value",
        )
    )


def logistic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2-regularised logistic regression on labelled rows and predict survival for all rows."""
    passengers = read_table(spark, data_dir, "passengers")
    labelled = passengers.filter("survived IN (0, 1)")
    preprocessor = fit_preprocessor(labelled, NUMERIC, CATEGORICAL)
    examples = preprocessor.transform(labelled).selectExpr(
        "features", "survived AS label"
    )
    with cached(examples):
        model = fit_logistic(examples)
    return model.predict(preprocessor.transform(passengers), "probability").selectExpr(
        "passenger_id", "survived", "probability", "int(probability > 0.5) AS predicted"
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve using fare as the score for survival."""
    return metrics.roc_curve(
        read_table(spark, data_dir, "passengers"), "survived", "fare"
    )


def survival_classifier_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare k-NN, logistic and kernel SVM survival classifiers on one stratified split."""
    return compare_classifiers(
        read_table(spark, data_dir, "passengers"),
        Experiment("passenger_id", "survived", (*NUMERIC, *CATEGORICAL)),
        output or create_temp_path(spark, "survival-classifiers"),
    )
