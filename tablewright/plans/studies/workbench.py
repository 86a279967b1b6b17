"""Generic table jobs: profiling, cleaning, and model training, comparison and scoring."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import categorical_columns, named, numeric_columns
from tablewright.functions.numbers import round_for_ranking, as_nullable_double
from tablewright.ml import metrics
from tablewright.ml.classifiers import fit_logistic, fit_rbf_svm
from tablewright.ml.neighbours.models import fit_neighbours, mean_label, sweep_k
from tablewright.ml.neighbours.search import with_neighbours
from tablewright.ml.persistence import load_model, save_model
from tablewright.ml.preprocessing import (
    Predictor,
    Preprocessor,
    TrainedModel,
    fit_preprocessor,
)
from tablewright.ml.regressors import RegressorSettings, fit_regressors, predict_all
from tablewright.operators import cleaning, profiling
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.distributions import histograms
from tablewright.operators.sampling import holdout_split, stratified_split
from tablewright.runtime.concurrency import map_concurrently, run_concurrently
from tablewright.runtime.frames import local_frame, union_all
from tablewright.runtime.sizing import repartition_if_small
from tablewright.runtime.storage import materialise
from tablewright.sources.csv_files import read_csv
from tablewright.sources.parquet import write_parquet, write_reports

WORKBENCH_REGRESSORS = ("knn", "linear", "lasso", "elastic_net")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningConfig:
    """Settings for median and mode imputation, incomplete rows and outlier removal."""

    median_columns: Sequence[str] = ()
    mode_columns: Sequence[str] = ()
    drop_incomplete: bool = True
    outlier_columns: Sequence[str] = ()
    outlier_limit: float = 3.0


@dataclass(frozen=True)
class Experiment:
    """Target, features and train/test split settings for an experiment.

    `key` is a unique integer column. `coded` lists the categorical features that are encoded
    as numbers.
    """

    key: str
    target: str
    features: Sequence[str]
    test_share: float = 0.2
    seed: int = 42
    coded: Sequence[str] = ()

    def __post_init__(self):
        if not self.target or not self.features:
            raise ValueError("Name a target and at least one feature")
        if self.target in self.features:
            raise ValueError(f"The target {self.target} cannot also be a feature")

    def hold_out(self, df: DataFrame) -> DataFrame:
        """Drop rows with a missing target and randomly split the rest into train and test."""
        labelled_df = cleaning.drop_missing(df, [self.target])
        return holdout_split(labelled_df, self.key, self.test_share, self.seed)

    def prepare(self, split_df: DataFrame) -> tuple[Preprocessor, DataFrame]:
        """Fit a preprocessor on the training set, then transform and materialise all rows."""
        uncoded_cols = [name for name in self.features if name not in self.coded]
        numeric_cols = [
            name for name in uncoded_cols if name in numeric_columns(split_df)
        ]
        categorical_cols = [name for name in uncoded_cols if name not in numeric_cols]
        train_df = split_df.filter("NOT is_test")
        preprocessor = fit_preprocessor(
            train_df, numeric_cols, categorical_cols, self.coded
        )
        examples_df = preprocessor.transform(repartition_if_small(split_df)).select(
            named(self.key).cast("bigint").alias("id"),
            as_nullable_double(self.target).alias("label"),
            "is_test",
            "features",
        )
        return preprocessor, materialise(examples_df)


def profile_table(df: DataFrame, table_name: str, output_dir: str) -> DataFrame:
    """Write all applicable profiling reports for a table and return its column inventory."""
    tables = {table_name: df}
    reports = {
        "columns": profiling.column_inventory(tables),
        "roles": profiling.feature_roles(tables),
        **_profile_columns(df, table_name),
    }
    if numeric_cols := numeric_columns(df):
        reports["histograms"] = histograms(tables)
        reports["correlations"] = correlation_matrix(df, numeric_cols)
    return write_reports(output_dir, **reports)["columns"]


def clean_csv(
    spark: SparkSession, path: str, config: CleaningConfig, output_dir: str
) -> DataFrame:
    """Trim strings, impute nulls, drop incomplete rows and remove outliers, in that order.

    Publishes the cleaned table and the number of rows removed per step. Returns the cleaned table.
    """
    df = materialise(cleaning.strip_text(read_csv(spark, path)))
    steps = {"strip_text": df}
    steps["fill_median"] = df = cleaning.fill_median(df, config.median_columns)
    steps["fill_mode"] = df = cleaning.fill_mode(df, config.mode_columns)
    if config.drop_incomplete:
        steps["drop_incomplete"] = df = cleaning.drop_missing(df)
    df = cleaning.remove_outliers(df, config.outlier_columns, config.outlier_limit)
    steps["remove_outliers"] = df = write_parquet(df, f"{output_dir}/cleaned")

    row_counts = map_concurrently(
        spark, lambda step_df: step_df.count(), steps.values()
    )
    removed = [
        before - after
        for before, after in zip([row_counts[0], *row_counts], row_counts)
    ]
    log.info("Rows removed: %s", dict(zip(steps, removed)))
    actions_df = local_frame(
        spark,
        zip(steps, removed, row_counts),
        "action string, rows_removed bigint, rows_left bigint",
    )
    write_reports(output_dir, actions=actions_df)
    return df


def compare_regressors(
    df: DataFrame,
    experiment: Experiment,
    output_dir: str,
    algorithms: Sequence[str] = WORKBENCH_REGRESSORS,
    settings: RegressorSettings = RegressorSettings(),
) -> DataFrame:
    """Split the labelled rows, then train, evaluate and save each regressor.

    Returns each labelled row's key, target and `is_test`, with `pred_<algorithm>` on test rows.
    Writes test metrics, residual histograms, and each model with its preprocessor.
    """
    spark = df.sparkSession
    preprocessor, examples_df = experiment.prepare(experiment.hold_out(df))
    train_df = examples_df.filter("NOT is_test")
    test_df = examples_df.filter("is_test")
    models = fit_regressors(train_df, algorithms, settings)
    output_cols = {name: f"pred_{name}" for name in algorithms}

    def evaluate() -> DataFrame:
        scored_df = materialise(
            predict_all(test_df, {output_cols[n]: model for n, model in models.items()})
        )
        predictions_df = metrics.unpivot_predictions(scored_df, output_cols, "label")
        write_reports(
            output_dir,
            metrics=metrics.regression_metrics(
                predictions_df, "label", "prediction", ["model"]
            ),
            residuals=metrics.residual_histograms(scored_df, "label", output_cols),
        )
        return scored_df

    scored_df, _ = run_concurrently(
        spark, evaluate, lambda: _save_models(spark, preprocessor, models, output_dir)
    )
    return union_all([scored_df, train_df]).select(
        F.col("id").alias(experiment.key),
        F.col("label").alias(experiment.target),
        "is_test",
        *output_cols.values(),
    )


def sweep_neighbours(
    df: DataFrame, experiment: Experiment, output_dir: str, max_k: int = 14
) -> DataFrame:
    """Select the k with the best test R-squared and return each row's k-NN prediction.

    Writes train and test scores for every k, and the best model with its preprocessor. A single
    neighbour search at `max_k` is reused for every k. Because k is selected on the test set,
    `test_r2` is slightly optimistic.
    """
    preprocessor, examples_df = experiment.prepare(experiment.hold_out(df))
    train_df = examples_df.filter("NOT is_test")
    neighbours_df = materialise(
        with_neighbours(examples_df, train_df, max_k).drop("features")
    )

    scores_df = write_parquet(
        sweep_k(neighbours_df, max_k, by=["is_test"]), f"{output_dir}/scores"
    )
    best_row = (
        scores_df.filter("is_test").orderBy(round_for_ranking("r2").desc(), "k").first()
    )
    best_k, test_r2 = (best_row["k"], best_row["r2"]) if best_row else (1, None)
    model = TrainedModel((preprocessor,), fit_neighbours(train_df, best_k))
    save_model(df.sparkSession, model, f"{output_dir}/model")
    return neighbours_df.select(
        F.col("id").alias(experiment.key),
        F.col("label").alias(experiment.target),
        "is_test",
        F.lit(best_k).alias("best_k"),
        F.lit(test_r2).cast("double").alias("test_r2"),
        mean_label(best_k).alias("predicted"),
    )


def compare_classifiers(
    df: DataFrame, experiment: Experiment, output_dir: str, neighbours: int = 5
) -> DataFrame:
    """Train k-NN, logistic regression and RBF SVM classifiers on the same stratified split.

    Returns the key, `label` and `is_test` of every row whose target is 0 or 1, with each model's
    positive-class probability on test rows. Saves the models and writes the class balance, column
    profiles, and each model's test metrics, confusion matrix, per-class report and ROC curve.
    """
    spark = df.sparkSession
    labelled_df = df.filter(named(experiment.target).isin(0, 1))
    output_cols = {name: f"{name}_probability" for name in ("knn", "logistic", "svm")}

    def train_and_score() -> DataFrame:
        split_df = stratified_split(
            labelled_df,
            experiment.key,
            experiment.target,
            experiment.test_share,
            experiment.seed,
        )
        preprocessor, examples_df = experiment.prepare(split_df)
        train_df = examples_df.filter("NOT is_test")
        test_df = examples_df.filter("is_test")
        logistic, svm = run_concurrently(
            spark, lambda: fit_logistic(train_df), lambda: fit_rbf_svm(train_df)
        )
        models = {
            "knn": fit_neighbours(train_df, neighbours),
            "logistic": logistic,
            "svm": svm,
        }
        scored_df = materialise(
            predict_all(test_df, {output_cols[n]: model for n, model in models.items()})
        )
        run_concurrently(
            spark,
            lambda: _write_classifier_reports(
                metrics.unpivot_predictions(scored_df, output_cols, "label"), output_dir
            ),
            lambda: _save_models(spark, preprocessor, models, output_dir),
        )
        return union_all([scored_df, train_df])

    result_df, _ = run_concurrently(
        spark,
        train_and_score,
        lambda: _write_input_reports(labelled_df, experiment, output_dir),
    )
    return result_df.select(
        F.col("id").alias(experiment.key),
        F.col("label").cast("int"),
        "is_test",
        *output_cols.values(),
    )


def score_table(
    df: DataFrame, model_dir: str, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column using a saved model, which applies its own preprocessing."""
    return load_model(df.sparkSession, model_dir).predict(df, output_col)


def _save_models(
    spark: SparkSession,
    preprocessor: Preprocessor,
    models: Mapping[str, Predictor],
    output_dir: str,
) -> None:
    for name, model in models.items():
        save_model(
            spark, TrainedModel((preprocessor,), model), f"{output_dir}/models/{name}"
        )


def _profile_columns(df: DataFrame, table_name: str) -> dict[str, DataFrame]:
    profiles = {}
    if numeric_columns(df):
        profiles["numeric_profile"] = profiling.numeric_profile({table_name: df})
    if categorical_columns(df):
        profiles["categorical_profile"] = profiling.categorical_profile(
            {table_name: df}
        )
    return profiles


def _write_input_reports(
    labelled_df: DataFrame, experiment: Experiment, output_dir: str
) -> None:
    write_reports(
        output_dir,
        class_balance=metrics.class_balance(labelled_df, experiment.target),
        **_profile_columns(
            labelled_df.select(*map(named, experiment.features)), "features"
        ),
    )


def _write_classifier_reports(probabilities_df: DataFrame, output_dir: str) -> None:
    scored_df = probabilities_df.selectExpr(
        "model",
        "int(label) AS label",
        "prediction AS score",
        "int(prediction > 0.5) AS predicted",
    )
    group_cols = ["model"]
    auc_df = metrics.roc_auc(scored_df, "label", "score", group_cols).select(
        "model", "auc"
    )
    write_reports(
        output_dir,
        metrics=metrics.binary_metrics(
            scored_df, "label", "predicted", group_cols
        ).join(auc_df, group_cols, "left"),
        confusion_matrix=metrics.confusion_matrix(
            scored_df, "label", "predicted", group_cols
        ),
        class_report=metrics.class_report(scored_df, "label", "predicted", group_cols),
        roc_points=metrics.roc_curve(scored_df, "label", "score", group_cols),
    )
