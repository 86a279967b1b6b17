"""Analysis and regression queries for fuel economy on the cars dataset."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import linear
from tablewright.ml.descent import batch_descent, stochastic_descent
from tablewright.ml.linear import LinearModel, Moments, gather_moments
from tablewright.ml.preprocessing import fit_scaler
from tablewright.operators import correlation, distributions, profiling, sampling
from tablewright.operators.cleaning import drop_missing
from tablewright.operators.hypothesis import compare_group_means, independent_t_test
from tablewright.plans.studies.workbench import (
    WORKBENCH_REGRESSORS,
    CleaningConfig,
    Experiment,
    compare_regressors,
)
from tablewright.runtime.concurrency import run_concurrently
from tablewright.runtime.frames import local_frame
from tablewright.runtime.storage import create_temp_path
from tablewright.sources.parquet import read_table, write_reports

MEASURES = (
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)
IS_AMERICAN = "origin = 'usa'"
STUDIED_PAIRS = (
    ("weight", "acceleration"),
    ("mpg", "horsepower"),
    ("mpg", "weight"),
    ("horsepower", "weight"),
)
CAR_CLEANING = CleaningConfig(
    median_columns=("horsepower", "acceleration"),
    mode_columns=("origin", "cylinders"),
    outlier_columns=("mpg", "horsepower", "weight", "acceleration"),
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric car columns."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "cars"), ("mpg", *MEASURES)
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute horsepower box plot statistics for US cars and for all other cars."""
    return _horsepower_boxplot_stats(read_table(spark, data_dir, "cars"))


def horsepower_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean horsepower of US cars (a) and all others (b) with Student's t-test."""
    cars = read_table(spark, data_dir, "cars")
    return independent_t_test(cars, F.expr(IS_AMERICAN), "horsepower")


def holdout_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return a deterministic train/test split of the cars with an exact test set size."""
    cars = read_table(spark, data_dir, "cars").select("car_id")
    return sampling.holdout_split(cars, "car_id", test_share, seed)


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares regression coefficients for mpg on six standardised features."""
    return _fit_coefficients(spark, data_dir, linear.least_squares)


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Return lasso (L1) regression coefficients for mpg; zeros mark eliminated features."""
    return _fit_coefficients(
        spark, data_dir, lambda moments: linear.fit_lasso(moments, alpha)
    )


def elastic_net_fit(
    spark: SparkSession, data_dir: str, alpha: float = 1.0, l1_ratio: float = 0.5
) -> DataFrame:
    """Return elastic net (L1 and L2) regression coefficients for mpg."""
    return _fit_coefficients(
        spark, data_dir, lambda m: linear.elastic_net(m, alpha, l1_ratio)
    )


def batch_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mpg on weight for 1,000 full-batch steps; return coefficients and MSE per step."""
    moments = gather_moments(
        _prepare_examples(read_table(spark, data_dir, "cars"), ["weight"])
    )
    history = [
        (step, *_summarise_fit(model, moments))
        for step, model in enumerate(batch_descent(moments), 1)
    ]
    return local_frame(spark, history, "step int, w double, b double, mse double")


def stochastic_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mpg on weight for 20 epochs of per-row SGD; return coefficients and MSE per epoch."""
    examples = _prepare_examples(read_table(spark, data_dir, "cars"), ["weight"])
    moments = gather_moments(examples)
    history = [
        (epoch, moments.rows, *_summarise_fit(model, moments))
        for epoch, model in enumerate(stochastic_descent(examples, moments), 1)
    ]
    return local_frame(
        spark, history, "epoch int, n_rows bigint, w double, b double, mse double"
    )


def car_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one summary row: mean horsepower by origin, four correlations and a linear fit.

    Also writes the column profiles and horsepower box plot statistics.
    """
    cars = read_table(spark, data_dir, "cars")
    row_count, horsepower_stats, correlation_rows, models, _ = run_concurrently(
        spark,
        cars.count,
        compare_group_means(cars, F.expr(IS_AMERICAN), "horsepower").first,
        correlation.pair_correlations(cars, STUDIED_PAIRS).collect,
        lambda: batch_descent(gather_moments(_prepare_examples(cars, ["weight"]))),
        lambda: write_reports(
            output or create_temp_path(spark, "car-study"),
            numeric_profile=profiling.numeric_profile({"cars": cars.drop("car_id")}),
            categorical_profile=profiling.categorical_profile({"cars": cars}),
            horsepower_boxes=_horsepower_boxplot_stats(cars),
        ),
    )
    corr_by_pair = {(row.column_a, row.column_b): row.r for row in correlation_rows}
    summary = {
        "n_cars bigint": row_count,
        "usa_cars bigint": horsepower_stats.n_a,
        "usa_horsepower double": horsepower_stats.mean_a,
        "other_cars bigint": horsepower_stats.n_b,
        "other_horsepower double": horsepower_stats.mean_b,
        **{f"corr_{a}_{b} double": corr_by_pair[a, b] for a, b in STUDIED_PAIRS},
        "descent_w double": models[-1].weights[0] if models else None,
        "descent_b double": models[-1].intercept if models else None,
    }
    return local_frame(spark, [summary.values()], ", ".join(summary))


def regression_workbench(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "mpg",
    features: Sequence[str] = (*MEASURES, "origin"),
    algorithms: Sequence[str] = WORKBENCH_REGRESSORS,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Train, evaluate and save regressors on a holdout split; return their test predictions."""
    return compare_regressors(
        read_table(spark, data_dir, "cars"),
        Experiment("car_id", target, features, test_share, seed),
        output or create_temp_path(spark, "car-regressors"),
        algorithms,
    )


def _horsepower_boxplot_stats(cars: DataFrame) -> DataFrame:
    segmented = cars.withColumn("segment", F.expr(f"IF({IS_AMERICAN}, 'usa', 'other')"))
    return distributions.boxplot_stats(segmented, "horsepower", by=["segment"])


def _prepare_examples(cars: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows missing mpg or any of `features`, then standardise the features."""
    complete_cases = drop_missing(cars, ["mpg", *features])
    scaled = fit_scaler(complete_cases, features).transform(complete_cases)
    return scaled.select(
        F.col("car_id").alias("id"), "features", F.col("mpg").alias("label")
    )


def _fit_coefficients(
    spark: SparkSession, data_dir: str, solve: Callable[[Moments], LinearModel]
) -> DataFrame:
    moments = gather_moments(
        _prepare_examples(read_table(spark, data_dir, "cars"), MEASURES)
    )
    terms = solve(moments).terms(MEASURES) if moments.rows else []
    rows = [(*term, moments.rows) for term in terms]
    return local_frame(spark, rows, "term string, coefficient double, n_rows bigint")


def _summarise_fit(model: LinearModel, moments: Moments) -> tuple[float, float, float]:
    mse = moments.mean_squared_error(model.weights, model.intercept)
    return model.weights[0], model.intercept, mse
