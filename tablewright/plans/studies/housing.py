"""House value queries over district records that use a comma as the decimal separator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import round_for_ranking
from tablewright.operators import distributions, profiling
from tablewright.operators.cleaning import fill_median
from tablewright.operators.correlation import level_correlations, target_correlations
from tablewright.operators.ordering import ascending, top_k
from tablewright.plans.studies.workbench import Experiment, sweep_neighbours
from tablewright.runtime.concurrency import run_concurrently
from tablewright.runtime.frames import union_all
from tablewright.runtime.sizing import repartition_if_small
from tablewright.runtime.storage import materialise, create_temp_path
from tablewright.sources.csv_files import parse_decimal_comma_lines
from tablewright.sources.parquet import read_table, write_reports

# Input fields in file order. `medv`, the house value, is the target.
FIELDS = ("crim", "chas", "nox", "rm", "age", "dis", "rad", "tax", "lstat", "medv")
TARGET = "medv"
# Numerically encoded categorical features: river adjacency and road class.
CODED = ("chas", "rad")
MEASURED = tuple(field for field in FIELDS if field not in (*CODED, TARGET))


def housing_locale_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into ten numeric columns; missing or non-numeric fields become null."""
    return parse_decimal_comma_lines(
        repartition_if_small(read_table(spark, data_dir, "housing_lines")),
        "line",
        FIELDS,
    )


def rank_features(districts: DataFrame, limit: int = 100) -> DataFrame:
    """Rank the median-imputed fields by correlation with house value.

    Categorical fields are dummy-encoded, with the lowest level dropped as the baseline.
    """
    imputed = fill_median(districts, FIELDS)
    level_corrs = level_correlations(imputed, CODED, TARGET)
    baselines = level_corrs.groupBy("feature").agg(F.min("level").alias("level"))
    dummy_corrs = level_corrs.join(baselines, ["feature", "level"], "left_anti")
    numeric_corrs = target_correlations(imputed, (*MEASURED, TARGET), TARGET).drop("n")
    sort_keys = [round_for_ranking("r").desc(), *ascending("feature", "level")]
    return top_k(union_all([dummy_corrs, numeric_corrs]), sort_keys, limit)


def housing_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the imputed and encoded housing features by correlation with house value."""
    return rank_features(materialise(housing_locale_read(spark, data_dir)))


def housing_knn_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_k: int = 14,
    seed: int = 6,
) -> DataFrame:
    """Parse the raw lines, then train and save a k-NN regressor with k tuned on the test set.

    Also writes summary statistics, target correlations and the house value distribution.
    """
    output = output or create_temp_path(spark, "housing-sweep")
    districts = materialise(housing_locale_read(spark, data_dir))
    experiment = Experiment(
        "line_no", TARGET, (*MEASURED, *CODED), seed=seed, coded=CODED
    )
    predictions, *_ = run_concurrently(
        spark,
        lambda: sweep_neighbours(districts, experiment, output, max_k),
        lambda: write_reports(output, correlations=rank_features(districts)),
        lambda: write_reports(
            output,
            summary=profiling.numeric_profile({"districts": districts.select(*FIELDS)}),
            histogram=distributions.histograms(
                {"districts": districts.select(TARGET)}, bins=20
            ),
            boxplot=distributions.boxplot_stats(districts, TARGET),
        ),
    )
    return predictions
