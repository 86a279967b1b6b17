"""Data profiling queries that span multiple tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from tablewright.functions.columns import columns_of_type
from tablewright.ml import metrics
from tablewright.operators import distributions, profiling
from tablewright.operators.cells import Tables
from tablewright.operators.joins import union_labelled
from tablewright.plans.football.schema import GOAL_TABLES, SHEET_SCHEMAS
from tablewright.plans.studies.wines import is_good
from tablewright.sources.parquet import read_tables

STUDY_TABLES = ("cars", "passengers", "wines")
HISTOGRAM_COLUMNS = {
    "goals": ("duration",),
    "football_matches": ("home_team_score", "attendance"),
    "players": ("weight",),
}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each table."""
    return profiling.table_overview(
        read_tables(spark, data_dir, *SHEET_SCHEMAS, *STUDY_TABLES)
    )


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, missing count and logical size, with its table's shape."""
    return profiling.column_inventory(
        read_tables(spark, data_dir, *SHEET_SCHEMAS, *STUDY_TABLES)
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, range, mean, dispersion and exact quantiles per numeric column."""
    return profiling.numeric_profile(_load_without_row_numbers(spark, data_dir))


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per numeric column, for tables too large for exact ones."""
    return profiling.approx_quantile_profile(_load_without_row_numbers(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, exact distinct count and mode per string or boolean column."""
    tables = read_tables(spark, data_dir, *GOAL_TABLES, "cars", "passengers")
    return profiling.categorical_profile(tables)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for the string columns of the large football tables."""
    return profiling.approx_distinct_profile(read_tables(spark, data_dir, *GOAL_TABLES))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify columns as binary, numeric or encodable features based on their values."""
    return profiling.feature_roles(read_tables(spark, data_dir, *GOAL_TABLES, "cars"))


def histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms of goal minutes, home scores, attendances and player weights."""
    tables = read_tables(spark, data_dir, *HISTOGRAM_COLUMNS)
    projected_tables = {
        name: df.select(*HISTOGRAM_COLUMNS[name]) for name, df in tables.items()
    }
    return distributions.histograms(projected_tables, bins)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the `survived` and `good_wine` targets."""
    passengers, wines = read_tables(spark, data_dir, "passengers", "wines").values()
    labels = {
        "survived": passengers.select(passengers["survived"].alias("label")),
        "good_wine": wines.select(is_good().alias("label")),
    }
    return metrics.class_balance(
        union_labelled(labels, "target"), "label", by=["target"]
    )


def _load_without_row_numbers(spark: SparkSession, data_dir: str) -> Tables:
    tables = read_tables(spark, data_dir, *GOAL_TABLES, *STUDY_TABLES)
    return {
        name: df.drop(*columns_of_type(df, LongType)) for name, df in tables.items()
    }
