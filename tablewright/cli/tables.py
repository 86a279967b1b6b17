"""Commands for profiling, cleaning and modelling tabular data."""

import argparse
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright.cli.commands import (
    FORMAT_ARG,
    MODEL_ARG,
    OUTPUT_ARG,
    READERS,
    Arguments,
    CommandGroup,
    argument,
)
from tablewright.ml.automl import CategoryRegression, select_model, selection_history
from tablewright.ml.regressors import ALL_REGRESSORS, REGRESSORS, RegressorSettings
from tablewright.operators.ordering import ascending, with_position
from tablewright.plans.studies import workbench
from tablewright.plans.studies.structure import StructureStudy
from tablewright.sources.parquet import write_parquet

COMMANDS = CommandGroup()

TABLE_ARGS = (argument("table"), FORMAT_ARG)
TASK_ARGS = (
    argument("--target", required=True),
    argument("--features", nargs="+", required=True),
)
KEY_ARG = argument(
    "--key", help="a unique integer column; else a numbered copy is written"
)
SPLIT_ARGS = (
    KEY_ARG,
    argument("--test-share", type=float, default=0.2),
    argument("--seed", type=int, default=42),
    argument(
        "--coded", nargs="+", default=(), help="features that are categories in numbers"
    ),
)
NEIGHBOURS_ARG = argument(
    "--neighbours", type=int, default=RegressorSettings.neighbours
)


@COMMANDS.add("profile", *TABLE_ARGS, OUTPUT_ARG)
def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a table's column inventory, roles, profiles, histograms and correlations."""
    return workbench.profile_table(
        _read_input_table(spark, args), Path(args.table).stem, args.output
    )


@COMMANDS.add(
    "clean-csv",
    argument("csv"),
    OUTPUT_ARG,
    argument("--fill-median", nargs="+", default=(), metavar="COLUMN"),
    argument("--fill-mode", nargs="+", default=(), metavar="COLUMN"),
    argument("--keep-incomplete", action="store_true"),
    argument("--outliers", nargs="+", default=(), metavar="COLUMN"),
    argument("--limit", type=float, default=3.0, help="largest z-score that is kept"),
)
def _clean_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean a CSV: trim whitespace, impute missing values, and drop incomplete rows and outliers."""
    config = workbench.CleaningConfig(
        args.fill_median,
        args.fill_mode,
        not args.keep_incomplete,
        args.outliers,
        args.limit,
    )
    return workbench.clean_csv(spark, args.csv, config, args.output)


@COMMANDS.add(
    "regress",
    *TABLE_ARGS,
    OUTPUT_ARG,
    *TASK_ARGS,
    *SPLIT_ARGS,
    NEIGHBOURS_ARG,
    argument(
        "--algorithms",
        nargs="+",
        choices=ALL_REGRESSORS,
        default=workbench.WORKBENCH_REGRESSORS,
    ),
    argument("--alpha", type=float, default=RegressorSettings.alpha),
    argument("--l1-ratio", type=float, default=RegressorSettings.l1_ratio),
)
def _regress(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, evaluate and save regressors on any table."""
    settings = RegressorSettings(args.alpha, args.l1_ratio, args.neighbours)
    df, experiment = _prepare_experiment(spark, args)
    return workbench.compare_regressors(
        df, experiment, args.output, args.algorithms, settings
    )


@COMMANDS.add(
    "classify", *TABLE_ARGS, OUTPUT_ARG, *TASK_ARGS, *SPLIT_ARGS, NEIGHBOURS_ARG
)
def _classify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, evaluate and save three binary classifiers on any table with a 0/1 target."""
    return workbench.compare_classifiers(
        *_prepare_experiment(spark, args), args.output, args.neighbours
    )


@COMMANDS.add(
    "sweep-neighbours",
    *TABLE_ARGS,
    OUTPUT_ARG,
    *TASK_ARGS,
    *SPLIT_ARGS,
    argument("--max-k", type=int, default=14),
)
def _sweep_neighbours(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune k for k-nearest neighbours regression, and save the best model."""
    return workbench.sweep_neighbours(
        *_prepare_experiment(spark, args), args.output, args.max_k
    )


@COMMANDS.add(
    "structure",
    *TABLE_ARGS,
    OUTPUT_ARG,
    *TASK_ARGS,
    KEY_ARG,
    argument("--clusters", type=int, default=2),
)
def _structure(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare how well dimensionality reduction and clustering methods separate the rows."""
    df, key_col = _read_keyed_table(spark, args)
    study = StructureStudy(df, key_col, args.target, args.features, args.output)
    return study.compare(args.clusters)


@COMMANDS.add(
    "automl",
    *TABLE_ARGS,
    argument("models", help="folder in which the winner gets a new name"),
    *TASK_ARGS,
    argument("--group", help="rows that share this column share a fold"),
    argument("--normalise", action=argparse.BooleanOptionalAction, default=True),
    argument("--algorithms", nargs="+", choices=ALL_REGRESSORS, default=REGRESSORS),
    argument("--folds", type=int, default=10),
    argument("--trees", type=int, default=RegressorSettings.trees, help="per ensemble"),
    argument("--learning-rate", type=float, default=RegressorSettings.learning_rate),
)
def _automl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cross-validate regressors on categorical features, and save the best model."""
    task = CategoryRegression(args.target, args.features, args.group, args.normalise)
    settings = RegressorSettings(trees=args.trees, learning_rate=args.learning_rate)
    model_name, leaderboard = select_model(
        _read_input_table(spark, args),
        task,
        args.models,
        args.algorithms,
        args.folds,
        settings,
    )
    print(f"Saved the best model as {model_name}")
    return leaderboard


@COMMANDS.add("list-models", argument("models", help="the folder that automl wrote to"))
def _list_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """List saved model selection runs, comparing each regressor with its run's best model."""
    return selection_history(spark, args.models)


@COMMANDS.add("score", *TABLE_ARGS, MODEL_ARG)
def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add a saved model's prediction to every row of a table."""
    return workbench.score_table(_read_input_table(spark, args), args.model)


def _read_input_table(spark: SparkSession, args: Arguments) -> DataFrame:
    return READERS[args.format](spark, args.table)


def _read_keyed_table(spark: SparkSession, args: Arguments) -> tuple[DataFrame, str]:
    df = _read_input_table(spark, args)
    if args.key:
        return df, args.key
    indexed_df = with_position(df, ascending(*df.columns), "row_id")
    return write_parquet(indexed_df, f"{args.output}/numbered"), "row_id"


def _prepare_experiment(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, workbench.Experiment]:
    df, key_col = _read_keyed_table(spark, args)
    return df, workbench.Experiment(
        key_col, args.target, args.features, args.test_share, args.seed, args.coded
    )
