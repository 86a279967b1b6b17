"""Imputation, one-hot encoding and scaling, fitted once and applied as a plain projection."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import indicator, as_nullable_double, measure_sql
from tablewright.functions.vectors import double_sql, assemble_features
from tablewright.operators.cells import text_sql
from tablewright.operators.encoding import MAX_FLAG_LEVELS, count_levels
from tablewright.operators.quantiles import ColumnSummary, summarise_columns
from tablewright.runtime.concurrency import run_concurrently


class Transformer(Protocol):
    """A fitted pipeline step that adds columns to a DataFrame."""

    def transform(self, df: DataFrame) -> DataFrame: ...


class Predictor(Protocol):
    """A fitted model that predicts from the `features` column."""

    def predict(self, df: DataFrame, output: str) -> DataFrame: ...


@dataclass(frozen=True)
class Feature:
    """One model input: a column that is imputed, one-hot encoded if `level` is set, and scaled."""

    column: str
    fill: float | str | None = None
    level: float | str | None = None
    mean: float = 0.0
    deviation: float = 1.0

    @property
    def name(self) -> str:
        """The column name, or `<column>_<level>` for a one-hot indicator."""
        return self.column if self.level is None else f"{self.column}_{self.level}"

    def value(self) -> Column:
        """Return the expression that computes the feature as a double."""
        if isinstance(self.level, str):
            text = F.coalesce(F.expr(text_sql(self.column)), F.lit(self.fill))
            return indicator(text == self.level).cast("double")
        sql = measure_sql(self.column)
        if self.fill is not None:
            sql = f"coalesce({sql}, {double_sql(self.fill)})"
        if self.level is not None:
            sql = f"double({sql} = {double_sql(self.level)})"
        return F.expr(
            f"({sql} - {double_sql(self.mean)}) / {double_sql(self.deviation or 1)}"
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted feature definitions, in feature vector order."""

    features: tuple[Feature, ...]

    @property
    def names(self) -> list[str]:
        """The feature names, in feature vector order."""
        return [feature.name for feature in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector, leaving the source columns unchanged."""
        return assemble_features(df, [feature.value() for feature in self.features])


@dataclass(frozen=True)
class TrainedModel:
    """A predictor bundled with its preprocessing steps, so that it can score raw rows."""

    steps: tuple[Transformer, ...]
    predictor: Predictor

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Return `df` with predictions added in the `output` column."""
        transformed = df
        for step in self.steps:
            transformed = step.transform(transformed)
        temp_columns = set(transformed.columns) - set(df.columns)
        return self.predictor.predict(transformed, output).drop(*temp_columns)


def fit_scaler(train: DataFrame, columns: Sequence[str]) -> Preprocessor:
    """Fit a standard scaler using the population stddev (1 if zero); missing values stay null."""
    summaries = summarise_columns(train, columns).items()
    return Preprocessor(
        tuple(Feature(c, mean=s.mean, deviation=s.deviation) for c, s in summaries)
    )


def fit_preprocessor(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    coded: Sequence[str] = (),
    max_levels: int = MAX_FLAG_LEVELS,
) -> Preprocessor:
    """Fit a preprocessor on training data, skipping columns whose values are all missing.

    `numeric` columns are median-imputed and standardised. `categorical` columns are mode-imputed
    and one-hot encoded. `coded` columns hold numerically coded categories: they are
    median-imputed, one-hot encoded with the smallest level dropped, and standardised. A level
    unseen in training sets no indicator. Raises ValueError if a column has more than
    `max_levels` levels.
    """
    cast_df = train.withColumns(
        {name: as_nullable_double(name) + 0.0 for name in coded}
    )
    summaries, level_counts = run_concurrently(
        train.sparkSession,
        lambda: summarise_columns(train, [*numeric, *coded], medians=True),
        lambda: count_levels(cast_df, [*categorical, *coded], max_levels),
    )
    features = []
    for name in filter(summaries.get, numeric):
        imputed = summaries[name].after_median_fill()
        features.append(
            Feature(name, imputed.median, None, imputed.mean, imputed.deviation)
        )
    for name in filter(level_counts.get, categorical):
        mode = max(level_counts[name], key=level_counts[name].get)
        features += [Feature(name, mode, level) for level in level_counts[name]]
    for name in filter(summaries.get, coded):
        features += _standardised_flags(name, summaries[name], level_counts[name])
    return Preprocessor(tuple(features))


def _standardised_flags(
    name: str, summary: ColumnSummary, level_counts: Mapping[str, int]
) -> list[Feature]:
    counts = {float(level): count for level, count in level_counts.items()}
    if summary.missing:
        counts[summary.median] = counts.get(summary.median, 0) + summary.missing
    proportions = {
        level: counts[level] / (summary.n + summary.missing)
        for level in sorted(counts)[1:]
    }
    return [
        Feature(
            name,
            summary.median,
            level,
            proportion,
            math.sqrt(proportion * (1 - proportion)),
        )
        for level, proportion in proportions.items()
    ]
