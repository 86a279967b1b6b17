"""Exact evaluation metrics. Group with `by` to score multiple models or folds in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.functions.numbers import as_nullable_double
from tablewright.operators.distributions import histograms
from tablewright.operators.ordering import cumulative_counts


def unpivot_predictions(
    df: DataFrame, prediction_cols: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot `prediction_cols` (model name to column) into rows of `model` and `prediction`."""
    entries = (
        F.struct(F.lit(model).alias("model"), named(column).alias("prediction"))
        for model, column in prediction_cols.items()
    )
    return df.select(*map(named, id_cols), F.inline(F.array(*entries)))


def class_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and percentage per class, excluding null labels."""
    labelled = df.filter(named(label).isNotNull())
    counts = labelled.groupBy(*by, named(label)).agg(F.count("*").alias("row_count"))
    total_count = F.sum("row_count").over(Window.partitionBy(*by))
    return counts.withColumn("percent", 100 * F.col("row_count") / total_count)


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mae`, `mse`, `rmse`, `r2` and `mape` over rows where both values are present.

    `r2` is null for a constant target. `mape` is a percentage and skips zero targets.
    """
    pairs = df.select(
        *by,
        as_nullable_double(actual).alias("y"),
        as_nullable_double(predicted).alias("guess"),
    )
    return (
        pairs.dropna(subset=["y", "guess"])
        .withColumn("error", F.expr("y - guess"))
        .groupBy(*by)
        .agg(
            F.expr("count(1) AS n"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("avg(error * error) AS mse"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr(
                "IF(min(y) < max(y), 1 - avg(error * error) / var_pop(y), NULL) AS r2"
            ),
            F.expr("coalesce(100 * avg(abs(error / nullif(y, 0))), 0) AS mape"),
        )
    )


def residual_histograms(
    df: DataFrame, actual: str, prediction_cols: Mapping[str, str], bins: int = 30
) -> DataFrame:
    """Compute a histogram of residuals (actual minus predicted) for each `model`.

    `prediction_cols` maps each model name to its prediction column.
    """
    residuals = df.select(
        *(
            (as_nullable_double(actual) - as_nullable_double(column)).alias(model)
            for model, column in prediction_cols.items()
        )
    )
    binned = histograms({"residuals": residuals}, bins)
    return binned.drop("table_name").withColumnRenamed("column_name", "model")


def binary_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1; the positive class is 1."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = df.groupBy(*by).agg(
        *(
            F.count_if((named(actual) == y_true) & (named(predicted) == y_pred)).alias(
                name
            )
            for name, (y_true, y_pred) in outcomes.items()
        )
    )
    return counts.select(
        "*",
        _safe_divide("tp + tn", "tp + fp + fn + tn").alias("accuracy"),
        _safe_divide("tp", "tp + fp").alias("precision"),
        _safe_divide("tp", "tp + fn").alias("recall"),
        _safe_divide("2 * tp", "2 * tp + fp + fn").alias("f1"),
    )


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` for every ordered pair of classes in either column, including zeros."""
    counts = _count_outcomes(df, actual, predicted, by)
    classes = F.array_union(F.collect_set("actual"), F.collect_set("predicted"))
    zero_counts = (
        counts.groupBy(*by)
        .agg(classes.alias("classes"))
        .withColumn("actual", F.explode("classes"))
        .select(*by, "actual", F.explode("classes"), F.lit(0))
    )
    cells = counts.union(zero_counts).groupBy(*by, "actual", "predicted")
    return cells.agg(F.sum("row_count").alias("row_count"))


def class_report(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per class.

    The result also includes 'macro avg', 'weighted avg' and 'accuracy' summary rows.
    """
    stacked_counts = _count_outcomes(df, actual, predicted, by).selectExpr(
        *by,
        """stack(2, actual, row_count, 0L, IF(actual = predicted, row_count, 0L),
                    predicted, 0L, row_count, 0L) AS (class, support, guessed, correct)""",
    )
    class_metrics = (
        stacked_counts.groupBy(*by, "class")
        .agg(*(F.sum(name).alias(name) for name in ("support", "guessed", "correct")))
        .select(
            *by,
            F.col("class").cast("string").alias("entry"),
            _safe_divide("correct", "guessed").alias("precision"),
            _safe_divide("correct", "support").alias("recall"),
            _safe_divide("2 * correct", "guessed + support").alias("f1"),
            "support",
        )
    )
    metrics = ("precision", "recall", "f1")
    averages = {
        "macro avg": [f"avg({metric})" for metric in metrics],
        "weighted avg": [
            f"sum({metric} * support) / sum(support)" for metric in metrics
        ],
        "accuracy": ["sum(recall * support) / sum(support)"] * len(metrics),
    }
    entries = (
        F.expr(f"struct('{entry}', {', '.join(expressions)}, sum(support))")
        for entry, expressions in averages.items()
    )
    summary = class_metrics.groupBy(*by).agg(
        F.when(F.count("*") > 0, F.array(*entries)).alias("rows")
    )
    return class_metrics.union(summary.select(*by, F.inline("rows")))


def roc_curve(
    df: DataFrame, actual: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC curve: the origin (point 0), then a point per distinct score, descending."""
    scored = _select_valid_scores(df, actual, score, by)
    curve = cumulative_counts(
        scored, "score", {**_class_counts(), "points": F.lit(1)}, by, descending=True
    ).select(
        *by,
        F.col("running_points").alias("point"),
        F.col("score").alias("threshold"),
        F.col("running_positives").alias("tp"),
        F.col("running_negatives").alias("fp"),
        "total_positives",
        "total_negatives",
    )
    origin = scored.groupBy(*by).agg(
        *map(F.lit, (0, None, 0, 0)), *_class_counts().values()
    )
    return curve.union(origin).selectExpr(
        "* EXCEPT (total_positives, total_negatives)",
        "tp / nullif(total_positives, 0) AS tpr",
        "fp / nullif(total_negatives, 0) AS fpr",
    )


def roc_auc(
    df: DataFrame, actual: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `auc`; pairs with tied scores count as 0.5."""
    counts = cumulative_counts(
        _select_valid_scores(df, actual, score, by), "score", _class_counts(), by
    )
    concordant_pairs = "sum(positives * (running_negatives - negatives / 2))"
    return counts.groupBy(*by).agg(
        F.expr("coalesce(sum(positives), 0) AS positives"),
        F.expr("coalesce(sum(negatives), 0) AS negatives"),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def _count_outcomes(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    pairs = df.select(
        *by, named(actual).alias("actual"), named(predicted).alias("predicted")
    )
    return (
        pairs.dropna(subset=["actual", "predicted"])
        .groupBy(*by, "actual", "predicted")
        .agg(F.count("*").alias("row_count"))
    )


def _select_valid_scores(
    df: DataFrame, actual: str, score: str, by: Sequence[str]
) -> DataFrame:
    scored = df.select(
        *by, named(actual).alias("actual"), as_nullable_double(score).alias("score")
    )
    return scored.filter("actual IN (0, 1) AND score IS NOT NULL")


def _class_counts() -> dict[str, Column]:
    return {
        "positives": F.expr("count_if(actual = 1)"),
        "negatives": F.expr("count_if(actual = 0)"),
    }
