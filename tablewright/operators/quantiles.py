"""Exact quantiles computed without collecting a whole column on one node.

Spark's built-in `percentile` holds every distinct value of a group in a single buffer. As in
`percentile`, quantile q is linearly interpolated at position q * (n - 1) of the sorted values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.vectors import vector_literal
from tablewright.operators.cells import stack_numbers
from tablewright.operators.ordering import cumulative_counts

# A sketch with rank error 1 / SKETCH_ACCURACY gives lower and upper bounds on the median.
SKETCH_ACCURACY = 1000
MEDIAN_BRACKET = (0.495, 0.505)
BRACKET_SHARE = MEDIAN_BRACKET[1] - MEDIAN_BRACKET[0] + 2 / SKETCH_ACCURACY
MAX_COLLECTED_VALUES = 100_000


def rank_values(
    df: DataFrame, value: str, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each group's distinct values with counts (`copies`) and ranks, for `quantile`."""
    return cumulative_counts(df, value, {"copies": F.count(value), **extra_aggs}, by)


def quantile(value: str, q: float) -> Column:
    """Aggregate `rank_values` output to the exact quantile `q`, or null if there are no values."""
    position = f"{float(q)!r}D * (total_copies - 1)"
    lower = f"min(IF(running_copies > floor({position}), {value}, NULL))"
    upper = f"min(IF(running_copies > ceil({position}), {value}, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics of a non-empty numeric column. `deviation` is the population standard deviation."""

    n: int
    missing: int
    mean: float
    deviation: float
    median: float | None = None

    def after_median_fill(self) -> "ColumnSummary":
        """Derive the statistics after median imputation, without another pass over the data."""
        n_rows = self.n + self.missing
        missing_ratio = self.missing / n_rows
        delta = self.median - self.mean
        variance = (1 - missing_ratio) * (self.deviation**2 + missing_ratio * delta**2)
        return ColumnSummary(
            n_rows,
            0,
            self.mean + missing_ratio * delta,
            math.sqrt(variance),
            self.median,
        )


def summarise_columns(
    df: DataFrame, columns: Sequence[str], medians: bool = False
) -> dict[str, ColumnSummary]:
    """Summarise `columns` in one pass (two with `medians`), omitting any that have no values."""
    if not columns:
        return {}
    cells = stack_numbers(df, columns)
    aggs = [
        F.expr("count(value) AS n"),
        F.expr("count_if(value IS NULL) AS missing"),
        F.expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
        F.expr("IF(min(value) = max(value), 0D, stddev_pop(value)) AS deviation"),
    ]
    if medians:
        sketch = F.percentile_approx("value", list(MEDIAN_BRACKET), SKETCH_ACCURACY)
        aggs.append(sketch.alias("bracket"))
    stats = sorted(row for row in cells.groupBy("slot").agg(*aggs).collect() if row.n)
    median_by_slot = {}
    if medians and stats:
        bounds = {row.slot: row.bracket for row in stats}
        median_by_slot = _compute_medians(
            cells, len(columns), bounds, sum(row.n for row in stats)
        )
    return {
        columns[row.slot]: ColumnSummary(
            row.n, row.missing, row.mean, row.deviation, median_by_slot.get(row.slot)
        )
        for row in stats
    }


def _compute_medians(
    cells: DataFrame, slots: int, bounds: Mapping[int, Sequence[float]], n_values: int
) -> dict[int, float]:
    """Compute exact medians. Clamping to `bounds` reduces cardinality but preserves the median."""
    lows, highs = zip(*(bounds.get(slot, (0.0, 0.0)) for slot in range(slots)))
    low, high = (F.get(vector_literal(limits), "slot") for limits in (lows, highs))
    clamped = cells.dropna().withColumn(
        "value", F.least(F.greatest("value", low), high)
    )
    if n_values * BRACKET_SHARE > MAX_COLLECTED_VALUES:
        ranked = rank_values(clamped, "value", ["slot"])
        return dict(ranked.groupBy("slot").agg(quantile("value", 0.5)).collect())

    counts_pdf = clamped.groupBy("slot", "value").count().toArrow().to_pandas()
    medians = {}
    for slot, value_counts in counts_pdf.sort_values("value").groupby("slot"):
        ranks = value_counts["count"].to_numpy().cumsum()
        mid_indices = np.searchsorted(
            ranks, [(ranks[-1] - 1) // 2, ranks[-1] // 2], side="right"
        )
        medians[slot] = float(value_counts["value"].iloc[mid_indices].mean())
    return medians
