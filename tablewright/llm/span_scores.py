"""Precision and recall metrics for evaluating a span detector before using it for masking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import as_column

COUNT_COLUMNS = ("n_labelled", "n_found", "n_right")


def compute_span_scores(
    df: DataFrame, predicted: Column | str, labelled: Column | str = "spans"
) -> DataFrame:
    """Return `n_labelled`, `n_found`, `n_right`, `precision` and `recall` for each span `kind`.

    Both columns are arrays of structs with `kind`, `start` and `end`. A predicted span is a true
    positive if a label in the same row matches all three fields. Null arrays are treated as empty,
    spans with a null field are dropped, and spans are deduplicated within each array. Duplicate
    rows are counted separately, other columns are ignored, and empty input returns no rows.
    A metric is null if its denominator is zero. Only the per-kind counts are shuffled.
    """
    spans_df = df.select(as_column(labelled), as_column(predicted)).toDF(
        "labelled", "found"
    )
    label_keys = _distinct_span_keys("labelled")
    predicted_keys = _distinct_span_keys("found")
    key_sets_df = spans_df.select(
        label_keys, predicted_keys, F.array_intersect(label_keys, predicted_keys)
    ).toDF(*COUNT_COLUMNS)
    keys_df = key_sets_df.unpivot([], list(COUNT_COLUMNS), "tally", "keys").select(
        "tally", F.explode("keys")
    )
    counts_df = keys_df.groupBy(F.split("col", ":", 3)[2].alias("kind")).agg(
        *(F.count_if(F.col("tally") == name).alias(name) for name in COUNT_COLUMNS)
    )
    denominators = {"precision": "n_found", "recall": "n_labelled"}
    return counts_df.withColumns(
        {name: F.try_divide("n_right", column) for name, column in denominators.items()}
    )


def _distinct_span_keys(spans_column: str) -> Column:
    """Encode spans as distinct strings, since Spark hashes strings but compares structs pairwise."""
    keys = f"transform({spans_column}, s -> concat(string(s.start), ':', string(s.end), ':', s.kind))"
    return F.array_distinct(F.array_compact(F.expr(keys)))
