"""Deterministic exact-size samples and splits, and cross-validation folds.

Rows are selected by a hash of the seed and their key, so results do not depend on row order,
file layout or task retries. A sample is the n rows with the smallest hashes. The threshold is
found from histograms of the hashes and applied as a filter, so no rows are sorted or shuffled.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.runtime.frames import cached

DRAW_BITS = 64
BITS_PER_PASS = 10
MAX_STRATA = 500

QuotaFunction = Callable[[dict[object, int]], Mapping[object, int]]


def draw(key: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash that depends only on the key and the seed."""
    return F.xxhash64(F.lit(seed), named(key))


def assign_fold(key: str, folds: int, seed: int = 42) -> Column:
    """Assign a zero-based cross-validation fold; rows with the same key get the same fold."""
    return F.pmod(draw(key, seed), F.lit(folds)).cast("int")


def sample_exact(
    df: DataFrame, key: str, size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Sample exactly `size` rows (all if fewer) without replacement. `key` must be unique."""
    in_sample, _ = _build_sample_predicate(
        df, key, seed, lambda sizes: {s: min(n, size) for s, n in sizes.items()}
    )
    return df.filter(in_sample)


def collect_sample(
    df: DataFrame, key: str, size: int, rows: int, seed: int = 42
) -> pa.Table:
    """Collect `size` random rows (all if fewer) to the driver; `rows` is the table's row count.

    The hash is independent of the one used for splits, so a training or test set can be sampled
    too. Rows very unlikely to be selected are filtered out at the scan, so that the data sent to
    the driver does not grow with the number of tasks.
    """
    key_hash = F.xxhash64(F.lit("sample"), draw(key, seed))
    fraction = (size + 10 * math.sqrt(size) + 50) / max(rows, 1)
    if fraction < 1:
        candidates = df.filter(key_hash < int((fraction - 0.5) * 2**DRAW_BITS))
        sample = candidates.orderBy(key_hash).limit(size).toArrow()
        if sample.num_rows == size:
            return sample
    return df.orderBy(key_hash).limit(size).toArrow()


def holdout_split(
    df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `is_test`, true for exactly `test_share` of the rows, rounded up.

    `key` must be unique. The training and test set sizes are added as `n_train` and `n_test`.
    """
    is_test, sizes = _build_sample_predicate(
        df, key, seed, lambda sizes: proportional_quotas(sizes, test_share)
    )
    n_rows = sum(sizes.values())
    n_test = _test_size(n_rows, test_share)
    return df.withColumns(
        {
            "is_test": is_test,
            "n_train": F.lit(n_rows - n_test).cast("bigint"),
            "n_test": F.lit(n_test).cast("bigint"),
        }
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float = 0.2,
    seed: int = 42,
    max_classes: int = MAX_STRATA,
) -> DataFrame:
    """Split like `holdout_split`, stratified by `label`; `class_test_rows` is each class's quota.

    Raises ValueError beyond `max_classes` classes, as about 1,000 counts are collected per class.
    """
    stratum = named(label)
    quota_fn = partial(proportional_quotas, share=test_share)
    is_test, sizes = _build_sample_predicate(
        df, key, seed, quota_fn, stratum, max_classes
    )
    quota = _lookup_by_stratum(stratum, quota_fn(sizes))
    return df.withColumns({"is_test": is_test, "class_test_rows": quota})


def group_split(
    df: DataFrame, group: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `is_test`, true for all rows in `test_share` of the groups; no group spans both sets."""
    with cached(df.select(named(group)).distinct()) as groups:
        is_test, _ = _build_sample_predicate(
            groups, group, seed, lambda s: proportional_quotas(s, test_share)
        )
    return df.withColumn("is_test", is_test)


def proportional_quotas(sizes: Mapping[object, int], share: float) -> dict[object, int]:
    """Allocate `share` of all rows, rounded up, across classes by the largest remainder method."""
    n_rows = sum(sizes.values())
    total_quota = _test_size(n_rows, share)
    quotas = {label: size * total_quota // n_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda c: (-(sizes[c] * total_quota % n_rows), c is None, c)
    )
    for label in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _test_size(rows: int, share: float) -> int:
    if not 0 <= share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {share}")
    return math.ceil(rows * Fraction(str(share)))


def _build_sample_predicate(
    df: DataFrame,
    key: str,
    seed: int,
    quota_fn: QuotaFunction,
    stratum: Column | None = None,
    max_strata: int = 1,
) -> tuple[Column, dict[object, int]]:
    """Return a predicate selecting the smallest hashes in each stratum, and the stratum sizes.

    Each pass counts hashes by a longer prefix, within the prefix that contains the threshold,
    reducing the candidates by a factor of about 1,000.
    """
    stratum = F.lit(True) if stratum is None else stratum
    key_hash = draw(key, seed)
    shift = DRAW_BITS - BITS_PER_PASS
    counts = _count_by_prefix(df, stratum, key_hash, shift, max_strata)
    sizes = {
        label: sum(prefix_counts.values()) for label, prefix_counts in counts.items()
    }
    remaining = {label: quota for label, quota in quota_fn(sizes).items() if quota > 0}

    while True:
        thresholds, max_candidates = {}, 0
        for label in remaining:
            for prefix, count in sorted(counts[label].items()):
                if remaining[label] <= count:
                    thresholds[label] = prefix
                    max_candidates = max(
                        max_candidates, count if remaining[label] < count else 0
                    )
                    break
                remaining[label] -= count
        hash_prefix = F.shiftright(key_hash, shift)
        threshold = _lookup_by_stratum(stratum, thresholds)
        if not max_candidates or shift == 0:
            return F.coalesce(hash_prefix <= threshold, F.lit(False)), sizes
        shift = (
            0 if max_candidates <= 2 ** BITS_PER_PASS else max(0, shift - BITS_PER_PASS)
        )
        counts = _count_by_prefix(
            df.filter(hash_prefix == threshold), stratum, key_hash, shift, max_strata
        )


def _count_by_prefix(
    df: DataFrame, stratum: Column, number: Column, shift: int, max_strata: int
) -> dict:
    histogram = df.groupBy(
        stratum.alias("stratum"), F.shiftright(number, shift)
    ).count()
    counts = {}
    for label, prefix, count in histogram.take(max_strata * 2**BITS_PER_PASS + 1):
        counts.setdefault(label, {})[prefix] = count
    if len(counts) > max_strata:
        raise ValueError(
            f"Cannot stratify by a column with more than {max_strata} classes"
        )
    return counts


def _lookup_by_stratum(stratum: Column, values: Mapping[object, int]) -> Column:
    cases = (
        F.when(stratum.eqNullSafe(label), value) for label, value in values.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("bigint"))
