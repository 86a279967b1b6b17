"""Hamming-distance similarity self-join on 64-bit fingerprints, using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a segment from which every chain of l consecutive segments differs in at most l * d / m bits
(Qin and Xiao, "Pigeonring", 2018). These thresholds allow only a few combinations of differing
segments. For each combination, the remaining segments must be equal and form an equi-join key.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup_join
from tablewright.runtime.frames import local_frame, union_all
from tablewright.runtime.storage import materialise

BITS = 64
ALL_BITS = 2**BITS - 1
# Using distance + 3 segments gives a 38-bit join key at distance 2.
SPARE_SEGMENTS = 3
BUCKET_SIZE = 64
BUCKET_COLUMNS = ["start", "free", "key"]


class Ring:
    """The set bits of a mask, split into a ring of segments for a given Hamming distance."""

    def __init__(self, mask: int, distance: int):
        bits = [1 << position for position in range(BITS) if mask >> position & 1]
        self.mask = mask
        self.size = distance + SPARE_SEGMENTS
        boundaries = [len(bits) * index // self.size for index in range(self.size + 1)]
        self.segments = [
            sum(bits[start:end]) for start, end in zip(boundaries, boundaries[1:])
        ]
        # Omit the full-length chain: its threshold is the Hamming distance check itself.
        self.budgets = [
            length * distance // self.size for length in range(1, self.size)
        ]

    def chain(self, start: int) -> list[int]:
        """Return the segments in ring order, beginning at `start`."""
        return self.segments[start:] + self.segments[:start]

    def openings(self) -> Iterator[tuple[int, int]]:
        """Yield `(start, mask)` for each maximal set of bits that the thresholds allow to differ."""
        for start in range(self.size):
            chain = self.chain(start)
            for free_segments in combinations(range(self.size - 1), self.budgets[-1]):
                if all(
                    self.budgets[index] > errors
                    for errors, index in enumerate(free_segments)
                ):
                    yield start, chain[-1] + sum(
                        chain[index] for index in free_segments
                    )

    def within_budgets(self, start: Column, diff_bits: Column) -> Column:
        """Check that every chain beginning at `start` is within its threshold of differing bits."""
        masks_by_length = zip(
            *(accumulate(self.chain(index)) for index in range(self.size))
        )
        checks = (
            F.bit_count(
                diff_bits.bitwiseAND(F.lit(list(map(_to_signed, masks)))[start])
            )
            <= threshold
            for masks, threshold in zip(masks_by_length, self.budgets)
        )
        return reduce(and_, checks)


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return all pairs of distinct `fingerprint` values within `distance` bits, as `low` and `high`.

    The input must be deduplicated. Candidate pairs share a bucket and are pruned by the chain
    thresholds before the full Hamming check. Buckets over `bucket_size` are split, never truncated.
    """
    ring = Ring(ALL_BITS, distance)
    entries = _build_bounded_buckets(fingerprints, distance, bucket_size)
    low, high = (
        entries.select(*BUCKET_COLUMNS, F.col("fingerprint").alias(n))
        for n in ("low", "high")
    )
    diff_bits = F.col("low").bitwiseXOR(F.col("high"))
    return (
        low.join(high, BUCKET_COLUMNS)
        .filter(F.col("low") < F.col("high"))
        .filter(ring.within_budgets(F.col("start"), diff_bits))
        .filter(F.bit_count(diff_bits) <= distance)
        .select("low", "high")
        .distinct()
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, distance: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every pair within `distance` shares one.

    Fingerprints in an oversized bucket differ only in its `free` bits, so they are rebucketed using
    a new ring over those bits. This terminates after a few iterations, once too few free bits remain
    for a bucket to hold many distinct fingerprints.
    """
    spark = fingerprints.sparkSession
    start_masks = list(Ring(ALL_BITS, distance).openings())
    structs_sql = ", ".join(
        f"({start}, {_to_signed(free)}L)" for start, free in start_masks
    )
    pending = fingerprints.selectExpr(
        "fingerprint", f"inline(array({structs_sql})) AS (start, free)"
    )
    masks, finalised = {free for _, free in start_masks}, []
    while True:
        pending = pending.withColumn("key", F.expr("fingerprint & ~free"))
        splittable = pending.filter(F.bit_count("free") > distance)
        bucket_counts = splittable.groupBy(
            F.struct(*BUCKET_COLUMNS).alias("bucket")
        ).count()
        oversized = materialise(bucket_counts.filter(F.col("count") > bucket_size))
        if oversized.isEmpty():
            return union_all([*finalised, pending])
        flagged = lookup_join(
            pending.withColumn("bucket", F.struct(*BUCKET_COLUMNS)),
            oversized,
            "bucket",
            how="left",
        )
        finalised.append(flagged.filter("count IS NULL").select(pending.columns))
        splits = {
            (mask, free)
            for mask in masks
            for _, free in Ring(mask, distance).openings()
        }
        submasks = local_frame(
            spark, [tuple(map(_to_signed, s)) for s in splits], "free long, finer long"
        )
        rebucketed = flagged.filter("count IS NOT NULL").join(
            F.broadcast(submasks), "free"
        )
        rebucketed = rebucketed.selectExpr("fingerprint", "start", "finer AS free")
        pending = materialise(rebucketed.distinct())
        masks = {free for _, free in splits}


def _to_signed(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask
