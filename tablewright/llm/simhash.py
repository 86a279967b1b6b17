"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import named, row_hash
from tablewright.llm.batches import as_text, map_text_batches, to_python_list
from tablewright.llm.components import connected_components
from tablewright.llm.pigeonring import BITS, find_hamming_pairs
from tablewright.llm.rows import pack_row
from tablewright.operators.joins import lookup_join
from tablewright.runtime.storage import materialise

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
# The largest batch that cannot overflow a uint16 counter.
SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column | str, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a `bigint`.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes, including duplicates. A text with fewer
    than `shingle_words` words forms a single shingle. Null, empty or blank text hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = to_python_list(texts.cast(pa.large_binary()))
        return pa.array(
            [_compute_fingerprint(data, shingle_words) for data in encoded], pa.int64()
        )

    return map_text_batches(fingerprint_batch, text, "bigint")


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id` (its group's smallest key).

    Groups are connected components, with an edge between fingerprints that differ in at most
    `max_distance` bits. Texts with no words are grouped like any other, and duplicate rows are
    preserved. Rows with a null key are grouped too, but `component_id` is null only if all keys in
    the group are null. Other columns are ignored, and empty input returns no rows.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so its
    cost depends on the number of distinct fingerprints rather than on group size.
    """
    fingerprints_df = materialise(
        docs.select(
            named(key).alias("id"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    clustered_df = _cluster_fingerprints(fingerprints_df, max_distance)
    groups_df = lookup_join(
        clustered_df.drop("first_id"), _get_component_ids(clustered_df), "root"
    ).drop("root")
    return lookup_join(fingerprints_df, groups_df, "fingerprint").select(
        F.col("id").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest key is kept, with nulls ordered last. Keys need not be unique:
    different texts with the same key are separate documents. Ties between rows with the same key
    and text are broken deterministically. Empty input returns no rows.
    """
    identity = F.struct(
        named(key).isNull().alias("unnamed"),
        named(key).alias("key"),
        F.xxhash64(as_text(text)).alias("content"),
    )
    fingerprints_df = docs.select(
        identity.alias("id"), simhash(text, shingle_words).alias("fingerprint")
    )
    component_ids_df = _get_component_ids(
        _cluster_fingerprints(fingerprints_df, max_distance)
    )
    representatives_df = component_ids_df.select(
        F.col("component_id").alias("identity")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("tie"))
    # Cast to the exact type of the stored identities so the join reuses the window's partitioning.
    packed_df = docs.select(
        identity.cast(representatives_df.dtypes[0][1]),
        row_hash(docs),
        pack_row(docs, []),
    )
    deduplicated_df = (
        packed_df.toDF("identity", "tie", "row")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated_df.join(representatives_df, "identity").select("row.*")


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first_id` and its component's `root`."""
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    roots_df = connected_components(find_hamming_pairs(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    return distinct_df.join(roots_df, "fingerprint", "left").selectExpr(
        "fingerprint", "first_id", "coalesce(root, fingerprint) AS root"
    )


def _get_component_ids(clustered_df: DataFrame) -> DataFrame:
    return clustered_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
