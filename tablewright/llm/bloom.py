"""Exact membership tests against a large key set, using a blocked Bloom filter before the join.

Each key hashes to one 512-bit block (a cache line) and sets one bit in each of its eight words
(Putze et al., 2007). A single block lookup rejects nearly all non-member keys.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.rows import pack_row
from tablewright.operators.joins import lookup_join
from tablewright.runtime.sizing import num_blocks_for, is_broadcastable
from tablewright.runtime.storage import materialise

WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast filter's bit array at 64 MB.
MAX_BLOCKS = 2**20


def with_membership(
    df: DataFrame,
    key: str,
    members_df: DataFrame,
    output_col: str,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add `output_col`, true if `key` is non-null and occurs in the single-column `members_df`.

    Only rows that pass the Bloom filter reach the exact hash join; the rest are never shuffled. A
    key set too large for `max_blocks` raises the false positive rate, but the result stays exact.
    """
    keys_df = materialise(members_df.toDF("key").dropna().distinct())
    packed_df = df.select(pack_row(df, [output_col]), named(key).alias("key"))
    probed_df = probe(
        packed_df,
        keys_df,
        min(num_blocks_for(keys_df.count(), KEYS_PER_BLOCK), max_blocks),
    )
    lookup_df = (
        keys_df if is_broadcastable(keys_df) else keys_df.hint("shuffle_hash")
    ).withColumn("found", F.lit(True))
    joined_df = lookup_join(probed_df.filter("possible"), lookup_df, "key", how="left")
    return joined_df.select(
        "row.*", F.col("found").isNotNull().alias(output_col)
    ).union(probed_df.filter("NOT possible").select("row.*", F.lit(False)))


def probe(df: DataFrame, keys_df: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter from `keys_df` and add `possible`, true if a row's `key` passes it."""
    block = F.pmod(F.xxhash64("key"), F.lit(num_blocks))
    masks = dict(zip(WORD_COLUMNS, map(_bit_mask, range(len(WORD_COLUMNS)))))
    bloom_df = keys_df.groupBy(block.alias("block")).agg(
        *(F.bit_or(masks[w]).alias(w) for w in WORD_COLUMNS)
    )
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(masks[word]) != 0 for word in WORD_COLUMNS)
    )
    return df.join(F.broadcast(bloom_df), block == F.col("block"), "left").select(
        *df.columns,
        (F.col("key").isNotNull() & all_bits_set.eqNullSafe(True)).alias("possible"),
    )


def _bit_mask(word: int) -> Column:
    """Return a key's single-bit mask for the given word, chosen by six bits of a second hash."""
    return F.expr(
        f"shiftleft(1L, int(shiftright(xxhash64(key, 'bits'), {6 * word}) & 63))"
    )
