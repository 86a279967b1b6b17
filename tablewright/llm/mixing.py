"""Interleave sources in target proportions with Pfair scheduling, using only DataFrame operations.

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due by slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. This
guarantees every source more than w * t - 1 and fewer than w * t + 1 of the first t slots
(Baruah et al., "Proportionate Progress", 1996). With rational weights the schedule is periodic, so
at most one period is computed and each block's slot is derived from it arithmetically.
"""

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import named, row_hash
from tablewright.llm.pfair import deadline, release, schedule
from tablewright.llm.rows import fetch_rows, pack_row
from tablewright.operators.joins import find_hot_keys
from tablewright.runtime.frames import local_frame
from tablewright.runtime.sizing import (
    num_blocks_for,
    is_broadcastable,
    shuffle_partitions,
)
from tablewright.runtime.storage import materialise

# Maximum schedule period, chosen so that slot numbers fit in 64 bits.
RESOLUTION = 10**18
MAX_BROADCAST_SLOTS = 5000
BUCKETS_PER_PARTITION = 8
BUCKET_COLUMNS = ["stream", "floor", "part"]
OUTPUT_COLUMNS = (
    "weight",
    "block",
    "start",
    "end",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    slots: int | None = None,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    size: Column | None = None,
    block_size: int = 1,
    resolution: int = RESOLUTION,
    seed: int = 42,
) -> DataFrame:
    """Interleave documents into a single stream, with sources in proportion to `weights`.

    Each source's documents are shuffled by a seeded hash of `keys`, concatenated and split into
    blocks of `block_size` units. `size` is a document's length in units, such as characters or
    tokens; it is treated as 1 if omitted, null or less than 1. The result has one row for each
    block that a document overlaps. These columns are added, replacing any of the same name:

    - `weight`: the source's exact proportion. Proportions are only rounded if their common
      denominator exceeds `resolution` (default 10^18), which then sets the precision;
    - `block`, and the range [`start`, `end`) of the document's units that fall in it;
    - the block's `release`, `deadline` and `slot`, and the `position` of `start` in the stream;
    - `in_mix`: whether the slot is among the first `slots`. By default the mix ends at the first
      slot whose source is exhausted; in a longer mix, such slots are left empty. If the mix is
      shorter than one schedule period, blocks past its end may have a null slot.

    Null and unlisted sources share the weight under the key None. A document without a positive
    weight gets one row with null scheduling columns and is excluded from the mix. Rows with
    duplicate keys are treated as separate documents and placed consecutively, in an order that is
    stable across task retries. Empty input produces empty output.

    `weights` may also be a DataFrame with one row per `source` and an integer `quota`, as returned
    by `build_quota_table`. It may list any number of sources, and null is a regular source.

    To handle skew, cumulative offsets are computed within hash ranges of each source. Both
    dominant sources and hot keys are spread across many tasks.
    """
    source_name = named(source).cast("string")
    if isinstance(weights, DataFrame):
        stream = _source_key(source_name)
        streams_df = _build_streams(weights)
        tie_breakers = [F.col("tickets"), F.xxhash64("stream"), F.col("stream")]
        period = streams_df.agg(F.sum("tickets")).first()[0] or 1
    else:
        tickets = _allocate_tickets(weights, resolution)
        stream = _stream_index(source_name, [*tickets, *weights])
        tie_breakers = [F.col("stream")]
        stream_rows = enumerate(tickets.values())
        period = sum(tickets.values())
        streams_df = local_frame(
            docs.sparkSession, stream_rows, "stream int, tickets bigint"
        )
    key_hash = F.xxhash64(F.lit(seed), *map(named, keys))
    rows_df = docs.select(
        pack_row(docs, OUTPUT_COLUMNS),
        stream.alias("stream"),
        key_hash.alias("draw"),
        row_hash(docs).alias("tie"),
        _size_in_units(size).alias("units"),
    )
    rows_df = _assign_buckets(rows_df)
    bucket_sizes_df = rows_df.groupBy(BUCKET_COLUMNS).agg(F.sum("units").alias("units"))
    bucket_offsets_df = bucket_sizes_df.select(
        *BUCKET_COLUMNS, _units_before(["stream"], "floor", "part").alias("base")
    )
    doc_offsets_df = rows_df.join(
        bucket_offsets_df.join(streams_df, "stream", "left"), BUCKET_COLUMNS
    ).withColumn("offset", F.col("base") + _units_before(BUCKET_COLUMNS, "draw", "tie"))
    block_range = F.expr(
        f"sequence(offset div {block_size}, (offset + units - 1) div {block_size})"
    )
    doc_blocks_df = doc_offsets_df.withColumn(
        "block", F.explode_outer(F.when(F.col("tickets") > 0, block_range))
    )

    block_counts_df = bucket_sizes_df.groupBy("stream").agg(
        F.ceil(F.sum("units") / block_size).alias("block")
    )
    max_slots = (
        1 + (block_counts_df.agg(F.sum("block")).first()[0] or 0)
        if slots is None
        else max(slots, 1)
    )
    schedule_df = materialise(
        schedule(streams_df, period, min(period, max_slots), tie_breakers)
    )
    # Broadcast short schedules: they have too few distinct join keys to balance a shuffle join.
    if min(period, max_slots) <= MAX_BROADCAST_SLOTS or is_broadcastable(schedule_df):
        schedule_df = F.broadcast(schedule_df)
    slot = F.expr(f"try_add(try_multiply(block div tickets, {period}), phase)")
    if slots is None:
        first_missing_blocks_df = streams_df.join(
            block_counts_df, "stream", "left"
        ).fillna(0, "block")
        slots = (
            _with_phase(first_missing_blocks_df, schedule_df)
            .agg(F.min(slot))
            .first()[0]
            or 0
        )
    scheduled_blocks_df = _with_phase(doc_blocks_df, schedule_df)
    offset_in_block = F.col("offset") - F.col("block") * block_size
    return scheduled_blocks_df.select(
        "row.*",
        (F.col("tickets") / period).alias("weight"),
        "block",
        F.when(
            offset_in_block.isNotNull(), F.greatest(-offset_in_block, F.lit(0))
        ).alias("start"),
        F.when(
            offset_in_block.isNotNull(), F.least(block_size - offset_in_block, "units")
        ).alias("end"),
        release(F.col("block"), F.col("tickets"), period).alias("release"),
        deadline(F.col("block"), F.col("tickets"), period).alias("deadline"),
        slot.alias("slot"),
        (slot * block_size + F.greatest(offset_in_block, F.lit(0))).alias("position"),
        F.coalesce(slot < slots, F.lit(False)).alias("in_mix"),
    )


def sort_by_mix_position(
    docs: DataFrame, sizes_df: DataFrame, mixed_df: DataFrame
) -> DataFrame:
    """Return the rows of `docs` that start inside the mix, unchanged and sorted by position.

    `sizes_df` is a narrow, materialised DataFrame with the `row_identity` of every row, and
    `mixed_df` is the result of calling `mix_sources` on it. The documents are shuffled once for the
    sort, and once more for the join if their positions are too large to broadcast.
    """
    positions_df = materialise(
        mixed_df.filter("in_mix AND start = 0").select("identity", "position")
    )
    num_partitions = shuffle_partitions(docs.sparkSession)
    range_size = num_blocks_for(
        1 + (positions_df.agg(F.max("position")).first()[0] or 0), num_partitions
    )
    joined_df = fetch_rows(docs, sizes_df, positions_df)
    partitioned_df = joined_df.repartitionById(
        num_partitions, F.expr(f"int(position div {range_size})")
    )
    return partitioned_df.sortWithinPartitions("position").select("row.*")


def build_quota_table(
    docs: DataFrame,
    exponent: float = 0.5,
    source: str = "source",
    size: Column | None = None,
    block_size: int = 1,
) -> DataFrame:
    """Compute a block `quota` per `source`, downsampling large sources so that none dominates.

    The typical size is the geometric mean of the source sizes, weighted by unit count. Sources up
    to that size are included in full; a source r times as large gets r ** `exponent` times the
    typical size. Null is a regular source. The quotas are weights that sum to the mix length.
    """
    doc_sizes_df = docs.select(
        named(source).cast("string").alias("source"),
        _size_in_units(size).alias("units"),
    )
    source_sizes_df = materialise(
        doc_sizes_df.groupBy("source").agg(F.sum("units").alias("units"))
    )
    num_blocks = F.expr(f"(units + {block_size - 1}) div {block_size}")
    geometric_mean = F.exp(F.sum(F.col("units") * F.ln(num_blocks)) / F.sum("units"))
    typical_size = source_sizes_df.agg(geometric_mean).first()[0] or 1.0
    damped_quota = F.rint(typical_size * (num_blocks / typical_size) ** exponent).cast(
        "bigint"
    )
    return source_sizes_df.select(
        "source", F.least(num_blocks, damped_quota).alias("quota")
    )


def collect_damped_quotas(
    docs: DataFrame,
    exponent: float = 0.5,
    source: str = "source",
    size: Column | None = None,
    block_size: int = 1,
    max_sources: int | None = None,
) -> dict[str | None, int]:
    """Collect `build_quota_table` into a dictionary for inspection or manual adjustment.

    If `max_sources` is set, only that many of the largest are listed; the rest are summed under
    the key None.
    """
    quotas_df = build_quota_table(docs, exponent, source, size, block_size)
    ranked_df = quotas_df.filter("source IS NOT NULL").orderBy(
        F.desc("quota"), "source"
    )
    quotas = dict(
        ranked_df.collect() if max_sources is None else ranked_df.take(max_sources)
    )
    remainder = (quotas_df.agg(F.sum("quota")).first()[0] or 1) - sum(quotas.values())
    return quotas | {None: remainder} if remainder else quotas


def _build_streams(quotas_df: DataFrame) -> DataFrame:
    """Return the `stream` key and `tickets` (slots per period) of sources with a positive quota."""
    stream = _source_key(F.col("source").cast("string"))
    tickets = F.col("quota").cast("bigint")
    return materialise(
        quotas_df.filter(tickets > 0).select(stream, tickets).toDF("stream", "tickets")
    )


def _assign_buckets(df: DataFrame) -> DataFrame:
    """Add `floor` (range lower bound) and `part` (salt) to split `draw` into task-sized buckets.

    Each hot `draw` value starts a new range, and its rows are salted into buckets that sort before
    the rest of that range. The salted rows are materialised so that every evaluation and task retry
    sees the same salts.
    """
    key_hash = F.col("draw")
    num_buckets = BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    lower_bound = key_hash.bitwiseAND(-1 << 64 - num_buckets.bit_length())
    if not (hot_keys := [value for value, _ in find_hot_keys(df, "draw")]):
        return df.withColumns({"floor": lower_bound, "part": F.lit(0)})
    hot_lower_bounds = F.filter(
        _json_literal(hot_keys, "array<bigint>"), lambda value: value <= key_hash
    )
    bucketed_df = df.withColumn(
        "floor", F.greatest(lower_bound, F.array_max(hot_lower_bounds))
    )
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(num_buckets))
    salted_df = materialise(
        bucketed_df.filter(key_hash.isin(hot_keys)).withColumn("part", salt)
    )
    return salted_df.union(
        bucketed_df.filter(~key_hash.isin(hot_keys)).withColumn(
            "part", F.lit(num_buckets)
        )
    )


def _allocate_tickets(
    weights: Mapping[str | None, float], resolution: int
) -> dict[str | None, int]:
    """Return each source's slots per period, sorted by name. Floats use their printed value."""
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    names = sorted(filter(weights.get, weights), key=lambda name: (name is None, name))
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total = sum(exact_weights)
    denominator = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)),
        resolution,
    )
    counts = [max(1, round(weight / total * denominator)) for weight in exact_weights]
    divisor = math.gcd(*counts)
    return {name: count // divisor for name, count in zip(names, counts)}


def _with_phase(blocks_df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    index_in_period = F.expr("block % tickets")
    return blocks_df.withColumn("turn", index_in_period).join(
        schedule_df, ["stream", "turn"], "left"
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _stream_index(source: Column, names: list[str | None]) -> Column:
    """Return the source's first index in `names`, falling back to the index of None, then -1."""
    position = F.array_position(_json_literal(names, "array<string>"), source).cast(
        "int"
    )
    return F.when(position > 0, position - 1).otherwise(
        names.index(None) if None in names else -1
    )


def _size_in_units(size: Column | None) -> Column:
    min_size = F.lit(1).cast("bigint")
    return min_size if size is None else F.greatest(size.cast("bigint"), min_size)


def _units_before(partition_cols: list[str], *order_cols: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("units").over(running_window) - F.col("units")


def _json_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
