"""Earliest-deadline-first Pfair scheduling, computed with only sorts and running counts.

Blocks are ranked by deadline. A slot goes to one of the top r blocks if and only if one of them is
pending, regardless of their relative order, which a running count of their releases minus the slots
detects. A single window can therefore assign every slot to one of a few rank bands. Each band is
then an independent scheduling problem over its own slots and is split recursively until it holds a
single block. The cost per slot is independent of the number of sources.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordering import with_position
from tablewright.runtime.sizing import num_blocks_for, shuffle_partitions
from tablewright.runtime.storage import materialise

MAX_BANDS = 16
# Bands with more slots than this are split into time chunks to limit the window partition size.
SLOTS_PER_RANGE = 65_536
CHUNKS_PER_PARTITION = 8


def release(block: Column, tickets: Column, period: int) -> Column:
    """Return the earliest slot in which a stream's `block` can be scheduled."""
    return _floor_divide(_widen_precision(block) * period, tickets)


def deadline(block: Column, tickets: Column, period: int) -> Column:
    """Return the slot before which a stream's `block` must be scheduled."""
    return _floor_divide(_widen_precision(block + 1) * period + tickets - 1, tickets)


def schedule(
    streams: DataFrame, period: int, num_slots: int, tiebreaks: Sequence[Column]
) -> DataFrame:
    """Return the scheduled `stream` and its `turn` for each `phase` below `num_slots`.

    `streams` has one row per `stream`, with `tickets` summing to `period`. Blocks with equal
    deadlines are ordered by `tiebreaks`.
    """
    blocks = _released_blocks(streams, period, num_slots)
    due_slot = deadline(F.col("turn"), F.col("tickets"), period)
    ranked = with_position(
        blocks.withColumn("due", due_slot), [F.col("due"), *tiebreaks]
    ).select(
        "stream",
        "turn",
        (F.col("place") - 1).alias("rank"),
        release(F.col("turn"), F.col("tickets"), period).alias("time"),
    )
    ranked = materialise(ranked)
    count = max(ranked.count(), 2)
    num_levels = math.ceil(math.log(count, MAX_BANDS))
    fanout = int(count ** (1 / num_levels)) + 1
    slots = streams.sparkSession.range(num_slots).selectExpr("0L AS band", "id AS time")
    for level in reversed(range(num_levels)):
        width = fanout**level
        chunk_size = (
            _chunk_size(streams, num_slots)
            if min(width * fanout, count) > SLOTS_PER_RANGE
            else None
        )
        slots = _assign_slots_to_subbands(slots, ranked, fanout, width, chunk_size)
    return ranked.drop("time").join(slots.toDF("rank", "phase"), "rank").drop("rank")


def _released_blocks(streams: DataFrame, period: int, num_slots: int) -> DataFrame:
    """Explode each stream into one row per released `turn`, spreading long streams across tasks."""
    num_turns = _floor_divide(
        _widen_precision(F.col("tickets")) * num_slots + period - 1, F.lit(period)
    )
    turn_ranges = streams.withColumn("last", num_turns - 1).withColumn(
        "first", F.expr(f"explode(sequence(0, last, {SLOTS_PER_RANGE}))")
    )
    num_tasks = min(
        num_blocks_for(num_slots, SLOTS_PER_RANGE),
        shuffle_partitions(streams.sparkSession),
    )
    turn = F.expr(
        f"explode(sequence(first, least(first + {SLOTS_PER_RANGE - 1}, last))) AS turn"
    )
    return turn_ranges.repartition(num_tasks, "stream", "first").select(
        *streams.columns, turn
    )


def _chunk_size(streams: DataFrame, num_slots: int) -> int:
    max_chunks = CHUNKS_PER_PARTITION * shuffle_partitions(streams.sparkSession)
    return max(
        SLOTS_PER_RANGE // CHUNKS_PER_PARTITION, num_blocks_for(num_slots, max_chunks)
    )


def _assign_slots_to_subbands(
    slots: DataFrame, ranked: DataFrame, fanout: int, width: int, chunk_size: int | None
) -> DataFrame:
    """Assign each slot to one of its band's `fanout` sub-bands, each spanning `width` ranks.

    The running sum `walk{n}` increases when a block in sub-bands 0..n is released and decreases at
    every slot. At a new minimum, none of those blocks is pending, so the slot goes to a later sub-band.
    """
    subbands = range(fanout - 1)
    releases = ranked.selectExpr(
        f"rank div {width * fanout} AS band",
        "time",
        "false AS is_slot",
        *(f"bigint(rank div {width} % {fanout} <= {n}) AS step{n}" for n in subbands),
    )
    step_sums = [F.sum(f"step{n}").alias(f"step{n}") for n in subbands]
    if chunk_size:
        releases = releases.groupBy("band", "time", "is_slot").agg(*step_sums)
    events = releases.union(
        slots.selectExpr("band", "time", "true", *["-1L"] * len(subbands))
    )
    events = events.withColumn(
        "stretch", F.expr(f"time div {chunk_size}" if chunk_size else "0")
    )

    window = Window.partitionBy("band", "stretch").orderBy("time", "is_slot")
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    with_sums = events.withColumns(
        {f"walk{n}": F.sum(f"step{n}").over(cumulative) for n in subbands}
    )
    with_minima = with_sums.withColumns(
        {f"low{n}": F.min(f"walk{n}").over(preceding) for n in subbands}
    )
    if chunk_size:
        minima = (F.min(f"walk{n}").alias(f"low{n}") for n in subbands)
        prior_minima = _prefix_minima(
            with_sums.groupBy("band", "stretch").agg(*step_sums, *minima), subbands
        )
        with_minima = with_minima.join(materialise(prior_minima), ["band", "stretch"])
    idle_flags = (
        f"int(walk{n} < least(low{n}, {f'floor{n}' if chunk_size else 0}))"
        for n in subbands
    )
    band_expr = f"band * {fanout} + {' + '.join(idle_flags)} AS band"
    assigned = with_minima.filter("is_slot").selectExpr(band_expr, "time")
    return materialise(assigned) if chunk_size else assigned


def _prefix_minima(chunks: DataFrame, subbands: range) -> DataFrame:
    """Return each running sum's minimum before each chunk, relative to its value at the chunk start."""
    window = Window.partitionBy("band").orderBy("stretch")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {
        f"start{n}": F.coalesce(F.sum(f"step{n}").over(preceding), F.lit(0))
        for n in subbands
    }

    def relative_minimum(n: int) -> Column:
        minimum = F.least(F.min(F.expr(f"start{n} + low{n}")).over(preceding), F.lit(0))
        return (minimum - F.col(f"start{n}")).alias(f"floor{n}")

    return chunks.withColumns(offsets).select(
        "band", "stretch", *map(relative_minimum, subbands)
    )


def _widen_precision(value: Column) -> Column:
    """Cast to decimal so that multiplying by any 64-bit integer cannot overflow."""
    return value.cast("decimal(19, 0)")


def _floor_divide(value: Column, divisor: Column) -> Column:
    """Divide and round down, returning null if the quotient would overflow 64 bits."""
    return F.when(
        value < _widen_precision(divisor) * (2**63 - 1),
        F.call_function("div", value, divisor),
    )
