"""Time-ordered operations that avoid processing a key's entire history in a single task.

Time is split into blocks, and window functions are partitioned by key and block. Bounded lookbacks use rows
replicated from neighboring blocks; unbounded lookbacks use one summary row for all preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metric_windows.columns import START
from metric_windows.functions.times import HOUR_MS

BLOCK = "time_block"
BLOCK_MICROS = HOUR_MS * 1_000
MIN_TIME_MICROS = -(2**62)


def block_start(micros: Column) -> Column:
    """Return the start of the block containing a timestamp, in microseconds."""
    return micros - F.pmod(micros, F.lit(BLOCK_MICROS))


def in_own_block(time_col: Column | str = START) -> Column:
    """Return a predicate that is false for rows replicated into other blocks by ``assign_overlapping_blocks``."""
    return block_start(F.unix_micros(time_col)) == F.col(BLOCK)


def assign_overlapping_blocks(
    df: DataFrame, before_ms: int = 0, after_ms: int = 0
) -> DataFrame:
    """Assign windowed rows to blocks, replicating rows up to ``before_ms`` before and ``after_ms`` after each block."""
    start = F.unix_micros(START)
    first_block = block_start(start - after_ms * 1_000)
    last_block = block_start(start + before_ms * 1_000)
    return df.withColumn(
        BLOCK, F.explode(F.sequence(first_block, last_block, F.lit(BLOCK_MICROS)))
    )


def time_ordered_window(*keys: str) -> WindowSpec:
    """Return a window spec partitioned by ``keys`` and block, ordered by window start."""
    return hash_partitioned_window(*keys, BLOCK).orderBy(F.unix_millis(START))


def hash_partitioned_window(*keys: str) -> WindowSpec:
    """Like ``Window.partitionBy``, but lead with a hash of the keys to speed up sorting ids with a common prefix."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def as_of_join(
    left_df: DataFrame,
    left_time: Column,
    right_df: DataFrame,
    right_time: Column,
    value: Column,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` among right rows with matching keys and ``right_time <= left_time``.

    ``left_time`` is evaluated on ``left_df``, ``right_time`` and ``value`` on ``right_df``; both times are in
    microseconds. Unlike a range join, this never builds a per-key cross product. The only window spanning a whole
    key reads one row per block, so Spark's warning about an unpartitioned window is harmless here.
    """
    left_df = left_df.withColumns(
        {"instant": left_time, BLOCK: block_start(left_time), "is_row": F.lit(True)}
    )
    right_df = right_df.groupBy(*keys, right_time.alias("instant")).agg(
        F.max(value).alias(output_col)
    )
    right_df = right_df.withColumn(BLOCK, block_start(F.col("instant")))

    left_blocks = left_df.select(*keys, BLOCK).distinct()
    blocks = right_df.unionByName(left_blocks, allowMissingColumns=True).groupBy(
        *keys, BLOCK
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = blocks.agg(F.max(output_col).alias(output_col)).withColumns(
        {output_col: F.max(output_col).over(preceding_blocks), "instant": F.col(BLOCK)}
    )

    running_window = Window.partitionBy(*keys, BLOCK).orderBy("instant")
    merged_df = left_df.unionByName(
        right_df.unionByName(carry_forward_df), allowMissingColumns=True
    )
    return (
        merged_df.withColumn(output_col, F.max(output_col).over(running_window))
        .filter("is_row")
        .drop("instant", "is_row")
    )
