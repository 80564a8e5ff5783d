"""Order-dependent operations on groups that are too large for a single task.

Each function splits a group into blocks, processes the blocks in parallel and passes only one
summary row per block through a window over the whole group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylens.runtime import checkpointed

BLOCKS_PER_DOUBLING = 64


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` among the preceding rows of the same key.

    This is equivalent to `lag` when every row has a value, and otherwise to an as-of join against
    the rows that do. Rows must be unique on `keys` and `order_by`, and keys must not be null.

    Blocks are range partitions, so they stay roughly equal in size regardless of key or time skew.
    Only the first key in a block needs a value carried over from earlier blocks.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )
    key = F.struct(*keys)
    non_null_row = F.when(
        value.isNotNull(), F.struct(key.alias("key"), *order_by, value.alias("value"))
    )
    last_rows = partitioned.groupBy("block").agg(F.max(non_null_row).alias("last"))
    carryover = F.last("last", ignorenulls=True).over(
        _preceding_frame(Window.orderBy("block"))
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    carryovers = F.broadcast(last_rows.select("block", carryover.alias("carried")))
    local_lag = F.last(value, ignorenulls=True).over(
        _preceding_frame(Window.partitionBy(*keys, "block").orderBy(*order_by))
    )
    preceding = F.coalesce(
        output_col, F.when(F.col("carried.key") == key, F.col("carried.value"))
    )
    # Keep one task per block. Hash partitioning could send several blocks of a hot key to the same task.
    blocks = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "block"
    )
    return (
        blocks.withColumn(output_col, local_lag)
        .join(carryovers, "block")
        .select(*df.columns, preceding.alias(output_col))
    )


def with_row_numbers(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Prepend a global, 1-based `row_no` by numbering rows within each range partition and adding its offset."""
    position_cols = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    partitioned = checkpointed(df.orderBy(*order_by).withColumns(position_cols))
    blocks = partitioned.groupBy("block").agg(
        F.count("*").alias("size"), F.min("place").alias("first_place")
    )
    offset = (
        F.zeroifnull(F.sum("size").over(_preceding_frame(Window.orderBy("block"))))
        - F.col("first_place")
        + 1
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets = F.broadcast(blocks.select("block", offset.alias("shift")))
    return partitioned.join(offsets, "block").select(
        F.expr("CAST(place + shift AS int) AS row_no"), *df.columns
    )


def exact_quantiles(
    histogram: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for each key, with one column per entry in `quantiles`.

    Args:
        histogram: One row per non-null key and non-negative `value`, with its `count`. It is read twice.

    Spark's `percentile` holds all values of a group in one buffer. This function instead counts values in
    logarithmic blocks and sorts only the few blocks that contain a requested rank.
    """
    binned = histogram.withColumn(
        "block", F.floor(F.log2(F.col("value") + 1.0) * BLOCKS_PER_DOUBLING)
    )
    key_window = Window.partitionBy(*keys)
    blocks = (
        binned.groupBy(*keys, "block")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "offset",
            F.zeroifnull(
                F.sum("size").over(_preceding_frame(key_window.orderBy("block")))
            ),
        )
        .withColumn("total", F.sum("size").over(key_window))
    )

    def compute_weight(quantile: float, start_col: str, length_col: str) -> Column:
        """Return the quantile's interpolation weight for `length_col` ranks starting at the 0-based `start_col`."""
        position = (F.col("total") - 1) * quantile
        overlap = F.least(
            position + 1, F.col(start_col) + F.col(length_col)
        ) - F.greatest(position, F.col(start_col))
        return F.greatest(overlap, F.lit(0.0))

    target_blocks = blocks.filter(
        sum(compute_weight(q, "offset", "size") for q in quantiles.values()) > 0
    )
    local_rank = F.sum("count").over(
        _preceding_frame(Window.partitionBy(*keys, "block").orderBy("value"))
    )
    ranked = binned.join(target_blocks, [*keys, "block"]).withColumn(
        "rank", F.col("offset") + F.zeroifnull(local_rank)
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.sum(F.col("value") * compute_weight(q, "rank", "count")).alias(name)
            for name, q in quantiles.items()
        )
    )
