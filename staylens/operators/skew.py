"""Skew-aware joins, aggregations and writes for data dominated by a few hot keys, such as a crawler's id."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.runtime import checkpointed

# A key is hot if its row count exceeds this session setting.
ROWS_PER_SALT_SETTING = "spark.staylens.skew.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
ROWS_PER_RANGE = 400_000
# Maximum number of keys in the broadcast key-to-partition lookup.
MAX_LISTED_KEYS = 100_000
# Up to this multiple of ROWS_PER_RANGE, sorting in one task is cheaper than shuffling to several.
MAX_RANGES_PER_TASK = 3


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a group can have before it is split."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def repartition_by_balanced_ranges(
    table: DataFrame, *sort_cols: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Range-partition a materialized table evenly for a partitioned write, with at least one partition per core.

    Partitions are sized by row count, because compressed file size is a poor estimate of a task's sort cost.
    If `sort_cols` ends in a unique column, a huge output partition is written by many tasks and a small one by one.

    Args:
        sizes: One row per key of the leading `sort_cols`, with its row count in `size`. This avoids
            counting the table. If no key needs splitting, it also avoids Spark's sampling of range bounds,
            which decodes every column of every row.
    """
    if sizes is None:
        total_rows = table.count()
        max_key_rows = None
        key_count = 0
    else:
        total_rows, max_key_rows, key_count = sizes.agg(
            F.zeroifnull(F.sum("size")), F.max("size"), F.count("*")
        ).first()
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_RANGE),
        table.sparkSession.sparkContext.defaultParallelism,
    )
    target_rows = total_rows / num_partitions
    if not 0 < key_count <= MAX_LISTED_KEYS or max_key_rows > target_rows / 2:
        return table.repartitionByRange(num_partitions, *sort_cols)
    # The last key in a range can overflow it, so leave headroom to keep every partition within the target size.
    return _repartition_on_key_boundaries(
        table, sizes, total_rows, math.ceil(total_rows / (target_rows - max_key_rows))
    )


def _repartition_on_key_boundaries(
    table: DataFrame, sizes: DataFrame, total_rows: int, num_partitions: int
) -> DataFrame:
    """Assign all rows of a key to the range partition that contains its first row."""
    keys = sizes.drop("size").columns
    row_offset = F.sum("size").over(Window.orderBy(*keys)) - F.col("size")
    key_ranges = sizes.select(
        *keys, (row_offset * num_partitions / total_rows).cast("int").alias("range")
    )
    join_condition = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"ranges.{key}")) for key in keys
    ]
    joined = table.alias("rows").join(
        F.broadcast(key_ranges.alias("ranges")), join_condition, "left"
    )
    return (
        joined.select("rows.*", "range")
        .repartitionById(num_partitions, "range")
        .drop("range")
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys, and the number of salt buckets to split each key into."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys by counting rows per key, reading only the key columns.

        A key outside the top `MAX_HOT_KEYS` accounts for at most 1 / `MAX_HOT_KEYS` of the rows,
        and is joined without salting.
        """
        return cls._busiest(
            rows.groupBy(F.xxhash64(*keys).alias("hash")).agg(
                F.count("*").alias("size")
            ),
            keys,
        )

    @classmethod
    def counted_in(cls, table: DataFrame, keys: Sequence[str], size: str) -> Self:
        """Detect hot keys from precomputed counts. `table` has one row per key, with its row count in `size`."""
        return cls._busiest(
            table.select(F.xxhash64(*keys).alias("hash"), F.col(size).alias("size")),
            keys,
        )

    @classmethod
    def _busiest(cls, counts: DataFrame, keys: Sequence[str]) -> Self:
        rows_per_salt = get_max_group_rows(counts.sparkSession)
        top_keys = (
            counts.filter(F.col("size") > rows_per_salt)
            .orderBy(F.desc("size"))
            .take(MAX_HOT_KEYS)
        )
        num_salts = (
            min(top_keys[0].size // rows_per_salt + 1, MAX_SALTS) if top_keys else 1
        )
        return cls(tuple(keys), tuple(row.hash for row in top_keys), num_salts)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.hashes)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Inner- or left-join `rows` to a `table` with few rows per key, salting hot keys across many tasks.

        The salt is a hash of the whole row, or of its `spread_by` columns, so partitioning is deterministic
        across task retries. Duplicate rows share a salt and are left to adaptive query execution, which can
        split them because both sides are shuffled for this join alone.
        """
        if not self.hashes:
            return rows.join(table, list(self.keys), how)
        num_salts = F.when(self.is_hot(), self.salts).otherwise(1)
        salted_rows = rows.withColumn(
            "salt", F.pmod(F.hash(*(spread_by or rows.columns)), num_salts)
        )
        salted_table = table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_rows.join(salted_table, [*self.keys, "salt"], how).drop("salt")

    def with_totals(self, rows: DataFrame, *value_cols: str) -> DataFrame:
        """Add each value column's per-key sum as `total_<col>`, without shuffling a hot key to one partition."""
        if not self.hashes:
            key_window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {f"total_{col}": F.sum(col).over(key_window) for col in value_cols}
            )
        totals = rows.groupBy(*self.keys).agg(
            *(F.sum(col).alias(f"total_{col}") for col in value_cols)
        )
        return self.join(rows, totals)


def repartition_if_oversized(
    rows: DataFrame, keys: Sequence[str], *spread_by: str
) -> DataFrame:
    """Repartition a materialized table only if one of its partitions is too large to sort in a single task.

    Tuning the split size cannot prevent this, because a Parquet row group of any size is read by one task.
    Rows are co-located by key so that they can be aggregated in one pass; hot keys are salted by `spread_by`.
    """
    partition_sizes = (
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_partition_rows, total_rows = partition_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or max_partition_rows <= MAX_RANGES_PER_TASK * ROWS_PER_RANGE:
        return rows
    hot_keys = HotKeys.of(rows, keys)
    salt = [F.when(hot_keys.is_hot(), F.hash(*spread_by))] if hot_keys.hashes else []
    return rows.repartition(math.ceil(total_rows / ROWS_PER_RANGE), *keys, *salt)


def with_totals(rows: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Apply `HotKeys.with_totals` to groups of unbounded size. This evaluates and checkpoints `rows`."""
    rows = checkpointed(rows)
    return HotKeys.of(rows, keys).with_totals(rows, *value_cols)


def with_share(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add column `name`: `value_col` divided by the total for the row's non-null key, or null if that total is 0."""
    return with_totals(rows, keys, value_col).select(
        *rows.columns, F.try_divide(value_col, f"total_{value_col}").alias(name)
    )


def with_share_low_cardinality(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str,
    is_short: bool = False,
) -> DataFrame:
    """Like `with_share`, for low-cardinality keys (e.g. dataset, period) whose totals join without shuffling `rows`.

    Args:
        is_short: Whether `rows` is known to be within `get_max_group_rows`, so that a window can compute the totals.
    """
    if is_short:
        return rows.withColumn(
            name,
            F.try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*keys))),
        )
    rows = checkpointed(rows)
    totals = rows.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    return rows.join(totals, list(keys)).select(
        *rows.columns, F.try_divide(value_col, "total").alias(name)
    )
