"""Column expressions and DataFrame transformations shared by corpus operators, using only built-in Spark functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.runtime import stored

# Words are delimited by ASCII whitespace. Symbols are characters typical of markup and spam.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def digest(value: Column) -> Column:
    """Return a collision-resistant 128-bit hash (truncated SHA-256) of a string or binary column."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def document_key(text_digest: Column) -> Column:
    """Build a non-null join key from the text digest and `doc_id`."""
    return F.concat(
        text_digest,
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"),
    )


def uniform_hash(*cols: Column | str) -> Column:
    """Hash columns to a uniform value in the open interval (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive cumulative sum (`running_<name>`) and a total (`total_<name>`) of each measure per key.

    Keys may be null, or `keys` may be empty for a global sum. To handle skew, rows are range-partitioned evenly and
    summed within each partition, so even a hot key sends only one row per partition through a single task.
    """
    group_key = F.struct(F.lit(0), *keys).alias("same_key")
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "sorted_range", F.spark_partition_id()
    )
    ranged_df = stored(ranged_df, "ranges").select("*", group_key)
    range_keys = ["same_key", "sorted_range"]
    key_window = Window.partitionBy("same_key")
    preceding_window = key_window.orderBy("sorted_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = ranged_df.groupBy(*range_keys).agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(key_window).alias(f"total_{name}") for name in measures),
    )
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsums = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(measures[name]).over(window)
        for name in measures
    }
    return ranged_df.join(offsets_df, range_keys).withColumns(cumsums).drop(*range_keys)


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per key. Unlike `dropDuplicates`, the result stays partitioned for a join on `keys`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        df.withColumn("place_in_key", row_number)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )
