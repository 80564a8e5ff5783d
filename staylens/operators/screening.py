"""Use a Bloom filter to isolate the few rows that need an exact comparison and avoid shuffling the rest."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.runtime import stored

# The Bloom filter uses 64-bit words. At this load factor, the false positive rate is about 3%.
HASHES_PER_WORD = 8
BITS_PER_HASH = 4
MAX_WORDS = 1 << 20


def screened(rows: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a Bloom filter built from `hashes`.

    `hashes` must be materialized and have a single column of 64-bit hashes. Only the filter, capped at
    `MAX_WORDS` words, is broadcast. Exceeding its capacity just increases the false positive rate.
    """
    (hash_col,) = hashes.columns
    word_index = F.pmod(
        hash_col, F.lit(min(hashes.count() // HASHES_PER_WORD + 1, MAX_WORDS))
    ).alias("filter_word")
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright({hash_col}, {58 - 6 * i}) & 63))")
        for i in range(BITS_PER_HASH)
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = stored(
        hashes.groupBy(word_index).agg(F.bit_or(mask).alias("filter_bits")),
        "bloom-filter",
    )
    probed = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "filter_word", "left"
    )
    may_match = F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        ~may_match
    ).select(*rows.columns)
