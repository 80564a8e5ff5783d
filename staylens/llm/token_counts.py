"""Exact token statistics from a histogram of document lengths.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is comparatively tiny.
Its suffix sums give totals, quantiles and the tokens retained under any context limit, without re-tokenizing.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import map_in_slices
from staylens.llm.frames import text_or_empty, with_running_totals
from staylens.llm.tokenizing import TEXT_SLICE_BYTES, TextEncoder
from staylens.llm.words import broadcast_vocabulary
from staylens.runtime import stored


def with_token_counts(documents_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full text using a `tokenizers` file. Null texts have 0 tokens."""
    get_encoder = broadcast_vocabulary(
        documents_df.sparkSession, vocabulary_path, TextEncoder
    )

    @F.arrow_udf("int")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return map_in_slices(
            lambda chunk: pc.list_value_length(get_encoder().encode(chunk)),
            texts,
            TEXT_SLICE_BYTES,
        )

    return documents_df.withColumn(
        "n_tokens", count_tokens(text_or_empty()).cast("long")
    )


def length_histogram(
    documents_df: DataFrame, vocabulary_path: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct token count `n_tokens` within each group of `group_cols`.

    Every row is counted, including duplicates. Null and empty texts have length 0, null keys form their
    own group, other columns are ignored, and empty input returns no rows.

    Returns:
        The group columns and `n_tokens`, with
        `n_documents` of exactly that length;
        `documents_at_least` and `tokens_at_least`, the suffix sums over this and all greater lengths;
        `truncated_tokens`, the tokens remaining if every document is truncated to this length;
        `quantile`, the fraction of documents of at most this length;
        `total_documents` and `total_tokens` of the group.
    """
    lengths_df = (
        with_token_counts(documents_df, vocabulary_path)
        .groupBy(*group_cols, "n_tokens")
        .agg(F.count("*").alias("n_documents"))
    )
    measures = {
        "documents": F.col("n_documents"),
        "tokens": F.col("n_documents") * F.col("n_tokens"),
    }
    suffix_sums_df = with_running_totals(
        stored(lengths_df, "lengths"), group_cols, [F.desc("n_tokens")], measures
    )
    return suffix_sums_df.select(
        *group_cols,
        "n_tokens",
        "n_documents",
        F.col("running_documents").alias("documents_at_least"),
        F.col("running_tokens").alias("tokens_at_least"),
        F.expr(
            "total_tokens - running_tokens + n_tokens * running_documents AS truncated_tokens"
        ),
        F.expr(
            "(total_documents - running_documents + n_documents) / total_documents AS quantile"
        ),
        "total_documents",
        "total_tokens",
    )


def truncated_totals(
    histogram_df: DataFrame, limits: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the truncated documents and the tokens kept and lost, for each group and `context_limit`."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    is_truncated = F.col("n_tokens") > F.col("context_limit")
    tokens_lost = F.col("tokens_at_least") - F.col("context_limit") * F.col(
        "documents_at_least"
    )
    return (
        histogram_df.withColumn(
            "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
        )
        .groupBy(*group_cols, "context_limit", "total_tokens")
        .agg(
            F.max(F.when(is_truncated, F.col("documents_at_least")).otherwise(0)).alias(
                "documents_cut"
            ),
            F.max(F.when(is_truncated, tokens_lost).otherwise(0)).alias("tokens_lost"),
        )
        .select(
            *group_cols,
            "context_limit",
            "documents_cut",
            F.expr("total_tokens - tokens_lost AS tokens_kept"),
            "tokens_lost",
        )
    )


def length_quantiles(
    histogram_df: DataFrame,
    probabilities: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return, per group and `share`, the smallest `n_tokens` that covers at least that fraction of documents."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("a share must be between 0 and 1")
    return (
        histogram_df.withColumn(
            "share", F.explode(F.lit(sorted(set(probabilities))).cast("array<double>"))
        )
        .filter("quantile >= share")
        .groupBy(*group_cols, "share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
