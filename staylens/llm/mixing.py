"""Data source mixing to target weights, using only built-in Spark functions.

Each source contributes as many full epochs as fit within its target. The remainder is filled by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an exponential
variate divided by its quality, and documents are selected in key order until their cumulative size reaches
the remainder.

The sample is defined by one cutoff key per source, so applying a mix never sorts or ranks the texts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    uniform_hash,
    text_or_empty,
    with_running_totals,
)
from staylens.operators.skew import HotKeys
from staylens.runtime import stored

MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0, or a list that is
            cycled over all sources in code point order, with the null source last.
        budget: Target size of the mix, as a multiple of the corpus size.
        max_epochs: Maximum number of copies of a document. Any allocation above a source's capacity is
            redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in [*weights, self.budget]
        ):
            raise ValueError(
                "give at least one weight; weights and budget must be finite and not negative"
            )
        if self.max_epochs < 1 or self.max_epochs != int(self.max_epochs):
            raise ValueError("max_epochs must be a positive whole number")


def word_count() -> Column:
    """Return the word count, the default measure of document size."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def plain_text_score() -> Column:
    """Return the default quality score: 1 for plain prose, 0.5 when 5% of characters are markup symbols."""
    return 1 / (
        1
        + 20.0
        * F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN))
        / (F.length(text_or_empty()) + 1)
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source_key")


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source_name = F.col("source_key.name")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(source_name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = with_running_totals(
        sources, [], [source_name.asc_nulls_last()], {"sources": F.lit(1)}
    )
    weight_index = ((F.col("running_sources") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources until no more reach capacity."""
    capacity = F.col("source_size") * config.max_epochs
    # Decimal sums are order-independent, so reruns produce bit-identical results.
    weight = F.col("weight").cast("decimal(38, 18)")
    allocation, n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation >= capacity
        totals = sources.agg(
            F.count_if(is_capped).alias("full_sources"),
            F.zeroifnull(F.sum("source_size")).alias("size"),
            F.zeroifnull(F.sum(F.when(is_capped, capacity))).alias("given"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.full_sources <= n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(allocation, capacity.cast("double"))
            )
        n_capped = totals.full_sources
        allocation = (
            F.col("weight")
            * float(config.budget * totals.size - totals.given)
            / float(totals.open_weight)
        )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. `sources` holds each source's size, weight, target, full epochs and cutoff key."""

    sources: DataFrame
    _documents: DataFrame
    _key: Column
    _draws: DataFrame
    _large_sources: HotKeys

    def _with_copies(self, keyed_docs: DataFrame) -> DataFrame:
        joined = self._large_sources.join(keyed_docs, self.sources, spread_by=["key"])
        return joined.withColumn(
            "copies",
            F.col("epochs") + F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0),
        )

    def ledger(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (size * copies), source and copies for each input row."""
        return self._with_copies(self._draws).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source_key.name AS source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, once per planned copy."""
        keyed_docs = self._documents.select(
            F.struct("*").alias("document"), _source_key(), self._key.alias("key")
        )
        exploded = self._with_copies(keyed_docs).select(
            "document", F.explode(F.array_repeat(F.lit(0), "copies"))
        )
        return exploded.select("document.*")


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> MixPlan:
    """Plan each document's copy count so that every `source` is as close to its target as whole documents allow.

    A null source is treated as a separate source. A null text has size 0, and a source of size 0 contributes
    nothing. Null or negative sizes count as 0, and documents with non-positive quality are sampled last.
    Sampling keys are derived from the seed, `doc_id` and text, so results are deterministic. Duplicate rows
    each count towards the size but are selected or skipped together. If all weighted sources reach capacity,
    the mix stays below its budget. Empty input produces an empty mix.

    Args:
        size: Document size in budget units, such as a column of token counts. Defaults to the word count.
        quality: A document's sampling weight in its source's final, partial epoch.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    quality = F.nanvl(
        (plain_text_score() if quality is None else quality).cast("double"), F.lit(0.0)
    )
    sampling_key = -F.log(
        uniform_hash(F.lit(config.seed), "doc_id", text_or_empty())
    ) / F.greatest(quality, F.lit(MIN_QUALITY))
    keyed_docs = stored(
        documents.select(
            "doc_id", _source_key(), size.alias("size"), sampling_key.alias("key")
        ),
        "draws",
    )
    hot_sources = HotKeys.of(keyed_docs, ["source_key"])

    source_sizes = keyed_docs.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_targets(
        stored(_with_source_weights(source_sizes, config.weights), "sources"), config
    )
    sources = sources.withColumn(
        "epochs",
        F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int"),
    )

    sizes_by_key = keyed_docs.groupBy("source_key", "key").agg(
        F.sum("size").alias("size")
    )
    running_sizes = with_running_totals(
        sizes_by_key, ["source_key"], ["key"], {"size": F.col("size")}
    )
    # Include the document that crosses the target if more than half of it fits.
    fits_target = F.expr("running_size - size / 2 < target - epochs * source_size")
    sampled = hot_sources.join(running_sizes, sources, spread_by=["key"]).filter(
        fits_target
    )
    cutoffs = sampled.groupBy("source_key").agg(F.max("key").alias("cutoff"))
    return MixPlan(
        stored(sources.join(cutoffs, "source_key", "left"), "mix"),
        documents,
        sampling_key,
        keyed_docs,
        hot_sources,
    )
