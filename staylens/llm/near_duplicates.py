"""Near-duplicate detection with weighted MinHash LSH over TF-IDF shingles.

Signatures use improved consistent weighted sampling (Ioffe, 2010), where the probability that two texts
produce the same sample equals their weighted Jaccard similarity. Texts that match on a full band of samples
share an LSH bucket, and are linked if their exact similarity meets the threshold.

IDF down-weights the shingles shared by a large cluster of near duplicates as if they were boilerplate, which
would cause false negatives. Texts are therefore also sampled and compared using capped weights (the `level_`
columns), where each shingle's IDF is capped at the text's median. A match under either weighting links a pair.

Three optimizations keep the cost near linear without changing the groups. Exact duplicates are collapsed into
one text. Texts that share too little weight with the rest of the corpus to meet the threshold with any one
text are pruned before sampling. Pairs already in the same connected component are not compared.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.arrays import flatten_lists, splitmix64
from staylens.llm.frames import digest, document_key, deduplicate_by_key, text_or_empty
from staylens.llm.groups import find_content_components, with_components, with_groups
from staylens.llm.shingles import weighted_shingles
from staylens.operators.skew import HotKeys
from staylens.runtime import stored

SHINGLES_PER_STEP = 512
PIVOT_GROWTH = 64
# Up to this limit, Spark selects each bucket's top pivots within each task before the shuffle.
MAX_PIVOTS_PER_PASS = 1000
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-12

# Column name prefixes for the two weightings.
_WEIGHTINGS = ("", "level_")
_SUMS = tuple(
    f"{kind}{name}"
    for kind in _WEIGHTINGS
    for name in ("total", "shared", "common", "heaviest_rare")
)
_OUTLINE = (*_SUMS, "rare", "rare_until", "common_from")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. A pair at the threshold shares a bucket with probability `recall`."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    samples_per_band: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.samples_per_band) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    @property
    def recall(self) -> float:
        return 1 - (1 - self.threshold**self.samples_per_band) ** self.bands


def _bits_to_uniforms(bits: np.ndarray, width: int, count: int) -> list[np.ndarray]:
    """Split random 64-bit integers into `count` independent uniform values in the open interval (0, 1)."""
    fields = (
        (bits >> np.uint64(width * field)).astype(np.int32) & (1 << width) - 1
        for field in range(count)
    )
    return [
        (field.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-width)
        for field in fields
    ]


def consistent_weighted_samples(
    elements: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a weighted set once per seed, returning each sampled element's index and quantized log weight.

    The random variates in Ioffe's method are derived by hashing element and seed, so they are consistent across texts.
    """
    min_log_a = np.full(len(seeds), np.inf, np.float32)
    indices, weight_bins = np.zeros((2, len(seeds)), np.int64)
    for start in range(0, len(elements), SHINGLES_PER_STEP):
        batch = slice(start, start + SHINGLES_PER_STEP)
        bits = splitmix64(elements[None, batch] ^ seeds[:, None])
        (r1, r2, beta), (c1, c2) = _bits_to_uniforms(bits, 21, 3), _bits_to_uniforms(
            splitmix64(bits), 23, 2
        )
        r, c = -np.log(r1 * r2), -np.log(c1 * c2)
        t = np.floor(np.log(weights[batch]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        batch_argmin = np.arange(len(seeds)), log_a.argmin(axis=1)
        is_new_min = log_a[batch_argmin] < min_log_a
        min_log_a[is_new_min], weight_bins[is_new_min] = (
            log_a[batch_argmin][is_new_min],
            t[batch_argmin][is_new_min],
        )
        indices[is_new_min] = start + batch_argmin[1][is_new_min]
    return indices, weight_bins


def _unshared_weight(kind: str) -> Column:
    """Return the total weight of the shingles that appear in no other text."""
    return F.col(f"{kind}total") - F.col(f"{kind}shared")


def _in_either_weighting(predicate: Callable[[str], Column]) -> Column:
    tfidf_condition, capped_condition = map(predicate, _WEIGHTINGS)
    return tfidf_condition | capped_condition


def _lsh_buckets(config: SimilarityConfig) -> Column:
    """Return a text's distinct band hashes. Outside large clusters, both weightings give mostly the same hashes."""
    shape = config.bands, config.samples_per_band
    seeds = np.random.default_rng(config.seed).integers(
        2**64, size=shape[0] * shape[1], dtype=np.uint64
    )

    def hash_bands(
        text_digest: bytes,
        unshared_weight: float,
        shingles: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        # Collapse the shingles unique to this text into one element with their total weight.
        if unshared_weight > TOLERANCE * weights.sum():
            elements = np.append(shingles, np.frombuffer(text_digest, np.uint64)[0])
            weights = np.append(weights, unshared_weight)
        else:
            elements = shingles
        indices, weight_bins = consistent_weighted_samples(elements, weights, seeds)
        signature = splitmix64(
            splitmix64(elements[indices] ^ seeds) + weight_bins.view(np.uint64)
        )
        can_match = (indices < len(shingles)).reshape(shape).all(axis=1)
        return (
            signature.reshape(shape)
            .sum(axis=1, dtype=np.uint64)[can_match]
            .view(np.int64)
        )

    @F.arrow_udf("array<long>")
    def hash_bands_batch(
        digests: pa.Array,
        unshared_weights: pa.Array,
        shingles: pa.Array,
        weights: pa.Array,
    ) -> pa.Array:
        rows = zip(
            digests.to_pylist(),
            unshared_weights.to_pylist(),
            _weighted_sets(shingles, weights),
        )
        return pa.array(
            [
                hash_bands(key, unshared, *weighted_set)
                for key, unshared, weighted_set in rows
            ],
            pa.list_(pa.int64()),
        )

    # Mark as nondeterministic so the optimizer does not evaluate the UDF again to filter out texts with no bands.
    bands_udf = hash_bands_batch.asNondeterministic()
    return F.array_union(
        *(
            bands_udf("digest", _unshared_weight(kind), "shingles", f"{kind}weights")
            for kind in _WEIGHTINGS
        )
    )


def _weighted_sets(
    shingles: pa.ListArray, weights: pa.ListArray
) -> list[tuple[np.ndarray, np.ndarray]]:
    (hashes, offsets), flat_weights = flatten_lists(shingles), flatten_lists(weights)[0]
    return [
        (hashes[start:stop].view(np.uint64), flat_weights[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]


def _weighted_intersections(
    shingles: pa.Array,
    weights: pa.Array,
    other_shingles: pa.Array,
    other_weights: pa.Array,
) -> pa.Array:
    """For each pair of texts, sum the minimum weights of their shared shingles."""
    intersections = []
    for (left, left_weights), (right, right_weights) in zip(
        _weighted_sets(shingles, weights), _weighted_sets(other_shingles, other_weights)
    ):
        indices = np.minimum(np.searchsorted(right, left), len(right) - 1)
        intersections.append(
            np.minimum(left_weights, right_weights[indices])[
                right[indices] == left
            ].sum()
        )
    return pa.array(intersections, pa.float64())


def _meets_threshold(overlap: Column, kind: str, threshold: float) -> Column:
    """Check whether `overlap` gives a text and its pivot a weighted Jaccard similarity of at least `threshold`."""
    return overlap >= (threshold - TOLERANCE) * (
        F.col(f"{kind}total") + F.col(f"pivot_{kind}total") - overlap
    )


def _overlap_upper_bound(kind: str, prefix: str, other_prefix: str) -> Column:
    """Return an upper bound on one text's overlap with the other, each identified by its column prefix.

    In a large cluster most edits also appear in some other text, but they only add to a pair's overlap if both
    texts contain them.
    """
    n_shared_rare = F.size(F.array_intersect("rare", "pivot_rare"))
    bound = F.col(f"{prefix}{kind}common") + n_shared_rare * F.col(
        f"{prefix}{kind}heaviest_rare"
    )
    is_rare_in_other = F.col(f"{prefix}rare_until") < F.col(
        f"{other_prefix}common_from"
    )
    return F.when(is_rare_in_other, bound).otherwise(F.col(f"{prefix}{kind}shared"))


def _with_pivot_prefix(texts: DataFrame, *excluded_columns: str) -> DataFrame:
    return texts.withColumnsRenamed(
        {
            name: f"pivot_{name}"
            for name in texts.columns
            if name not in excluded_columns
        }
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct (digest, pivot_digest) pairs whose exact similarity meets the threshold."""
    overlap_udf = F.arrow_udf(_weighted_intersections, "double")

    def can_match(kind: str) -> Column:
        loose_bound = F.least(f"{kind}shared", f"pivot_{kind}shared")
        tight_bound = F.least(
            _overlap_upper_bound(kind, "", "pivot_"),
            _overlap_upper_bound(kind, "pivot_", ""),
        )
        return _meets_threshold(loose_bound, kind, threshold) & _meets_threshold(
            tight_bound, kind, threshold
        )

    def is_match(kind: str) -> Column:
        array_columns = (
            "shingles",
            f"{kind}weights",
            "pivot_shingles",
            f"pivot_{kind}weights",
        )
        return _meets_threshold(overlap_udf(*array_columns), kind, threshold)

    pairs = pairs.filter(_in_either_weighting(can_match))
    pairs = stored(
        pairs.select("digest", "pivot_digest", "pivot_unusual").distinct(), "pairs"
    )
    shingle_sets = shingle_sets.select(
        "digest", "shingles", "total", "weights", "level_total", "level_weights"
    )
    hot_pivots = HotKeys.of(pairs, ["pivot_digest"])
    joined = hot_pivots.join(
        pairs.join(shingle_sets, "digest"),
        _with_pivot_prefix(shingle_sets),
        spread_by=["digest"],
    )
    return stored(
        joined.filter(_in_either_weighting(is_match)).select(*pairs.columns), "links"
    )


def _find_unresolved_members(
    buckets: DataFrame, components: DataFrame, hot_buckets: HotKeys, threshold: float
) -> DataFrame:
    """Return members of buckets that still span multiple components, flagging those outside the bucket's largest.

    A member is pruned if it would miss the threshold even against the bucket's minimum unshared weight.
    """
    members = with_components(buckets, components)
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        *(
            F.min(_unshared_weight(kind)).alias(f"{kind}private")
            for kind in _WEIGHTINGS
        ),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("max(struct(size, component)).component AS largest"),
        F.expr("count(*) AS groups"),
        *(
            F.min(f"{kind}private").alias(f"least_{kind}private")
            for kind in _WEIGHTINGS
        ),
    )

    def can_match(kind: str) -> Column:
        min_union = F.col(f"{kind}total") + F.col(f"least_{kind}private")
        return F.col(f"{kind}shared") >= (threshold - TOLERANCE) * min_union

    joined = hot_buckets.join(members, bucket_stats.filter("groups > 1")).filter(
        _in_either_weighting(can_match)
    )
    return stored(
        joined.select(*members.columns, F.expr("component != largest AS is_outside")),
        "unsettled",
    )


def _find_duplicate_components(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the components that all-pairs verification in each bucket would give, without enumerating the pairs.

    Each text is first compared with one pivot per bucket: the text with the lowest unshared or rare weight,
    which is most likely the original. This resolves large clusters of near duplicates. Each later pass selects
    pivots from outside a bucket's largest component, compares them with the bucket's members in other
    components and removes them from the bucket, until none remain.
    """
    threshold = config.threshold
    uncommon_weight = (F.col("total") - F.col("common")).alias("unusual")
    buckets = shingle_sets.select(
        F.explode(_lsh_buckets(config)).alias("bucket"),
        uncommon_weight,
        "digest",
        *_OUTLINE,
    )
    buckets = stored(buckets, "buckets")
    hot_buckets = HotKeys.of(buckets, ["bucket"])
    first_per_bucket = buckets.groupBy("bucket").agg(
        F.min(F.struct(*buckets.columns[1:])).alias("first")
    )
    pivots = first_per_bucket.select("bucket", "first.*")
    pairs = hot_buckets.join(buckets, _with_pivot_prefix(pivots, "bucket")).filter(
        "digest != pivot_digest"
    )
    edges = _verify_pairs(pairs, shingle_sets, threshold)
    components = edges.groupBy("digest").agg(
        F.expr("min(struct(pivot_unusual, pivot_digest)).pivot_digest AS component")
    )
    edges = edges.drop("pivot_unusual").toDF("origin", "target")
    pivot_limit = 1
    pivot_rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy("unusual", "digest")
    )
    while True:
        pivot_limit = min(pivot_limit * PIVOT_GROWTH, MAX_PIVOTS_PER_PASS)
        members = _find_unresolved_members(buckets, components, hot_buckets, threshold)
        pivot_candidates = members.filter("is_outside").drop("is_outside")
        pivots = stored(
            pivot_candidates.withColumn("place", pivot_rank).filter(
                F.col("place") <= pivot_limit
            ),
            "pivots",
        )
        max_pivot_rank = pivots.agg(F.zeroifnull(F.max("place"))).first()[0]
        if max_pivot_rank:
            pairs = hot_buckets.join(
                members, _with_pivot_prefix(pivots, "bucket")
            ).filter("component != pivot_component")
            edges = edges.union(
                _verify_pairs(pairs, shingle_sets, threshold).drop("pivot_unusual")
            )
        components = find_content_components(edges)
        if max_pivot_rank < pivot_limit:
            return components
        edges = components.toDF(*edges.columns)
        buckets = members.join(pivots, ["bucket", "digest"], "left_anti").select(
            *buckets.columns
        )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. The shingle count's shuffle is larger than the corpus."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _assign_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    texts = documents.select(
        "doc_id", digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    )
    members = stored(
        texts.select("doc_id", "digest", F.octet_length("text").alias("size")),
        "members",
    )
    distinct_digests = members.select("digest", "size").distinct()
    n_texts, n_bytes = distinct_digests.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    texts = texts.select("digest", F.make_valid_utf8("text").alias("text"))
    shingle_sets = weighted_shingles(
        texts, n_texts, n_bytes, config.shingle_words, config.threshold - TOLERANCE
    )
    with _shuffle_cleanup(documents.sparkSession):
        shingle_sets = stored(shingle_sets, "shingles")
    grouped = with_groups(
        members.drop("size"), "doc_id", _find_duplicate_components(shingle_sets, config)
    )
    return grouped.withColumn(
        "kept", F.expr("doc_id <=> group_id AND digest = leading_digest")
    )


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate group, returning doc_id, group_id, group_size and kept.

    `group_id` is the minimum id in the connected component, and `kept` marks the group's representative.
    Full texts are lowercased and tokenized on ASCII whitespace. A text shorter than one shingle only matches
    texts with the same words, and all texts with no words, including nulls, form one group. A null id is the
    representative only if the group has no other id, and ties between equal ids are broken by text hash.
    Duplicate rows get identical output rows. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(documents, config).select(
        "doc_id", "group_id", "group_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`."""
    representatives = (
        _assign_duplicate_groups(documents, config)
        .filter("kept")
        .select(document_key(F.col("digest")).alias("key"))
    )
    keyed_docs = documents.select(
        F.struct("*").alias("row"), document_key(digest(text_or_empty())).alias("key")
    )
    return (
        deduplicate_by_key(keyed_docs, "key")
        .join(stored(representatives.distinct(), "leaders"), "key")
        .select("row.*")
    )
