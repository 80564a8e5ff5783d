"""Near-duplicate detection for embeddings using sorted random projections (Charikar, 2002).

Each pass concatenates some of a vector's sign bits against random hyperplanes into a key, and sorts all vectors
by it. Similar vectors share long prefixes, so each is compared with a window of its neighbours. If more
vectors share a prefix than fit in a window, the window extends to the end of that run. Two vectors are
therefore compared whenever their prefixes match, regardless of local density, and the number of passes
is derived from the target recall.

The passes shuffle only a 32-byte sketch per vector, regardless of its dimension. The full vector is sent only to
tiles where its sketch yields a candidate pair that no other pass owns, and the exact cosine is verified there.

Comparisons are matrix products over tiles of bounded size, so a dense cluster is spread over many tasks. A pair
is owned and counted by the first pass in which its prefixes match, and a tile emits only each vector's link count
and the root of its connected component within the tile. The only pairs a task emits are window-only pairs
(`is_stray`): the rare window neighbours whose prefixes match in no pass, which several passes may find.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.arrays import to_list_array
from staylens.llm.frames import digest
from staylens.llm.groups import find_content_components, with_groups
from staylens.llm.projections import (
    KEY_BITS,
    SearchPlan,
    SearchConfig,
    unpack_sketches,
    compute_sketches,
    iter_unit_vectors,
)
from staylens.operators.skew import HotKeys
from staylens.runtime import stored

# A tile compares rank block `low` with rank block `high` within one pass.
TILE = ("pass", "low", "high")


def _rank_points(points_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return (pass, prefix, point, rank), with each point's zero-based rank in each pass's sort order."""

    @F.arrow_udf("array<long>")
    def compute_sort_keys(sketches: pa.Array) -> pa.Array:
        keys = np.column_stack(list(plan.keys(unpack_sketches(sketches))))
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    keys_df = points_df.select(
        "point", F.posexplode(compute_sort_keys("sketch")).alias("pass", "key")
    )
    sorted_df = keys_df.orderBy("pass", "key", "point").select(
        "pass",
        F.shiftright("key", KEY_BITS - plan.prefix_bits).alias("prefix"),
        "point",
        F.spark_partition_id().alias("sorted_range"),
        F.monotonically_increasing_id().alias("place"),
    )
    sorted_df = stored(sorted_df, "orders")
    ranges_df = sorted_df.groupBy("pass", "sorted_range").agg(
        F.count("*").alias("size"), F.min("place").alias("start")
    )
    preceding_window = (
        Window.partitionBy("pass")
        .orderBy("sorted_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offset = F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("start")
    # Safe to broadcast: the row count is below the number of passes plus the number of shuffle partitions.
    offsets_df = F.broadcast(
        ranges_df.select("pass", "sorted_range", rank_offset.alias("shift"))
    )
    return sorted_df.join(offsets_df, ["pass", "sorted_range"]).selectExpr(
        "pass", "prefix", "point", "place + shift AS rank"
    )


def _assign_tiles(points_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return (pass, low, high, point, rank) for every tile that a point's window or equal-prefix run overlaps."""
    window = plan.search.window
    tile_size = plan.search.tile
    run_keys = ["pass", "prefix"]
    ranked_df = _rank_points(points_df, plan)
    runs_df = ranked_df.groupBy(*run_keys).agg(
        F.min("rank").alias("run_start"), F.count("*").alias("run_size")
    )
    long_runs_df = stored(runs_df.filter(F.col("run_size") > window), "runs")
    first_block = f"least(run_start, greatest(rank - {window}, 0)) DIV {tile_size}"
    last_block = f"greatest(run_start + run_size - 1, least(rank + {window}, {plan.vectors - 1})) DIV {tile_size}"
    return (
        HotKeys.counted_in(long_runs_df, run_keys, "run_size")
        .join(ranked_df, long_runs_df, "left")
        .selectExpr(
            "*",
            f"rank DIV {tile_size} AS own",
            f"explode(sequence({first_block}, {last_block})) AS other",
        )
        .selectExpr(
            "pass",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "point",
            "rank",
        )
    )


def _find_candidate_pairs(
    tile: pa.Table, plan: SearchPlan
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's row pairs with similar sketches, as (pairs owned by its pass, window-only pairs)."""
    tile_pass, low, high = (tile[name][0].as_py() for name in TILE)
    ranks = tile["rank"].to_numpy()
    signs = unpack_sketches(tile["sketch"])
    left, right = (
        np.flatnonzero(ranks // plan.search.tile == block).astype(np.int32)
        for block in (low, high)
    )
    matches = np.nonzero(
        plan.alike(signs[left], signs[right]) & (ranks[left, None] < ranks[right])
    )
    pairs = np.array([left[matches[0]], right[matches[1]]])
    owned_pairs = pairs[:, :0]
    for pass_index, prefixes in enumerate(plan.keys(signs, plan.prefix_bits)):
        if not pairs.size:
            break
        same_prefix = prefixes[pairs[0]] == prefixes[pairs[1]]
        if pass_index == tile_pass:
            owned_pairs = pairs[:, same_prefix]
        pairs = pairs[:, ~same_prefix]
    return (
        owned_pairs,
        pairs[:, ranks[pairs[1]] - ranks[pairs[0]] <= plan.search.window],
    )


def _screen_tile(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    """Filter a tile to the rows that belong to a candidate pair."""
    return tile.filter(
        np.bincount(
            np.hstack(_find_candidate_pairs(tile, plan)).ravel(), minlength=len(tile)
        )
        > 0
    )


def _find_component_roots(size: int, edges: np.ndarray) -> np.ndarray:
    """Map each of `size` nodes to the smallest node in its connected component. `edges` has shape (2, n_edges)."""
    roots = np.arange(size)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _verify_tile(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    """Return (digest, n_links, leader, is_stray) for verified matches. Window-only pairs emit a row per endpoint."""
    blocks = tile["rank"].to_numpy() // plan.search.tile
    is_similar = np.zeros((len(tile), len(tile)), bool)
    for rows, vectors in iter_unit_vectors(tile["embedding"]):
        left, right = (
            blocks[rows] == tile[side][0].as_py() for side in ("low", "high")
        )
        is_similar[np.ix_(rows[left], rows[right])] = (
            vectors[left] @ vectors[right].T >= plan.search.threshold
        )
    owned_pairs, window_pairs = (
        pairs[:, is_similar[*pairs]] for pairs in _find_candidate_pairs(tile, plan)
    )
    copies = tile["copies"].to_numpy()
    digests = tile["digest"]
    neighbours = window_pairs[::-1].ravel()
    n_links = np.bincount(
        owned_pairs.ravel(), copies[owned_pairs[::-1].ravel()], len(tile)
    ).astype(np.int64)
    linked_rows = np.flatnonzero(n_links)
    return pa.table(
        {
            "digest": digests.take(np.append(linked_rows, window_pairs)),
            "n_links": np.append(n_links[linked_rows], copies[neighbours]),
            "leader": digests.take(
                np.append(
                    _find_component_roots(len(tile), owned_pairs)[linked_rows],
                    neighbours,
                )
            ),
            "is_stray": np.repeat([False, True], [len(linked_rows), len(neighbours)]),
        }
    )


def _find_links(
    points_df: DataFrame, vectors_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return (digest, n_links, leader): partial link counts per distinct vector, and the edges that connect them."""
    plan = SearchPlan.of(config, points_df.count())
    sketches_df = _assign_tiles(points_df, plan).join(
        points_df.select("point", "sketch"), "point"
    )
    screened_df = sketches_df.groupBy(*TILE).applyInArrow(
        lambda tile: _screen_tile(tile, plan), sketches_df.schema
    )
    candidates_df = (
        stored(screened_df.drop("sketch"), "candidates")
        .join(points_df, "point")
        .join(vectors_df, "point")
    )
    verified_df = candidates_df.groupBy(*TILE).applyInArrow(
        lambda tile: _verify_tile(tile.sort_by("digest"), plan),
        "digest binary, n_links long, leader binary, is_stray boolean",
    )
    verified_df = stored(verified_df, "linked")
    return (
        verified_df.filter("NOT is_stray")
        .union(verified_df.filter("is_stray").distinct())
        .drop("is_stray")
    )


def link_similar_vectors(
    embeddings_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity, computed in double precision, is at least the threshold.

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked. Vectors of
    different dimensions never link to each other. Every row counts as a vector, so duplicate rows are linked.
    A null `vec_id` becomes a component's id only if the component has no other. Other columns are ignored,
    and empty input returns no rows.

    Returns:
        Per row: vec_id, n_links (the number of other rows linked directly), component_id (the smallest vec_id
        in its connected component, including its own) and kept (whether vec_id equals component_id).
    """

    @F.arrow_udf("binary")
    def sketch_vectors(vectors: pa.Array) -> pa.Array:
        return compute_sketches(vectors, config.seed)

    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )
    digest_col = F.when(is_valid, digest(F.col("embedding").cast("string"))).alias(
        "digest"
    )
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), digest_col, "embedding"
    )
    vectors_df = stored(
        vectors_df.withColumn("point", F.monotonically_increasing_id()), "vectors"
    )
    valid_df = vectors_df.filter("digest IS NOT NULL")
    # Collapse exact duplicates into one point, identified by their smallest row id.
    points_df = valid_df.select(
        "digest", "point", sketch_vectors("embedding").alias("sketch")
    ).groupBy("digest")
    points_df = points_df.agg(
        F.count("*").alias("copies"),
        F.min("point").alias("point"),
        F.min("sketch").alias("sketch"),
    )
    points_df = stored(points_df, "points")
    links_df = _find_links(points_df, valid_df.select("point", "embedding"), config)
    counts_df = points_df.selectExpr("digest", "copies - 1 AS n_links").union(
        links_df.drop("leader")
    )
    counts_df = counts_df.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    valid_df = valid_df.select("vec_id", "digest")
    grouped_df = with_groups(
        valid_df,
        "vec_id",
        find_content_components(
            links_df.selectExpr("digest AS origin", "leader AS target")
        ),
    )
    joined_df = (
        HotKeys.of(valid_df, ["digest"])
        .join(grouped_df, counts_df)
        .selectExpr("vec_id", "n_links", "group_id")
    )
    invalid_df = vectors_df.filter("digest IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    is_representative = F.expr("vec_id <=> group_id")
    return (
        joined_df.union(invalid_df)
        .withColumn("kept", is_representative)
        .withColumnRenamed("group_id", "component_id")
    )
