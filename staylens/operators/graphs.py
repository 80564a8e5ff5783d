"""Join-based PageRank and connected components, computed over many graphs of arbitrary size at once.

Intermediate results are written to shared storage, so executor loss only recomputes iterations since the last write.
"""

from collections.abc import Sequence
from itertools import count, product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staylens.functions.events import lookup_by_dataset
from staylens.operators.skew import HotKeys
from staylens.runtime import stored

# Number of PageRank iterations planned as one query before materializing the ranks and checking convergence.
PASSES_PER_WRITE = 8
BLENDED_WRITES = 4
RIDGE = 1e-12

ORIGIN = ("dataset", "origin")


def _compute_anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Compute weights summing to 1 that minimize the combined residual, given the residuals' Gram matrix (Anderson, 1965)."""
    # Ridge regularization keeps the system nonsingular when the residuals are collinear.
    ridge = np.diag(gram_matrix.diagonal() * RIDGE + np.finfo(float).tiny)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(gram_matrix)))
    return (weights / weights.sum()).tolist()


def _collect_convergence_stats(history: DataFrame, depth: int) -> list[Row]:
    """Collect each dataset's node count, latest rank sum (`mass`), L1 residual (`change`) and Gram matrix (`products`)."""
    inner_products = (
        F.sum(F.col("changes")[i] * F.col("changes")[j])
        for i, j in product(range(depth), repeat=2)
    )
    totals = history.groupBy("dataset").agg(
        F.expr("count(*) AS nodes"),
        F.expr("sum(ranks[0]) AS mass"),
        F.expr("sum(abs(changes[0])) AS change"),
        F.array(*inner_products).alias("products"),
    )
    return totals.collect()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute PageRank (Page et al., 1999) by Anderson-accelerated power iteration, returning (dataset, node, rank).

    A node's rank is the sum of its incoming contributions plus a uniform teleport term. That term is held
    constant and ranks are normalized at the end, so iterations need no graph-wide aggregation. After each write,
    iteration resumes from the combination of recent results that minimizes the residual. This removes the slowly
    decaying errors caused by closed cycles, which would otherwise dominate the iteration count.

    Args:
        edges: Distinct (dataset, origin, target) with a positive `weight`.
        damping: Probability of following an edge, chosen in proportion to its weight. Otherwise, and from
            dangling nodes, the walk teleports to a random node.
        tolerance: Convergence threshold on the relative L1 change in each dataset's ranks.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "PageRank converges only with 0 <= damping < 1 and a positive tolerance"
        )
    edges = stored(edges, "edges")
    hot_keys = HotKeys.of(edges, ORIGIN)
    probability = (damping * F.col("weight") / F.col("total_weight")).alias("chance")
    nodes = edges.selectExpr("dataset", "stack(2, origin, target) AS origin").distinct()
    # Zero-probability self-loops retain nodes without incoming edges in every iteration.
    self_loops = nodes.selectExpr(*ORIGIN, "origin AS target", "0D AS chance")
    edges = stored(
        hot_keys.with_totals(edges, "weight")
        .select(*ORIGIN, "target", probability)
        .union(self_loops),
        "chances",
    )
    start_ranks = nodes.selectExpr(
        "*", "1D AS start", "array() AS ranks", "array() AS changes"
    )
    for num_writes in count():
        ranks = start_ranks.selectExpr(*ORIGIN, "start AS rank")
        for _ in range(PASSES_PER_WRITE):
            # Ranks keep their partitioning and the edge shuffle is reused, so each iteration is a single stage.
            contributions = hot_keys.join(edges, ranks.hint("shuffle_hash")).groupBy(
                "dataset", F.col("target").alias("origin")
            )
            ranks = contributions.agg(
                (F.sum(F.col("chance") * F.col("rank")) + (1 - damping)).alias("rank")
            )
        history = start_ranks.join(ranks, list(ORIGIN)).selectExpr(
            *ORIGIN,
            f"slice(array(rank) || ranks, 1, {BLENDED_WRITES}) AS ranks",
            f"slice(array(rank - start) || changes, 1, {BLENDED_WRITES}) AS changes",
        )
        history, depth = stored(history, "ranks"), min(num_writes + 1, BLENDED_WRITES)
        graph_stats = _collect_convergence_stats(history, depth)
        unconverged = [
            stats for stats in graph_stats if stats.change >= tolerance * stats.mass
        ]
        # Plain power iteration guarantees this error reduction, even when rounding in large sums masks it.
        error_bound = damping ** (num_writes * PASSES_PER_WRITE)
        if not unconverged or error_bound < tolerance**2:
            rank = F.col("ranks")[0] / lookup_by_dataset(
                {stats.dataset: stats.mass for stats in graph_stats}
            )
            return history.select(
                "dataset", F.col("origin").alias("node"), rank.alias("rank")
            )
        # Graphs that exceed the error bound fall back to their latest ranks, so acceleration cannot stall convergence.
        mixing_weights = {
            stats.dataset: [1.0] + [0.0] * (depth - 1) for stats in graph_stats
        }
        for stats in unconverged:
            if stats.change <= 2 * error_bound * stats.nodes:
                mixing_weights[stats.dataset] = _compute_anderson_weights(
                    np.reshape(stats.products, (depth, depth))
                )
        weights = lookup_by_dataset(mixing_weights, "array<double>")
        start_ranks = history.withColumn(
            "start", sum(weights[lag] * F.col("ranks")[lag] for lag in range(depth))
        )


def _with_min_neighbour(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_neighbours = links.groupBy(*hot_keys.keys).agg(
        F.least("origin", F.min("target")).alias("least")
    )
    return hot_keys.join(links, min_neighbours)


def _find_hubs_unless_converged(
    links: DataFrame, graph: Sequence[str]
) -> HotKeys | None:
    """Return high-degree nodes as hot keys, or None once every node is a root or a leaf pointing to a single root."""
    node_keys = [*graph, "origin"]
    endpoints = links.selectExpr(
        *graph, "stack(2, origin, 1, target, 0) AS (origin, points)"
    )
    degrees = endpoints.groupBy(*node_keys).agg(
        F.sum("points").alias("outgoing"), F.count("*").alias("links")
    )
    return (
        None
        if degrees.filter("outgoing > 0 AND links > 1").count() == 0
        else HotKeys.counted_in(degrees, node_keys, "links")
    )


def connected_components(
    edges: DataFrame, graph: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Label each non-isolated node with the minimum node id in its component, returning (*graph, node, component).

    Alternates large-star and small-star steps (Kiveris et al., 2014), which halve long paths in each iteration.

    Args:
        edges: Undirected (*graph, origin, target). Duplicate edges and self-loops are ignored.
        graph: Key columns that identify each graph. May be empty for a single graph.
    """
    links = edges.selectExpr(
        *graph, "greatest(origin, target) AS origin", "least(origin, target) AS target"
    )
    links = stored(links.filter("origin != target").distinct(), "links")
    while hot_keys := _find_hubs_unless_converged(links, graph):
        bidirectional = links.selectExpr(
            *graph, "stack(2, origin, target, target, origin) AS (origin, target)"
        )
        large_star = _with_min_neighbour(bidirectional, hot_keys).filter(
            "target > origin"
        )
        small_star = _with_min_neighbour(
            large_star.selectExpr(*graph, "target AS origin", "least AS target"),
            hot_keys,
        )
        links = small_star.selectExpr(
            *graph, "if(target = least, origin, target) AS origin", "least AS target"
        )
        links = stored(links.distinct(), "stars")
    roots = links.selectExpr(*graph, "target AS node", "target AS component").distinct()
    return roots.union(links)
