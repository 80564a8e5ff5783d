"""Expected visit counts in sparse absorbing Markov chains, computed by state elimination.

The fundamental matrix N = (I - Q)^-1 holds the expected visits N[i, j] to j starting from i. It is dense even
when the transition matrix Q is sparse, so it is never materialized. Each level eliminates low-degree states and
replaces paths through them with direct transitions. A backward pass then computes N only on the sparsity pattern
of the transposed chain, which is all the preceding level needs (selected inversion; Takahashi et al., 1973).

Each level eliminates every state with a lower degree than all its neighbours, which clears a long tail in a few
levels and a path of n states in about log n. It also eliminates each dataset's `BLOCK_STATES` lowest-degree
states as one block, which speeds up the reduction of a fully connected core.

Matrices are DataFrames of (dataset, origin, target, value). Terms are never subtracted, so zeros stay exact.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.skew import HotKeys
from staylens.runtime import run_concurrently, stored

BLOCK_STATES = 16

CELL = ["dataset", "origin", "target"]
_STATE = ["dataset", "state"]


@dataclass(frozen=True)
class _EliminationLevel:
    """Outgoing `edges` of the eliminated states, and the path weights `within`, `entering` and `leaving` them."""

    edges: DataFrame
    within: DataFrame
    entering: DataFrame
    leaving: DataFrame


def _sum_by_cell(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*CELL).agg(F.sum("value").alias("value"))


def _transpose(matrix: DataFrame) -> DataFrame:
    return matrix.selectExpr("dataset", "target AS origin", "origin AS target", "value")


def _product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the unsummed terms of a matrix product. The join key is always a low-degree eliminated state."""
    left_weights = left.selectExpr(
        "dataset", "origin", "target AS via", "value AS weight"
    )
    paths = left_weights.join(
        right.withColumnRenamed("origin", "via"), ["dataset", "via"]
    )
    return paths.selectExpr(*CELL, "weight * value AS value")


def _masked_product_terms(
    mask: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return matrix product terms only for the cells in `mask`, whose origins are eliminated states."""
    left_weights = left.selectExpr(
        "dataset", "origin", "target AS via", "value AS weight"
    )
    paths = mask.select(*CELL).join(left_weights, ["dataset", "origin"])
    paths = paths.join(
        right.withColumnRenamed("origin", "via"), ["dataset", "via", "target"]
    )
    return paths.selectExpr(*CELL, "weight * value AS value")


def _symmetrize_edges(chain: DataFrame) -> DataFrame:
    return chain.selectExpr(
        "dataset", "stack(2, origin, target, target, origin) AS (state, neighbour)"
    )


def _select_independent_blocks(
    chain: DataFrame, end: str, hot_keys: HotKeys
) -> DataFrame:
    """Select the states to eliminate next and assign each a `block`. No edge connects two different blocks."""
    edges = _symmetrize_edges(chain).where(F.col("state") != end)
    priority = F.struct(F.count("*"), F.xxhash64("state"), "state").alias("priority")
    priorities = edges.groupBy(*_STATE).agg(priority)
    own_priority = F.when(F.col("state") == F.col("neighbour"), F.col("priority"))
    states = (
        hot_keys.join(edges, priorities)
        .groupBy("dataset", "neighbour")
        .agg(
            F.min(own_priority).alias("priority"),
            F.min("priority").alias("least_around"),
        )
        .withColumnRenamed("neighbour", "state")
    )
    degree_rank = F.row_number().over(Window.partitionBy("dataset").orderBy("priority"))
    lowest_degree = (
        priorities.withColumn("place", degree_rank)
        .where(F.col("place") <= BLOCK_STATES)
        .select(*_STATE, F.lit(True))
    )
    local_minima = states.where("priority = least_around").select(
        *_STATE, F.lit(False).alias("together")
    )
    block_id = F.when(F.max("together"), end).otherwise(F.col("state"))
    return (
        local_minima.union(lowest_degree).groupBy(*_STATE).agg(block_id.alias("block"))
    )


def _invert_blocks(cells: DataFrame, end: str) -> DataFrame:
    """Invert I - Q per block, using a reciprocal for single states and Gauss-Jordan for each dataset's grouped block."""

    def invert(block: pd.DataFrame) -> pd.DataFrame:
        states = pd.Index(block["origin"].unique()).sort_values()
        matrix = np.zeros((len(states), len(states)))
        matrix[
            states.get_indexer(block["origin"]), states.get_indexer(block["target"])
        ] = block["value"]
        for pivot in range(len(states)):
            matrix += np.outer(matrix[:, pivot], matrix[pivot]) / (
                1 - matrix[pivot, pivot]
            )
        matrix += np.identity(len(states))
        rows, columns = matrix.nonzero()
        nonzero_cells = {
            "origin": states[rows],
            "target": states[columns],
            "value": matrix[rows, columns],
        }
        return pd.DataFrame({"dataset": block["dataset"].iloc[0], **nonzero_cells})

    singletons = cells.where(F.col("block") != end).selectExpr(
        *CELL, "1 / (1 - value) AS value"
    )
    return singletons.union(
        cells.where(F.col("block") == end)
        .groupBy("dataset")
        .applyInPandas(invert, singletons.schema)
    )


def _eliminate_level(
    chain: DataFrame, end: str, hot_keys: HotKeys
) -> tuple[_EliminationLevel, DataFrame]:
    """Eliminate one level of states and return it with the reduced chain over the remaining states."""
    blocks = stored(_select_independent_blocks(chain, end, hot_keys), "blocks")
    for endpoint, block_column in (("origin", "block"), ("target", "target_block")):
        chain = hot_keys.join(
            chain.withColumn("state", F.col(endpoint)),
            blocks.withColumnRenamed("block", block_column),
            "left",
        )
    labelled = stored(chain.drop("state"), "chain")

    def get_submatrix(condition: str) -> DataFrame:
        return labelled.where(condition).select(*CELL, "value")

    within = stored(
        _invert_blocks(labelled.where("block = target_block"), end), "walks"
    )
    in_edges = get_submatrix("block IS NULL AND target_block IS NOT NULL")
    out_edges = get_submatrix("block IS NOT NULL AND target_block IS NULL")
    products = _product_terms(in_edges, within), _product_terms(within, out_edges)
    entering, leaving = run_concurrently(
        chain.sparkSession, lambda terms: stored(_sum_by_cell(terms), "walks"), products
    )
    reduced_chain = _sum_by_cell(
        get_submatrix("block IS NULL AND target_block IS NULL").union(
            _product_terms(in_edges, leaving)
        )
    )
    return _EliminationLevel(
        get_submatrix("block IS NOT NULL"), within, entering, leaving
    ), stored(reduced_chain, "chain")


def compute_expected_visits(chain: DataFrame, states: DataFrame, end: str) -> DataFrame:
    """Compute N[s, s] and N[s, end] for each state s in `states` (dataset, origin), which must not include `end`.

    Args:
        chain: Transition probabilities, summing to at most 1 per origin state. `end` has no outgoing transitions.
    """
    # Add zero-probability edges so the sparsity pattern includes the requested cells.
    origins = F.explode(F.array("origin", F.lit(end))).alias("origin")
    zero_edges = states.select(
        "dataset", origins, F.col("origin").alias("target"), F.lit(0.0).alias("value")
    )
    chain = stored(_sum_by_cell(chain.union(zero_edges)), "chain")
    hot_keys = HotKeys.of(_symmetrize_edges(chain), _STATE)
    levels = []
    while not chain.where(F.col("origin") != end).isEmpty():
        level, chain = _eliminate_level(chain, end, hot_keys)
        levels.append(level)
    visits = (
        states.select("dataset", F.lit(end), F.lit(end), F.lit(1.0))
        .toDF(*CELL, "value")
        .distinct()
    )
    for level in reversed(levels):
        to_remaining = _sum_by_cell(
            visits.union(
                _masked_product_terms(_transpose(level.entering), level.leaving, visits)
            )
        )
        to_eliminated = _transpose(
            _masked_product_terms(
                level.edges, _transpose(level.entering), _transpose(to_remaining)
            )
        )
        visits = stored(
            _sum_by_cell(to_remaining.union(to_eliminated).union(level.within)),
            "visits",
        )
    return visits.where(
        (F.col("origin") != end) & F.col("target").isin(F.col("origin"), end)
    )
