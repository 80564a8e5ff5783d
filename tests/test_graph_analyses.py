"""Test PageRank, connected components and removal effects against reference solutions."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from staylens.operators import elimination, graphs
from staylens.operators.graphs import connected_components, page_rank
from staylens.operators.identities import stitch_identities
from staylens.operators.markov import compute_markov_attribution
from staylens.queries import attribution, browsing
from staylens.queries.inputs import LAST_YEAR, read_reporting_events
from staylens.queries.shared_sql import SCOPED
from staylens.runtime import stored
from tests.building import make_event, events_of
from tests.comparing import assert_rows_equal, connect_duckdb

JOURNEYS_SQL = f"""
WITH {SCOPED}
SELECT dataset, list(medium ORDER BY event_timestamp, medium), bought_at IS NOT NULL
FROM (SELECT DISTINCT dataset, user_pseudo_id, event_timestamp, medium FROM known WHERE medium IS NOT NULL)
LEFT JOIN first_purchases USING (dataset, user_pseudo_id)
WHERE bought_at IS NULL OR event_timestamp <= bought_at GROUP BY dataset, user_pseudo_id, bought_at
"""


def group_by_dataset(rows):
    groups = defaultdict(list)
    for dataset, *rest in rows:
        groups[dataset].append(rest)
    return groups.items()


def solve_page_ranks(edges, damping=0.85):
    for dataset, links in group_by_dataset(edges):
        index = {
            node: i
            for i, node in enumerate({node for link in links for node in link[:2]})
        }
        transition_matrix = np.zeros((len(index), len(index)))
        for origin, target, weight in links:
            transition_matrix[index[origin], index[target]] = weight
        transition_matrix[transition_matrix.sum(axis=1) == 0] = 1 / len(index)
        teleport = np.full(len(index), (1 - damping) / len(index))
        ranks = np.linalg.solve(
            np.identity(len(index)) - damping * transition_matrix.T, teleport
        )
        yield from ((dataset, node, float(ranks[i])) for node, i in index.items())


def compute_conversion_probability(journeys, removed_medium=None):
    start, conversion, dropoff = 0, 1, 2
    transitions = Counter(
        pair
        for media, converted in journeys
        for pair in pairwise([start, *media, conversion if converted else dropoff])
    )
    index = {
        state: i
        for i, state in enumerate(
            {start, conversion, dropoff, *(state for state, _ in transitions)}
        )
    }
    counts = np.zeros((len(index), len(index)))
    for (origin, target), count in transitions.items():
        counts[
            index[origin], index[dropoff if target == removed_medium else target]
        ] += count
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return float(
        np.linalg.inv(np.identity(len(index)) - transition_matrix)[
            index[start], index[conversion]
        ]
    )


def solve_removal_effects(all_journeys):
    for dataset, journeys in group_by_dataset(all_journeys):
        if any(converted for _, converted in journeys):
            base_prob = compute_conversion_probability(journeys)
            all_media = {medium for media, _ in journeys for medium in media}
            removal_probs = {
                medium: compute_conversion_probability(journeys, medium)
                for medium in all_media
            }
            total_effect = sum(1 - prob / base_prob for prob in removal_probs.values())
            for medium, prob in removal_probs.items():
                yield dataset, medium, base_prob, prob, 1 - prob / base_prob, (
                    1 - prob / base_prob
                ) / total_effect


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_page_importance_solves_the_pagerank_equations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    transitions = (
        connect_duckdb(folder)
        .sql(browsing.PAGE_TRANSITIONS_SQL)
        .select("dataset, from_path, to_path, move_share")
    )
    assert_rows_equal(
        browsing.page_importance(spark, folder),
        solve_page_ranks(transitions.fetchall()),
    )


def test_page_rank_handles_hubs_self_loops_and_dangling_nodes(unusual_spark):
    edges = [("big", "hub", f"p{n}", 1 / 8) for n in range(8)] + [
        ("big", "p0", "hub", 0.5),
        ("big", "p0", "p0", 0.5),
    ]
    edges += [("long", f"p{n}", f"p{n + 1}", 1.0) for n in range(5)]
    edges += [("small", "", "/", 1.0)]
    edges_df = unusual_spark.createDataFrame(
        edges, "dataset string, origin string, target string, weight double"
    )
    assert_rows_equal(
        page_rank(edges_df, damping=0.5), solve_page_ranks(edges, damping=0.5)
    )


def test_page_rank_converges_quickly_with_closed_cycles(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        graphs, "stored", lambda df, name: writes.append(name) or stored(df, name)
    )
    links = [
        ("home", "a", 0.5),
        ("a", "b", 1.0),
        ("b", "a", 1.0),
        ("home", "trap", 0.5),
        ("trap", "trap", 1.0),
    ]
    edges = [("site", *link) for link in links]
    edges_df = spark.createDataFrame(
        edges, "dataset string, origin string, target string, weight double"
    )
    assert_rows_equal(page_rank(edges_df), solve_page_ranks(edges))
    assert writes.count("ranks") <= 5


def test_connected_components_handles_long_chains_stars_and_cycles(unusual_spark):
    nodes = [f"n{i}" for i in range(120)] + ["", "ｚ", "😀"]
    Random(3).shuffle(nodes)
    chain = nodes[:70]
    star = nodes[70:110]
    cycle = nodes[110:]
    links = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges = [("big", *link) for link in links] + [
        ("small", "😀", "ｚ"),
        ("small", "ｚ", "😀"),
    ]
    edges_df = unusual_spark.createDataFrame(
        edges, "dataset string, origin string, target string"
    )
    expected = [
        ("big", node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert_rows_equal(
        connected_components(edges_df),
        [*expected, ("small", "😀", "ｚ"), ("small", "ｚ", "ｚ")],
    )


def test_identity_stitching_is_scoped_to_dataset(spark):
    rows = [
        make_event("c", user_id="m1"),
        make_event("b", user_id="m1"),
        make_event("b", user_id="m2"),
        make_event("d", "purchase", user_id="m2"),
        make_event("a", user_id="m1", dataset="other"),
        make_event(None, user_id="m2"),
        make_event(None, user_id="m3"),
        make_event("e", user_id="m3"),
        make_event("m1", "purchase"),
    ]
    assert_rows_equal(
        stitch_identities(events_of(spark, rows)),
        [
            *(("a", user, "b", 3, True) for user in "bcd"),
            ("a", "e", "e", 1, False),
            ("a", "m1", "m1", 1, True),
            ("other", "a", "a", 1, False),
        ],
    )


def test_removal_effects_match_per_medium_reference_solution(spark, sample_folder):
    expected = solve_removal_effects(
        connect_duckdb(sample_folder).sql(JOURNEYS_SQL).fetchall()
    )
    assert_rows_equal(attribution.markov_attribution(spark, sample_folder), expected)


def test_removal_effects_are_independent_of_elimination_block_size(
    unusual_spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(elimination, "BLOCK_STATES", 3)
    expected = solve_removal_effects(
        connect_duckdb(odd_folder).sql(JOURNEYS_SQL).fetchall()
    )
    assert_rows_equal(
        compute_markov_attribution(
            read_reporting_events(unusual_spark, odd_folder, LAST_YEAR)
        ),
        expected,
    )


def test_removal_effects_scale_to_thousands_of_chained_media(spark):
    size = 2000
    round_trip_path = [*range(size), *range(size - 2, -1, -1)]
    rows = [
        make_event("wanderer", at=step, medium=str(medium))
        for step, medium in enumerate(round_trip_path)
    ]
    rows += [
        make_event("buyer", medium=str(size - 1)),
        make_event("buyer", "purchase", at=1),
    ]
    # Gambler's ruin: a random walk from medium m converts before reaching k with probability (m - k) / (size - k).
    result_df = compute_markov_attribution(events_of(spark, rows)).select(
        "medium", "base_probability", "probability_without"
    )
    assert_rows_equal(
        result_df, [(str(k), 0.5, (size - 1 - k) / (size - k) / 2) for k in range(size)]
    )


def test_removal_effects_are_exactly_zero_and_one_at_the_extremes(spark):
    rows = [
        make_event("buyer", medium="bought"),
        make_event("buyer", "purchase", at=1),
        make_event("buyer", at=2, medium="afterwards"),
        make_event("untouched", "purchase"),
        *(
            make_event("crawler", at=step, medium=("ping", "pong")[step % 2])
            for step in range(2000)
        ),
        make_event("visitor", medium="cpc", dataset="no purchases"),
    ]
    assert sorted(
        map(tuple, compute_markov_attribution(events_of(spark, rows)).collect())
    ) == [
        ("a", "bought", 0.5, 0.0, 1.0, 1.0),
        ("a", "ping", 0.5, 0.5, 0.0, 0.0),
        ("a", "pong", 0.5, 0.5, 0.0, 0.0),
    ]
