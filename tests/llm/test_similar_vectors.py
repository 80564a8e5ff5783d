"""Tests for embedding similarity search against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staylens.llm import queries, similar_vectors
from staylens.llm.projections import (
    SearchPlan,
    SearchConfig,
    unpack_sketches,
    compute_sketches,
)
from staylens.llm.similar_vectors import link_similar_vectors
from staylens.runtime import stored
from tests.comparing import assert_rows_equal
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def find_neighbors_brute_force(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    for index, component in enumerate(
        find_connected_components(len(ids), lambda left, right: adjacency[left][right])
    ):
        min_id = min(ids[member] for member in component)
        yield ids[index], sum(adjacency[index]) - 1, min_id, ids[index] == min_id


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=-1, keepdims=True)


def test_finds_all_links_in_clusters_much_larger_than_window(unusual_spark):
    rng = np.random.default_rng(1)
    center = rng.standard_normal((1, 32))
    chain = [rng.standard_normal(32)]
    for _ in range(30):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.96))
    cluster = [
        rotate_to_cosine(rng, center.repeat(150, 0), cosine)
        for cosine in (0.999, 0.975)
    ]
    vectors = rng.permutation(
        np.vstack(
            [*cluster, center.repeat(60, 0), chain, rng.standard_normal((400, 32))]
        )
    )
    config = SearchConfig(recall=1 - 1e-6, window=16, tile=64)
    result_df = link_similar_vectors(
        make_embeddings_df(unusual_spark, enumerate(vectors)), config
    )
    assert_rows_equal(
        result_df, find_neighbors_brute_force(range(len(vectors)), vectors)
    )


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    above, below = rng.standard_normal((2, 2000, 64))
    vectors = np.vstack(
        [
            above,
            rotate_to_cosine(rng, above, 0.950001),
            below,
            rotate_to_cosine(rng, below, 0.949999),
        ]
    )
    result_df = link_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors)),
        SearchConfig(recall=0.95, window=8),
    )
    linked_rows = result_df.filter("n_links > 0").collect()
    assert all(
        row.vec_id < 4000 and (row.n_links, row.component_id) == (1, row.vec_id % 2000)
        for row in linked_rows
    )
    assert len(linked_rows) >= 0.95 * 4000


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**10])
def test_search_plan_maintains_recall_across_table_sizes(vectors):
    rng = np.random.default_rng(3)
    plan = SearchPlan.of(SearchConfig(recall=0.9), vectors)
    base_vectors = rng.standard_normal((5000, 256))
    left, right = (
        unpack_sketches(compute_sketches(pa.array(list(side)), 0))
        for side in (base_vectors, rotate_to_cosine(rng, base_vectors, 0.95))
    )
    shares_prefix = np.equal(
        *(list(plan.keys(signs, plan.prefix_bits)) for signs in (left, right))
    ).any(axis=0)
    assert 0.885 <= (shares_prefix & plan.alike(left, right).diagonal()).mean() < 0.98


def test_window_neighbors_without_shared_prefix_are_linked_once(spark):
    rng = np.random.default_rng(4)
    config = SearchConfig(recall=0.9, window=199, tile=64)
    base_vectors = rng.standard_normal((200, 64))
    vectors = np.vstack([base_vectors, rotate_to_cosine(rng, base_vectors, 0.951)])
    plan = SearchPlan.of(config, len(vectors))
    signs = unpack_sketches(compute_sketches(pa.array(list(vectors)), config.seed))
    ranks = np.argsort(np.argsort(list(plan.keys(signs)), kind="stable"))
    prefixes = np.array(list(plan.keys(signs, plan.prefix_bits)))
    shares_prefix = (prefixes[:, :200] == prefixes[:, 200:]).any(axis=0)
    n_shared_windows = (abs(ranks[:, :200] - ranks[:, 200:]) <= config.window).sum(
        axis=0
    )
    assert (~shares_prefix & (n_shared_windows > 1)).any()
    is_linked = (shares_prefix | (n_shared_windows > 0)) & plan.alike(
        signs[:200], signs[200:]
    ).diagonal()
    result_df = link_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors)), config
    )
    assert_rows_equal(
        result_df.select("vec_id", "n_links"),
        [(vec_id, int(is_linked[vec_id % 200])) for vec_id in range(400)],
    )


def test_verifies_only_vectors_in_candidate_pairs(spark, monkeypatch):
    stored_dfs = {}
    monkeypatch.setattr(
        similar_vectors,
        "stored",
        lambda df, name: stored_dfs.setdefault(name, stored(df, name)),
    )
    rng = np.random.default_rng(5)
    dissimilar_vectors = rng.standard_normal((1000, 128))
    vectors = np.vstack(
        [dissimilar_vectors, rotate_to_cosine(rng, dissimilar_vectors[:10], 0.999)]
    )
    result_df = link_similar_vectors(make_embeddings_df(spark, enumerate(vectors)))
    assert (
        result_df.filter("n_links = 1").count()
        == stored_dfs["candidates"].count()
        == 20
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (None, [3e300, 4e300]),
        (2, [3e-300, 4e-300]),
        (3, [-3.0, -4.0]),
    ]
    rows += [
        (4, [3.0, 4.0, 0.0]),
        (None, [1.0]),
        (5, [1.0] * 20_000),
        (6, [2.0] * 20_000),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
        (3, 0, 3, True),
    ]
    expected += [
        (4, 0, 4, True),
        (None, 0, None, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(invalid_vectors, 10)
    ]
    assert_rows_equal(
        link_similar_vectors(with_conflicting_columns(make_embeddings_df(spark, rows))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(make_embeddings_df(spark, [])).collect() == []


def test_sample_data_links_match_brute_force(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pydict()
    expected = find_neighbors_brute_force(table["vec_id"], np.array(table["embedding"]))
    assert_rows_equal(queries.near_duplicate_embeddings(spark, sample_folder), expected)
