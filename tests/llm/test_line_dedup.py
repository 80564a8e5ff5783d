"""Tests that the incremental line index matches a full recount after every update."""

import string
from collections import Counter
from random import Random

import numpy as np
import pytest

from staylens.llm import queries
from staylens.llm.cuckoo import CuckooFilter
from staylens.llm.line_dedup import LineIndex
from staylens.sources.files import Folder
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_long_text,
    with_conflicting_columns,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def key_of(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER_CASE)


def count_documents_per_line(rows):
    return Counter(
        key
        for _, text in set(rows)
        for key in set(map(key_of, (text or "").split("\n")))
        if key
    )


def remove_frequent_lines(rows, indexed_rows, threshold):
    counts = count_documents_per_line(indexed_rows)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if counts[key_of(line)] < threshold]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_cuckoo_filter_removes_only_deleted_hashes():
    hashes = np.random.default_rng(1).integers(2**64, size=300_000, dtype=np.uint64)
    retained, to_delete, to_insert, unseen = np.split(hashes, [20_000, 40_000, 60_000])
    # Force collisions by flipping a bit that affects neither the bucket nor the fingerprint.
    colliding = retained[:500] ^ np.uint64(1 << 40)
    cuckoo_filter = CuckooFilter.of(np.concatenate([retained, to_delete, colliding]))
    assert cuckoo_filter.insert(to_insert) and len(bytes(cuckoo_filter)) < 2.2 * 60_500
    cuckoo_filter.delete(np.concatenate([to_delete, colliding]))
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert (
        cuckoo_filter.contains(retained).all()
        and cuckoo_filter.contains(to_insert).all()
    )
    assert (
        cuckoo_filter.contains(to_delete).mean() < 5e-4
        and cuckoo_filter.contains(unseen).mean() < 2e-4
    )
    assert not cuckoo_filter.insert(unseen)
    with pytest.raises(KeyError):
        cuckoo_filter.delete(unseen[:100])


def test_inserts_and_deletes_match_full_recount(unusual_spark, tmp_path, monkeypatch):
    rng = Random(1)
    rows = [
        (doc_id, "\n".join(f"line {int(rng.expovariate(1 / 150))}" for _ in range(12)))
        for doc_id in range(300)
    ]
    rows[0] = (None, rows[0][1])

    def to_df(batch_rows):
        return make_documents_df(unusual_spark, batch_rows)

    def assert_index_matches(indexed_rows, **strip_options):
        index = LineIndex(unusual_spark, str(tmp_path))
        assert_rows_equal(
            index.strip(to_df(rows), **strip_options).select(*RESULT_COLUMNS),
            remove_frequent_lines(rows, indexed_rows, 3),
        )
        assert_rows_equal(
            index.counts().select("n_documents"),
            [(count,) for count in count_documents_per_line(indexed_rows).values()],
        )

    def fail_write(*args):
        raise OSError("stopped")

    index = LineIndex.create(
        unusual_spark, str(tmp_path), min_documents=3, shards=3
    ).insert(to_df(rows[:20]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "create_text", fail_write)
        index.insert(to_df(rows))
    assert_index_matches(rows[:20])
    index.insert(to_df(rows[10:] + rows[-5:]))
    assert_index_matches(rows, max_broadcast_bytes=600)
    index.delete(to_df([*rows[:250], (999, None)]))
    assert_index_matches(rows[250:])
    index.compact().delete(to_df(rows[:260])).insert(to_df(rows[:40]))
    assert_index_matches(rows[:40] + rows[260:])


def test_exact_counts_eliminate_filter_false_positives(spark, tmp_path):
    rows = [
        (doc_id, "\n".join(f"shared {i}" for i in range(2800))) for doc_id in (1, 2)
    ]
    index = LineIndex.create(spark, str(tmp_path), min_documents=2, shards=1).insert(
        make_documents_df(spark, rows)
    )
    # At this load factor, the filter gives false positives for about 25 of these lines.
    unseen_df = make_documents_df(
        spark, [(3, "\n".join(f"own {i}" for i in range(300_000)))]
    )
    assert_rows_equal(
        index.strip(unseen_df).select("n_lines", "n_dropped"), [(300_000, 0)]
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    rows = [
        (
            doc_id,
            f"own {doc_id}\n\n{' Ten TIMES\r' if doc_id % 2 else 'ten times'}\nten times\n",
        )
        for doc_id in range(10)
    ]
    rows += [
        (doc_id, f"nine times\nnine times\n{'É' if doc_id % 2 else 'é'}\n ten times")
        for doc_id in range(9)
    ] * 2
    rows += [
        (20, "É"),
        (21, "ten times"),
        (22, generate_long_text() + "\nten times" * 50_000),
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS]
    result_df = queries.remove_shared_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), remove_frequent_lines(rows, rows, 10)
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.remove_shared_lines(make_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_folder):
    result_df = queries.deduplicated_lines(spark, sample_folder)
    assert assert_matches_sql(result_df, queries.DEDUPLICATED_LINES_SQL, sample_folder)
