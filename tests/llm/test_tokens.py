"""Tests for token counts and the token store against full-text encoding with the tokenizers library."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from staylens.llm import queries
from staylens.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from staylens.llm.token_store import StorageLayout, TokenStore
from staylens.llm.tokenizing import TextEncoder
from staylens.llm.words import WordCache, get_vocabulary_path
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [*"ab Z1.,!\n\t\r'é́ 　 \x85\x1c日", "'s", "  ", "<|endoftext|>"]


def load_encoder(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module", params=[queries.COUNTING_VOCABULARY, queries.STORING_VOCABULARY]
)
def both_encoders(request):
    return TextEncoder(
        Path(get_vocabulary_path(request.param)).read_bytes()
    ), load_encoder(request.param)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    word_encoder, encode_full_text = both_encoders
    assert word_encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_full_text(text) for text in texts
    ]


def test_falls_back_to_full_text_encoding_for_unsupported_pre_tokenizer():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.COUNTING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "Words, each with a space.\nAdded!"
    assert TextEncoder(tokenizer.to_str().encode()).encode(
        pa.array([text])
    ).to_pylist() == [tokenizer.encode(text).ids]


@pytest.mark.parametrize(("max_bytes", "computed"), [(10**6, 3), (0, 4)])
def test_word_cache_recomputes_only_after_eviction(max_bytes, computed):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or pc.binary_length(words), max_bytes
    )
    for words in ([b"a", b"bb"], [b"ccc", b"a"], [b"bb"]):
        assert cache(pa.array(words)).to_pylist() == [len(word) for word in words]
    assert len(cache_misses) == computed


def test_length_histogram_truncated_totals_and_quantiles_match_reference(unusual_spark):
    rng = Random(1)
    encode = load_encoder(queries.COUNTING_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *(generate_text(rng, rng.randrange(12)) for _ in range(150)),
    ]
    rows = [(None, text, None, rng.choice(["a", "a", None])) for text in texts] * 2
    lengths_by_source = {
        source: [len(encode(row[1])) for row in rows if row[3] == source]
        for source in ("a", None)
    }
    documents_df = with_conflicting_columns(make_documents_df(unusual_spark, rows))
    histogram_df = length_histogram(
        documents_df, get_vocabulary_path(queries.COUNTING_VOCABULARY), ["source"]
    )

    def build_expected_row(source, lengths, n):
        tail_lengths = lengths[lengths >= n]
        retained_tokens = np.minimum(lengths, n).sum()
        cumulative_fraction = (lengths <= n).mean()
        counts = (
            n,
            (lengths == n).sum(),
            len(tail_lengths),
            tail_lengths.sum(),
            retained_tokens,
        )
        return (
            source,
            *map(int, counts),
            float(cumulative_fraction),
            len(lengths),
            int(lengths.sum()),
        )

    assert_rows_equal(
        histogram_df,
        [
            build_expected_row(source, np.array(lengths), n)
            for source, lengths in lengths_by_source.items()
            for n in set(lengths)
        ],
    )
    limits = [*range(60), 2048, 10**9]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert_rows_equal(
        truncated_totals(histogram_df, limits, ["source"]),
        [
            (
                source,
                limit,
                sum(n > limit for n in lengths),
                sum(min(n, limit) for n in lengths),
                sum(max(n - limit, 0) for n in lengths),
            )
            for source, lengths in lengths_by_source.items()
            for limit in limits
        ],
    )
    assert_rows_equal(
        length_quantiles(histogram_df, probabilities, ["source"]),
        [
            (source, q, int(np.quantile(lengths, q, method="inverted_cdf")))
            for source, lengths in lengths_by_source.items()
            for q in probabilities
        ],
    )


def test_sample_data_token_counts_match_reference(
    spark, sample_folder, sample_documents
):
    encode = load_encoder(queries.COUNTING_VOCABULARY)
    length_counts = Counter(len(encode(doc["text"])) for doc in sample_documents)
    assert_rows_equal(
        queries.token_length_histogram(spark, sample_folder).select(
            "n_tokens", "n_documents"
        ),
        length_counts.items(),
    )


def test_sample_data_is_stored_in_order_with_checksums(
    unusual_spark, sample_folder, sample_documents
):
    encode = load_encoder(queries.STORING_VOCABULARY)
    encoded = sorted(
        (doc["doc_id"], [*encode(doc["text"]), 2]) for doc in sample_documents
    )
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert_rows_equal(queries.stored_token_ids(unusual_spark, sample_folder), expected)


@pytest.mark.parametrize(
    ("encoding", "on_disk"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_edge_case_rows_with_configured_parquet_layout(
    unusual_spark, tmp_path, encoding, on_disk
):
    rng = Random(2)
    encode = load_encoder(queries.STORING_VOCABULARY)
    rows = [(doc_id, generate_text(rng, 100)) for doc_id in range(600)]
    rows += [
        (doc_id, text) for doc_id in (None, -(2**63), 7) for text in EDGE_CASE_TEXTS
    ] + [rows[0], (2**63 - 1, generate_long_text())]
    store = TokenStore(unusual_spark, str(tmp_path))
    layout = StorageLayout(
        encoding, row_group_bytes=16 << 10, page_bytes=4 << 10, page_rows=8
    )
    documents_df = with_conflicting_columns(make_documents_df(unusual_spark, rows))
    store.write(
        documents_df, get_vocabulary_path(queries.STORING_VOCABULARY), 2, layout
    )

    stored_rows = store.read().orderBy("start").collect()
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (doc_id, *encode(text), 2) for doc_id, text in rows
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    file_doc_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert (
        file_doc_ids
        == [row.doc_id for row in stored_rows]
        == sorted(file_doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    )
    column_chunks = [
        file.metadata.row_group(index).column(4)
        for file in files
        for index in range(file.num_row_groups)
    ]
    assert len(column_chunks) > len(files) > 1
    assert all(
        chunk.has_offset_index and chunk.has_column_index for chunk in column_chunks
    )
    assert on_disk in str(
        max(column_chunks, key=lambda chunk: chunk.num_values).encodings
    )

    token_stream = [token for row in stored_rows for token in row.ids]
    for start, stop in (
        (0, 1),
        (5000, 90_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (7, 7),
    ):
        range_rows = store.read_tokens(start, stop).orderBy("start").collect()
        assert [token for row in range_rows for token in row.ids] == token_stream[
            start:stop
        ]
    pushdown_plan = get_query_plan(
        store.read().filter("doc_id = 300").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,300)" in pushdown_plan and "ids" not in pushdown_plan


def test_empty_input_returns_no_rows_and_store_rejects_overwrite(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    vocabulary_path = get_vocabulary_path(queries.STORING_VOCABULARY)
    assert length_histogram(empty_df, vocabulary_path).collect() == []
    store = TokenStore(spark, str(tmp_path))
    store.write(empty_df, vocabulary_path, 2)
    assert store.read().collect() == store.read_tokens(0, 10).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(empty_df, vocabulary_path, 2)
