"""End-to-end tests that each pipeline stage's output propagates to the next stage."""

import os
import pickle
import subprocess
import sys
from random import Random

from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import queries
from staylens.llm.main_text import main_texts
from staylens.llm.segmentation import Segmenter, decode_pieces
from staylens.llm.tokenizing import TextEncoder
from staylens.llm.words import get_vocabulary_path
from staylens.runtime import stored
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

OTHER_SYLLABLES = "zh yx wu gg ch bj".split()


def test_documents_are_filtered_at_expected_stage(spark):
    rng = Random(1)
    texts = {
        doc_id: (
            generate_text(rng, 200, OTHER_SYLLABLES)
            if doc_id % 2
            else generate_text(rng, 200)
        )
        for doc_id in range(40)
    }
    rows = [
        (
            doc_id,
            f"{text}\nShared footer",
            "ab"[doc_id % 2],
            (None, "s")[doc_id % 3 > 0],
        )
        for doc_id, text in texts.items()
    ]
    rows += [
        (50, None, "a"),
        (51, "1234 5678", "a"),
        (52, "", None),
        rows[3],
        (53, f"{texts[0]} more", "a"),
    ]
    rows += [
        (None, generate_text(rng, 50), None),
        (54, generate_long_text(20_000), "a", "long"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            stored(
                stage(spark, stage_outputs[-1] if stage_outputs else docs_df, ""), name
            )
        )
    identified_df, stripped_df, deduplicated_df, mixed_df, encoded_df = stage_outputs

    for output_df in stage_outputs[:-1]:
        assert output_df.dtypes == docs_df.dtypes
        assert_columns_preserved(output_df)
    assert_rows_equal(
        identified_df.select("doc_id"),
        [(doc_id,) for doc_id in (*texts, 3, 53, None, 54)],
    )
    assert_rows_equal(identified_df.filter("doc_id IS NULL").select("lang"), [("a",)])
    assert_rows_equal(
        stripped_df.filter("doc_id = 1").select("text", "n_chars"),
        [(texts[1], len(texts[1]))],
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in (*texts, None, 54)]
    )
    assert {row["count"] for row in mixed_df.groupBy("doc_id").count().collect()} == {
        1,
        2,
    }
    decoded_df = decode_pieces(encoded_df, get_vocabulary_path(queries.PIECE_MODEL))
    assert_rows_equal(
        decoded_df.select("doc_id", "text"), mixed_df.select("doc_id", "text").collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_executor_code_unpickles_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        (Segmenter, TextEncoder, main_texts), pickle.HIGHEST_PROTOCOL
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'staylens' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        env=os.environ,
        check=True,
    )
