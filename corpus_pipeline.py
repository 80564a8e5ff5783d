"""Pipeline from raw documents to training token ids: language identification, deduplication, mixing and encoding.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages except the
last preserve their input columns, regardless of name. Texts are never truncated, and empty input produces
empty output. A null `doc_id` is passed through, a null `lang` is filled in and a null `source` is treated as
a separate source. The first stage drops null and empty texts; later stages treat both as empty.
Duplicate rows are processed identically, except that the third stage keeps only one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.language_id import fit_language_model, identify_languages
from staylens.llm.mixing import mix_sources
from staylens.llm.near_duplicates import drop_near_duplicates
from staylens.llm.queries import (
    MIX_CONFIG,
    encode_documents,
    read_table,
    remove_shared_lines,
)
from staylens.runtime import stored


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and pack the row into a `rest` struct to avoid collisions with operator columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("rest")
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the `lang` labels, drop documents with no letters or an ambiguous language, and impute `lang`."""
    identified_df = identify_languages(
        _pack_extra_columns(docs), fit_language_model(docs)
    ).filter("NOT ambiguous")
    document = (
        F.col("rest")
        .withField("text", F.col("text"))
        .withField("lang", F.coalesce("rest.lang", "lang_pred"))
    )
    return identified_df.select(document.alias("document")).select("document.*")


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and update `n_chars`. Documents that become empty are kept."""
    document = (
        F.col("rest")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return (
        remove_shared_lines(_pack_extra_columns(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. A document sampled twice produces two rows."""
    return mix_sources(docs, MIX_CONFIG).documents()


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row into its n-best SentencePiece segmentations and decode the first as a round-trip check."""
    return encode_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_shared_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
