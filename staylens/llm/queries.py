"""Predefined corpus jobs over a folder of Parquet tables: `documents`, `pages`, `labels` and `embeddings`.

Vocabulary files are loaded from the directory set by the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.language_id import fit_language_model, identify_languages
from staylens.llm.line_dedup import LineIndex
from staylens.llm.main_text import extract_main_text, fit_on_landmarks
from staylens.llm.mixing import MixConfig, mix_sources
from staylens.llm.near_duplicates import near_duplicate_groups
from staylens.llm.quality import evaluate_quality
from staylens.llm.segmentation import encode_pieces
from staylens.llm.similar_vectors import link_similar_vectors
from staylens.llm.token_counts import length_histogram
from staylens.llm.token_store import TokenStore, ids_checksum
from staylens.llm.words import get_vocabulary_path
from staylens.runtime import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
STORING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return the top four SentencePiece segmentations of each document, dropping the text column."""
    encoded = encode_pieces(
        documents.select("doc_id", "text"),
        model_path or get_vocabulary_path(PIECE_MODEL),
        n_best=4,
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", "score", "alternatives", "lossless"
    )


def remove_shared_lines(documents: DataFrame) -> DataFrame:
    """Build a new line index and remove lines that appear in ten or more documents."""
    spark = documents.sparkSession
    return (
        LineIndex.create(spark, new_scratch_path(spark, "line-index"))
        .insert(documents)
        .strip(documents)
    )


def piece_segmentations(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's best SentencePiece ids, its next three segmentations and a lossless round-trip flag."""
    return encode_documents(read_table(spark, folder, "documents"), model_path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages whose markup identifies the article."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_on_landmarks(pages)).select(
        "page_id", "url", "text", "n_chars", "confidence"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a mix sized at 150% of the corpus, capped at two epochs."""
    return mix_sources(read_table(spark, folder, "documents"), MIX_CONFIG).ledger()


def token_length_histogram(
    spark: SparkSession, folder: str, vocab_path: str | None = None
) -> DataFrame:
    """Return, per encoded length, the document count, quantile and tokens retained at that context length."""
    return length_histogram(
        read_table(spark, folder, "documents"),
        vocab_path or get_vocabulary_path(COUNTING_VOCABULARY),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a weighted Jaccard similarity threshold of 0.8 over five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    vocab_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Write token ids to a new token store and read back each document's offset, length and checksum."""
    store = TokenStore(spark, output_path or new_scratch_path(spark, "token-store"))
    store.write(
        read_table(spark, folder, "documents"),
        vocab_path or get_vocabulary_path(STORING_VOCABULARY),
        END_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return each document's line counts and remaining-text hash."""
    deduplicated = remove_shared_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH numbered AS (SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents),
split AS (SELECT row_no, doc_id, md5(text) AS content, string_split(text, chr(10)) AS lines FROM numbered),
lines AS (SELECT row_no, doc_id, content, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
frequent AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT (doc_id, content)) >= 10)
SELECT doc_id, count(*) AS n_lines, count(frequent.key) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (frequent.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent ON keyed.key = frequent.key
GROUP BY row_no, doc_id
"""


def is_held_out() -> Column:
    """Return a predicate for the third of the documents that `document_languages` excludes from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using a model trained with a third of the documents held out."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.filter(~is_held_out()))
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and pass/fail result, with false rejections certified at 5% or less per language."""
    results = evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine similarity threshold of 0.95."""
    return link_similar_vectors(read_table(spark, folder, "embeddings"))
