"""Builders for small test corpora. All prose in these tests is generated from random syllables."""

from collections.abc import Iterable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ta ne ro mi su ka lo ver an is on del pra qui".split()

_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that operators use internally or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key size salt count digest document row rest copies target weight score ids rank kept shard n_tokens n_words "
    "positions prediction draw place place_in_key stratum source_key a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  two  spaces\tand a tab\r\nand a return;\r\n",
    "Café naïve İstanbul ΟΔΟΣ straße é  wide　spaces  here",
    "日本語の文章には空白がありません。😀𝔘\x00\x1f",
    "it's <|endoftext|> they'll e.g., 3.14!? a▁b",
    "a" * 3000,
)


def generate_text(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_long_text(num_words: int = 150_000) -> str:
    """Generate text with 50 words per line, about 1 MB by default."""
    rng = Random(99)
    return "\n".join(generate_text(rng, 50) for _ in range(num_words // 50))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing values are null."""
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column, which Spark cannot hash or compare, for each of `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns(
        {
            name: F.create_map(F.lit("name"), F.lit(name))
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def assert_columns_preserved(df: DataFrame, *replaced_cols: str) -> None:
    """Assert that columns from `with_conflicting_columns` appear once and are unchanged, except `replaced_cols`."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first()
    assert all(
        row[name] == {"name": name}
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced_cols
    )


def find_connected_components(num_nodes: int, has_edge) -> list[set[int]]:
    """Return the connected component of each node, by brute force over all pairs."""
    components = [{node} for node in range(num_nodes)]
    for left, right in combinations(range(num_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return components
