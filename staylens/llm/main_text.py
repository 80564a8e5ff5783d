"""Main text extraction from web pages with a tree-structured conditional random field (CRF).

Each DOM node is labelled as content or non-content. Node features determine the unary potentials, and edge
potentials couple each label to its parent's, so a short line inside an article is kept and a long one among
adverts is dropped. Sum-product belief propagation computes each block's marginal probability of being content.

The potentials are trained on pages whose main text is known. If no labelled pages are available, weak labels
are derived from HTML landmarks. Each training page is also included with its markup cues masked, so that the
model generalizes to pages without them.
"""

from bisect import bisect_left, insort
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import (
    map_in_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from staylens.llm.frames import uniform_hash, text_or_empty
from staylens.llm.html_tree import Node, parse_html
from staylens.llm.page_features import EDGE_PRIORS, FEATURE_PRIORS, Page
from staylens.llm.tree_field import Forest, TreeCRF

MAX_TRAINING_PAGES = 400
MAX_TRAINING_NODES = 2000
SLICE_BYTES = 1 << 20

UNTRAINED_MODEL = TreeCRF(
    np.array(list(FEATURE_PRIORS.values())),
    np.multiply.outer(list(EDGE_PRIORS.values()), np.eye(2)),
)

_TREE_SCHEMA = "struct<parents: array<long>, depths: array<long>, edge_kinds: array<long>, features: array<double>>"


def label_blocks(nodes: list[Node], main_text: str) -> list[int]:
    """Label each node 1 if it is a block of `main_text` or its text is mostly such blocks, and 0 otherwise.

    Blocks are aligned longest first. Short blocks could match anywhere, so each search is restricted to the
    span between the neighbours already matched.
    """
    padded = f" {' '.join(main_text.split())} "
    matches = [(-1, 0, 0), (len(nodes), len(padded), len(padded))]
    signed_lengths = [-len(node.text) for node in nodes]
    for index in sorted(
        filter(signed_lengths.__getitem__, range(len(nodes))),
        key=signed_lengths.__getitem__,
    ):
        insert_at = bisect_left(matches, (index,))
        start = padded.find(
            f" {nodes[index].text} ",
            matches[insert_at - 1][2],
            matches[insert_at][1] + 1,
        )
        if start >= 0:
            signed_lengths[index] *= -1
            insort(matches, (index, start, start + signed_lengths[index] + 1))
    for index in range(len(nodes) - 1, 0, -1):
        signed_lengths[nodes[index].parent] += signed_lengths[index]
    return [int(length > 0) for length in signed_lengths]


def _page_to_tree(page: Page) -> dict[str, list]:
    return {
        "parents": [node.parent for node in page.nodes],
        "depths": page.depths,
        "edge_kinds": page.edge_kinds(),
        "features": np.array(page.features(), np.float64).ravel(),
    }


def _build_forest(trees: list[dict]) -> tuple[Forest, np.ndarray]:
    """Concatenate trees into a `Forest` and return it with each tree's node offset."""
    offsets = lengths_to_offsets([len(tree["parents"]) for tree in trees])
    parents, depths, edge_kinds = (
        np.fromiter(chain.from_iterable(tree[name] for tree in trees), np.int64)
        for name in ("parents", "depths", "edge_kinds")
    )
    features = np.concatenate([[], *(tree["features"] for tree in trees)]).reshape(
        -1, len(FEATURE_PRIORS)
    )
    return (
        Forest(
            parents + offsets[offsets_to_segment_ids(offsets)],
            depths,
            edge_kinds,
            features,
        ),
        offsets,
    )


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to `max_pages` distinct pages by hash, prefiltering to about twice that many before the shuffle."""
    hashed = pages.filter("html IS NOT NULL").withColumn(
        "draw", uniform_hash(*pages.columns)
    )
    n_distinct = hashed.agg(F.approx_count_distinct("draw")).first()[0]
    return (
        hashed.filter(F.col("draw") * n_distinct <= 2 * max_pages)
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .drop("draw")
    )


def label_by_landmarks(pages: DataFrame) -> DataFrame:
    """Return (html, text) for pages with an `article` or `main` element, using its text as a weak label."""

    @F.arrow_udf("string")
    def extract_landmark_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (Page(parse_html(html.as_py())).declared_text() for html in htmls),
            pa.string(),
        )

    html = F.make_valid_utf8(text_or_empty("html"))
    return pages.select(
        "html", extract_landmark_text.asNondeterministic()(html).alias("text")
    ).filter("text IS NOT NULL")


def _fit(sample: DataFrame, max_nodes: int) -> TreeCRF:
    def build_examples(html: str, text: str) -> list[dict]:
        nodes = parse_html(html)
        if len(nodes) > max_nodes:
            return []
        trees = [_page_to_tree(Page(nodes, use_cues)) for use_cues in (True, False)]
        labels = label_blocks(nodes, text)
        return [
            {"tree": tree | {"features": tree["features"].tolist()}, "labels": labels}
            for tree in trees
        ]

    schema = f"array<struct<tree: {_TREE_SCHEMA}, labels: array<long>>>"
    examples = F.udf(build_examples, schema, useArrow=True)(
        F.make_valid_utf8("html"), F.make_valid_utf8("text")
    )
    table = sample.select(F.inline(examples)).toArrow()
    trees = [
        {name: value.values.to_numpy() for name, value in tree.items()}
        for tree in table["tree"]
    ]
    labels = np.fromiter(chain.from_iterable(table["labels"].to_pylist()), np.int64)
    return UNTRAINED_MODEL.trained(_build_forest(trees)[0], labels)


def fit_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
) -> TreeCRF:
    """Train on labelled (html, text) pages, ignoring rows with a null. With no rows, return `UNTRAINED_MODEL`.

    Args:
        max_pages: Maximum number of distinct pages to sample. Pages are parsed on the executors, and only
            their features are collected to the driver.
        max_nodes: Sampled pages with more nodes than this are skipped.
    """
    return _fit(
        _sample_pages(
            labelled_pages.select("html", "text").filter("text IS NOT NULL"), max_pages
        ),
        max_nodes,
    )


def fit_on_landmarks(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
) -> TreeCRF:
    """Sample unlabelled pages and train, as in `fit_content_model`, on those with landmark-derived labels."""
    return _fit(
        label_by_landmarks(_sample_pages(pages.select("html"), max_pages)), max_nodes
    )


def main_texts(
    htmls: pa.Array, model: TreeCRF, threshold: float = 0.5
) -> pa.StructArray:
    """Return the `text` of each page's predicted content blocks and their length-weighted mean probability."""
    pages = [Page(parse_html(html)) for html in htmls.to_pylist()]
    forest, offsets = _build_forest([_page_to_tree(page) for page in pages])
    marginals = model.marginals(forest).tolist()
    rows = []
    for page, (start, stop) in zip(pages, pairwise(offsets)):
        blocks = (
            (node.text, prob)
            for node, prob in zip(page.nodes, marginals[start:stop])
            if node.text
        )
        content_blocks = [(text, prob) for text, prob in blocks if prob > threshold]
        n_chars = sum(len(text) for text, _ in content_blocks)
        confidence = (
            sum(len(text) * prob for text, prob in content_blocks) / n_chars
            if content_blocks
            else None
        )
        rows.append((" ".join(text for text, _ in content_blocks), confidence))
    return pa.array(rows, pa.struct({"text": pa.string(), "confidence": pa.float64()}))


def extract_main_text(
    pages: DataFrame, model: TreeCRF, threshold: float = 0.5
) -> DataFrame:
    """Add `text` (the space-joined content blocks of the full `html`), `n_chars` and `confidence` columns.

    Rows are processed independently, without a shuffle, so duplicates get identical results. Pages that are
    null, empty or have no content get an empty text and a null confidence. Malformed HTML is parsed on a
    best-effort basis, with no depth or length limit. Blocks whose probability equals the threshold are
    excluded. Other columns are preserved, and empty input produces empty output.
    """

    @F.arrow_udf("text string, confidence double")
    def extract(htmls: pa.Array) -> pa.Array:
        return map_in_slices(
            lambda batch: main_texts(batch, model, threshold), htmls, SLICE_BYTES
        )

    extracted = extract(F.make_valid_utf8(text_or_empty("html")))
    n_chars = F.length(extracted["text"]).cast("long")
    return pages.withColumns(
        {
            "text": extracted["text"],
            "n_chars": n_chars,
            "confidence": F.round(extracted["confidence"], 6),
        }
    )
