"""Tests for HTML parsing, CRF inference against brute-force enumeration, and extraction on held-out pages."""

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import queries
from staylens.llm.html_tree import parse_html
from staylens.llm.main_text import (
    UNTRAINED_MODEL,
    label_blocks,
    extract_main_text,
    fit_content_model,
    fit_on_landmarks,
    main_texts,
)
from staylens.llm.tree_field import Forest, TreeCRF
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

# The tag for each section of a synthetic page, in three markup styles: landmarks, class names and plain divs.
PAGE_SECTION_TAGS = {
    "menu": ("nav", 'div class="mainMenu"', "div"),
    "top": ("header", 'div id="masthead"', "div"),
    "notice": ('div role="dialog"', 'div class="cookie-bar"', "div"),
    "article": ("article", 'div class="post"', "div"),
    "advert": ("aside", 'div class="ad-slot"', "div"),
    "comments": ('section id="comments"', 'div class="comment-list"', "div"),
    "side": ("aside", 'div id="sidebar"', "div"),
    "bottom": ("footer", 'div class="site_footer"', "div"),
}
FRAGMENTS = "< > </ <!-- --> ' \" = & x <p> </p> <li> <h1> <nav> <a href> </a> <main> <svg> <div>".split()


def generate_page(rng, style):
    """Return the HTML of a synthetic page and its expected main text."""

    def render_section(name, content):
        return f"<{PAGE_SECTION_TAGS[name][style]}>{content}</{PAGE_SECTION_TAGS[name][style].split()[0]}>"

    def render_links(count):
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/">{generate_text(rng, 2)}</a>' for _ in range(count)
            )
            + "</ul>"
        )

    lengths = [50, *rng.choices([2, 40, 80], k=rng.randint(3, 7))]
    title = generate_text(rng, 5)
    blocks = [f"{generate_text(rng, length)}." for length in lengths]
    templates = [
        "<p>{}</p>",
        "<p><b>{}",
        "<blockquote>{}</blockquote>",
        "<div>{}</div>",
    ]
    body = "".join(rng.choice(templates).format(text) for text in blocks)
    body = rng.choice(["{}", "<div>{}</div>"]).format(
        body + render_section("advert", render_links(1))
    )
    comments = (
        f"<div><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 25)}.</div>"
        for _ in range(rng.randrange(7))
    )
    columns = [
        render_section("article", f"<h1>{title}</h1>{body}")
        + render_section("comments", "".join(comments))
    ]
    sidebar = render_section(
        "side",
        f"<h3>{generate_text(rng, 2)}</h3><p>{generate_text(rng, 20)}.</p>{render_links(4)}",
    )
    columns.insert(rng.randrange(2), sidebar)
    header = (
        render_section("top", generate_text(rng, 3))
        + render_section("menu", render_links(6))
        + render_section("notice", f"{generate_text(rng, 15)}.")
    )
    html = f"<html><body>{header}<div>{''.join(columns)}</div>{render_section('bottom', generate_text(rng, 12))}"
    return html, " ".join([title, *blocks])


def compute_exact_match_rate(model, style):
    pages = [generate_page(Random(seed), style) for seed in range(1000, 1150)]
    extracted_texts = (
        main_texts(pa.array([html for html, _ in pages]), model)
        .field("text")
        .to_pylist()
    )
    return np.mean(
        [text == expected for text, (_, expected) in zip(extracted_texts, pages)]
    )


@pytest.fixture(scope="module")
def sample_model(spark, sample_folder):
    return fit_on_landmarks(queries.read_table(spark, sample_folder, "pages"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c&amp;lt;&#233;&nbsp;d<br>e<p>f</div>",
            ["a bc&lt;é d e", "f"],
        ),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><title>no</title>a < b',
            ["a < b"],
        ),
        (
            '<a title="1 > 0" href=x>a</a><span hidden>no</span><i style="display: none">no</i><button>no',
            ["a"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>g",
            list("abcdefg"),
        ),
        ("<b><p>one</b>word</p><P CLASS=x>b</P><div class='cut", ["oneword", "b"]),
        (
            '<pre><span class="comment"># kept</span></pre><svg/>a<svg><text>no</text></svg><![if x]>',
            ["# kept", "a"],
        ),
    ],
)
def test_parses_visible_text_into_blocks(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    (page,) = main_texts(pa.array(["".join(fragments)]), UNTRAINED_MODEL).to_pylist()
    assert page["text"] == " ".join(page["text"].split())


def test_labels_short_blocks_by_position_in_main_text():
    nodes = parse_html(
        "<nav>end</nav><p>the long middle part</p><p>end</p><footer>the</footer>"
    )
    labels = label_blocks(nodes, "the long middle part end")
    assert [label for node, label in zip(nodes, labels) if node.text] == [0, 1, 1, 0]


def test_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    forest = Forest(
        parents, depths, rng.integers(2, size=9), rng.standard_normal((9, 3))
    )
    crf = TreeCRF(rng.standard_normal(3), rng.standard_normal((2, 2, 2)))
    labellings = np.array(list(product((0, 1), repeat=9)))

    def count_features(labels):
        pair_counts = np.zeros((2, 2, 2))
        np.add.at(pair_counts, (forest.edge_kinds, labels[parents], labels), depths > 0)
        return np.append(labels @ forest.features, pair_counts)

    feature_counts = np.array([count_features(labels) for labels in labellings])
    probabilities = np.exp(feature_counts @ np.append(crf.weights, crf.pairs))
    probabilities /= probabilities.sum()
    assert crf.marginals(forest) == pytest.approx(probabilities @ labellings)
    assert crf.gradient(forest, labellings[300]) == pytest.approx(
        feature_counts[300] - probabilities @ feature_counts
    )


def test_supervised_model_learns_layouts_without_semantic_markup(spark):
    labelled_pages = [generate_page(Random(seed), seed % 3) for seed in range(150)]
    model = fit_content_model(
        spark.createDataFrame(
            [*labelled_pages, (None, "a"), ("a", None)], "html string, text string"
        )
    )
    assert min(compute_exact_match_rate(model, style) for style in range(3)) >= 0.98


def test_training_labels_override_prior(spark):
    pages = [generate_page(Random(seed), 0) for seed in range(200)]
    untitled_pages = [(html, text.split(" ", 5)[5]) for html, text in pages]
    model = fit_content_model(
        spark.createDataFrame(untitled_pages[1:], "html string, text string")
    )
    assert (
        main_texts(pa.array([pages[0][0]]), UNTRAINED_MODEL)[0]["text"].as_py()
        == pages[0][1]
    )
    assert (
        main_texts(pa.array([pages[0][0]]), model)[0]["text"].as_py()
        == untitled_pages[0][1]
    )


def test_sample_model_generalizes_to_other_layouts(sample_model):
    assert (
        min(compute_exact_match_rate(sample_model, style) for style in range(3)) >= 0.95
    )


def test_handles_edge_cases(spark, sample_model):
    long_text = generate_long_text()
    cases = {
        None: "",
        "": "",
        "<nav><a href=/>only</a></nav><footer>boilerplate</footer>": "",
        "no markup 😀": "no markup 😀",
        "<form><div class=has-sidebar><h1>Title</h1><p>Wrapped in a form.</div></form>": "Title Wrapped in a form.",
        "<article><header><h1>A</h1>by nobody</header><p>Text here.<p><a href=/>b</a></article>": "A Text here. b",
        "<main><p>Short.</main><div id=comments>"
        + "<article><p>A far longer comment.</article>" * 50: "Short.",
        "<article><h1>A</h1><p>Text.<div><h3>2 comments</h3><p>One.<p>Two.</div></article>": "A Text.",
        "<div class=sidebar-right><div><h2>A title</h2><p>Text.</div><div id=side>no</div></div>": "A title Text.",
        "<h1>Above</h1><div id=content><p>Its content.</div><div>Beside it.</div>": "Above Its content.",
        "<article><h1>A</h1><p>© Quoted. All rights reserved.</article>": "A © Quoted. All rights reserved.",
        "<article>" + "<div>" * 20_000 + "deep": "deep",
        "<article><p>" + long_text.replace("\n", "<p>"): long_text.replace("\n", " "),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(html, 0) for html in cases] * 2, "html string, text int"
        )
    )
    result_df = extract_main_text(pages_df, sample_model)
    assert_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select("text", "n_chars"),
        [(text, len(text)) for text in cases.values()] * 2,
    )
    assert np.isfinite(fit_on_landmarks(pages_df).weights).all()


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert extract_main_text(pages_df, fit_on_landmarks(pages_df)).collect() == []


def test_extracts_sample_articles_without_shuffle(spark, sample_folder):
    result_df = queries.page_texts(spark, sample_folder)
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df, "simple").count("extract(") == 1
    )
    expected = []
    for page in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(result_df.drop("confidence"), expected)
