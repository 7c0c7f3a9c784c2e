"""Tests for tree CRF message passing, HTML parsing and main text extraction, on synthetic pages."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from keelbook.llm.main_text import extract_main_text, fit_page_model, label_by_landmarks
from keelbook.llm.page_trees import PageTrees
from keelbook.llm.tree_crf import Forest, TreeCrf
from tests.llm.corpus import generate_prose
from tests.support import collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def page(seed, article_tag="article", nav_tag="nav", sidebar_tag="aside"):
    blocks = [
        generate_prose(seed, 4),
        *generate_prose(seed, 40 + seed % 7 * 30).split("\n"),
        "End.",
    ]
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    html = (
        f"<body><{nav_tag}><ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul></{nav_tag}>"
        f"<{article_tag}><h1>{blocks[0]}</h1><div class='ad'>{generate_prose(-seed, 9)}</div>"
        f"{paragraphs}</{article_tag}><div id='comments'><p>{generate_prose(seed + 1000, 60)}</p></div>"
        f"<{sidebar_tag}><p>{generate_prose(seed + 1, 8)}</p></{sidebar_tag}>"
    )
    return html, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    labelled_pages = [
        page(n) if n % 2 else page(n, "div", "div", "div") for n in range(60)
    ]
    return fit_page_model(
        spark.createDataFrame(
            [*labelled_pages, (None, None), ("<p>", None)], "html string, text string"
        )
    )


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 0, 1, 1, 4, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0])
    forest = Forest(parents, depths, rng.normal(size=(4, 7)))
    crf = TreeCrf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))
    nodes = np.arange(7)
    children = np.flatnonzero(depths)
    marginals = np.zeros((3, 7))
    pair_counts = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parents[children]], states[children]
        weight = np.exp(
            (crf.weights @ forest.features)[states, nodes].sum()
            + crf.pairs[edges].sum()
        )
        marginals[states, nodes] += weight
        np.add.at(pair_counts, edges, weight)
    normalizer = marginals[:, 0].sum()
    actual_marginals, actual_pair_counts = crf.infer(forest)
    assert actual_marginals == pytest.approx(marginals / normalizer)
    assert actual_pair_counts == pytest.approx(pair_counts / normalizer)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp; b&#33; &lt;i&gt;&nbsp;\n c</p>", ["a & b! <i> c"]),
        ("<p><b>un<i>closed<br>tags<p>next", ["unclosed tags", "next"]),
        (
            "<title>t</title><script>x = '</p>'</script><style>p{}</style><!-- no -->text",
            ["text"],
        ),
        (
            "<div>before<ul><li>one<li>two</ul>after</div></div></p>",
            ["before", "one", "two", "after"],
        ),
        (
            "<p>press <button><div>here</div></button>now</p><p><button>never closed</p>on",
            ["press now", "on"],
        ),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert list(filter(None, PageTrees([html]).texts)) == blocks


def test_unseen_pages_are_extracted_exactly(spark, model):
    unseen_pages = [
        page(n) if n % 2 else page(n, "div", "div", "div") for n in range(100, 130)
    ]
    pages_df = spark.createDataFrame(
        [(n, None, html) for n, (html, _) in enumerate(unseen_pages)], PAGES_SCHEMA
    )
    assert [
        text for _, _, text in collect_tuples(extract_main_text(pages_df, model))
    ] == [text for _, text in unseen_pages]


def test_labels_only_pages_with_landmarks(spark):
    htmls = [
        page(1)[0],
        page(2, "div")[0],
        "<article>one</article><article>two</article>",
        None,
    ]
    pages_df = spark.createDataFrame([(0, None, html) for html in htmls], PAGES_SCHEMA)
    assert collect_tuples(label_by_landmarks(pages_df)) == [page(1)]


def test_handles_edge_case_pages(spark, model):
    paragraphs = generate_prose(0, 400_000).split("\n")
    long_page = "<article><h1>Long</h1><p>" + "<p>".join(paragraphs)
    nested_page = page(1)[0] + "<footer>" + "<div>" * 5000 + "deep"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", long_page),
        (3, "u", nested_page),
        (3, "u", nested_page),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumn(
        "text", lit("its own")
    )
    assert collect_tuples(extract_main_text(pages_df, model)) == [
        (None, None, ""),
        (1, "u", ""),
        (2, "u", "\n\n".join(["Long", *paragraphs])),
        *[(3, "u", page(1)[1])] * 2,
    ]


def test_handles_empty_inputs(spark, model):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert extract_main_text(empty_df, model).isEmpty()
    untrained_model = fit_page_model(label_by_landmarks(empty_df))
    assert (
        extract_main_text(
            spark.createDataFrame([(1, "u", page(1)[0])], PAGES_SCHEMA), untrained_model
        )
        .first()
        .text
        == ""
    )
