"""Extract the main text from web pages using a graphical model over the DOM tree.

Each node is labelled article, boilerplate, or frame (an ancestor element containing the article).
Node features provide local evidence for a state, and parent-child potentials propagate it, so a
one-word paragraph is retained with its neighbours and a long comment is dropped with its section.
Sum-product message passing gives each text block's exact marginal probability of being article.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, explode, xxhash64

from keelbook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    whole_text,
)
from keelbook.llm.page_trees import PageTrees
from keelbook.llm.training import bounded_sample
from keelbook.llm.tree_crf import Forest, TreeCrf

_STATES = _FRAME, _ARTICLE, _BOILERPLATE = range(3)
_EXAMPLE_SCHEMA = (
    "parents array<int>, depths array<int>, states array<int>, features array<float>"
)


def extract_main_text(
    pages: DataFrame, model: TreeCrf, min_probability: float = 0.5
) -> DataFrame:
    """Return page_id, url and `text`, keeping blocks with article marginal >= `min_probability`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line between them. Scripts, styles and HTML comments are excluded.

    Null or empty `html` produces empty text. Unclosed and unmatched tags are tolerated, and there
    is no limit on page length or depth. Duplicate rows get the same result, and empty input returns
    no rows. Other columns are ignored.
    """

    def extract(htmls: pa.Array) -> list[list[str]]:
        trees = PageTrees(htmls.to_pylist())
        marginals, _ = model.infer(trees.forest())
        return [trees.join_texts(marginals[_ARTICLE] >= min_probability)]

    text = apply_text_udf(pages.sparkSession, extract, "text string", "html")["text"]
    return pages.select("page_id", "url", text.alias("text"))


def label_by_landmarks(pages: DataFrame) -> DataFrame:
    """Return `html` and main `text` for pages that mark their article with `<article>` or `<main>`.

    In a diverse crawl, these pages provide training labels without manual annotation, from which
    the model generalizes to pages that have no landmarks.
    """

    def extract_landmark_text(htmls: pa.Array) -> list[list[str]]:
        trees = PageTrees(htmls.to_pylist())
        return [trees.join_texts(trees.declared_article())]

    text = apply_text_udf(
        pages.sparkSession, extract_landmark_text, "text string", "html"
    )["text"]
    return pages.select("html", explode(array_remove(array(text), "")).alias("text"))


def fit_page_model(
    labelled_pages: DataFrame, max_pages: int = 1000, max_page_chars: int = 200_000
) -> TreeCrf:
    """Train a tree CRF on `html` and its main `text`, with blocks separated by blank lines.

    Samples up to `max_pages` rows from pages of at most `max_page_chars` characters. Null text
    means the page has no article. A model trained on no pages extracts nothing.
    """
    eligible_pages = labelled_pages.select("html", "text").filter(
        F.length("html") <= max_page_chars
    )
    example = apply_text_udf(
        labelled_pages.sparkSession,
        _build_examples,
        _EXAMPLE_SCHEMA,
        "html",
        whole_text(),
    )
    table = (
        bounded_sample(eligible_pages, "html", max_pages)
        .select(xxhash64("html", "text").alias("order"), example.alias("example"))
        .select("order", "example.*")
        .toArrow()
        .sort_by("order")
    )
    node_counts = table["parents"].combine_chunks().value_lengths().to_numpy()
    parents, depths, states, features = (
        column.combine_chunks().flatten().to_numpy() for column in table.columns[1:]
    )
    n_features = len(PageTrees([""]).forest().features)
    parents = parents + np.repeat(lengths_to_offsets(node_counts)[:-1], node_counts)
    forest = Forest(parents, depths, features.reshape(-1, n_features).T.astype(float))
    return TreeCrf.fit(forest, states, len(_STATES))


def _build_examples(htmls: pa.Array, main_texts: pa.Array) -> list[pa.Array]:
    """Build one training example per page: its tree, node features and ground-truth states."""
    trees = PageTrees(htmls.to_pylist())
    in_article = np.zeros(len(trees.texts), np.bool_)
    for main_text, page_start, page_end in zip(
        main_texts.to_pylist(), trees.bounds, trees.bounds[1:]
    ):
        leaves = page_start + np.flatnonzero(trees.is_text[page_start:page_end])
        target_blocks = [" ".join(block.split()) for block in main_text.split("\n\n")]
        alignment = SequenceMatcher(
            None, [trees.texts[leaf] for leaf in leaves], target_blocks, False
        )
        for start, _, length in alignment.get_matching_blocks():
            in_article[leaves[start : start + length]] = True

    n_article_blocks = trees.below(in_article)
    contains_article = (
        (n_article_blocks > 0)
        & (n_article_blocks == trees.of_page(in_article))
        & ~trees.is_text
    )
    is_frame = (trees.below(contains_article) > 1) | (trees.depths == 0) & (
        n_article_blocks == 0
    )
    states = np.select(
        [is_frame, n_article_blocks > 0], [_FRAME, _ARTICLE], _BOILERPLATE
    )
    features = trees.forest().features
    node_arrays = (trees.parents - trees.bounds[trees.page], trees.depths, states)
    return [
        *(
            to_list_array(values.astype(np.int32), trees.bounds)
            for values in node_arrays
        ),
        to_list_array(features.T.ravel(), trees.bounds * len(features)),
    ]
