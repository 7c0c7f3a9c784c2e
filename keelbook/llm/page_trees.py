"""Parse web pages into trees of block elements with text-block leaves, and build node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import cached_property
from html.parser import HTMLParser

import numpy as np

from keelbook.llm.tree_crf import Forest

# Tags grouped by node kind. Any other tag is inline, so its text stays in the enclosing block.
_KINDS = {
    "text": "#text",
    "page": "#page",
    "paragraph": "p pre blockquote address figcaption caption dd dt summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table tbody thead tfoot tr figure details hgroup",
    "item": "li td th",
    "box": "div section center",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset",
    "furniture": "nav aside footer menu dialog",
    "silent": "script style title template noscript svg iframe object select textarea button",
}
_KIND = {name: kind_id for kind_id, name in enumerate(_KINDS)}
_KIND_OF_TAG = {
    tag: _KIND[name] for name, tags in _KINDS.items() for tag in tags.split()
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *_HEADINGS], _HEADINGS),
}

# Common class, id and role keywords that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright discussion disqus foot
    footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice overlay
    pager pagination popular popup promo rail recommended related replies reply respond responses
    search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar
    topbar trending widget""".split()
)
_ARTICLE_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe the content, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments?|replies|responses)[\W\d]*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SENTENCE_ENDS = tuple('.!?…"”。')
_UNNAMED, _NAMED_ARTICLE, _NAMED_HEADER, _NAMED_FURNITURE = range(4)


def _classify_attributes(attributes: list[tuple[str, str | None]]) -> int:
    """Classify an element as boilerplate, header, article or unnamed from its attributes."""
    attrs = {name: value or "" for name, value in attributes}
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower()
        for word in _ATTRIBUTE_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", names)
        )
    }
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if is_hidden or words & _BOILERPLATE_WORDS:
        return _NAMED_FURNITURE
    if "header" in words:
        return _NAMED_HEADER
    return _NAMED_ARTICLE if words & _ARTICLE_WORDS else _UNNAMED


class _TreeBuilder(HTMLParser):
    """Appends nodes in document order as (parent, depth, kind, attribute hint, link characters)."""

    def __init__(self, nodes: list[tuple], texts: list[str]):
        super().__init__()
        self.nodes, self.texts = nodes, texts
        self.open: list[tuple[str, int]] = []
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = self.silenced = self.link_depth = 0
        self._open("#page", [])

    def updatepos(self, start: int, end: int) -> int:
        """Skip line-number tracking, since positions are never reported."""
        return end

    def handle_starttag(self, tag: str, attrs: list) -> None:
        kind = _KIND_OF_TAG.get(tag)
        if kind == _KIND["silent"]:
            self._open(tag, [])
        elif kind is not None:
            if not self.silenced:
                self._end_block()
                while self.open[-1][0] == "p" or self.open[-1][
                    0
                ] in _IMPLICIT_CLOSE_TAGS.get(tag, ()):
                    self._close()
            self._open(tag, attrs)
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            self.link_depth = len(self.open)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif self.open_tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.silenced:
            self.pieces.append(data)
            if self.link_depth:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()

    def _open(self, tag: str, attributes: list) -> None:
        if self.silenced or _KIND_OF_TAG[tag] == _KIND["silent"]:
            self.silenced += 1
            node_id = self.open[-1][1]
        else:
            node_id = self._add(
                _KIND_OF_TAG[tag],
                _classify_attributes(attributes) if attributes else _UNNAMED,
                "",
            )
        self.open.append((tag, node_id))
        self.open_tags[tag] += 1

    def _close(self) -> str:
        if self.silenced:
            self.silenced -= 1
        else:
            self._end_block()
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self._add(_KIND["text"], _UNNAMED, text)
            self.pieces, self.linked = [], 0

    def _add(self, kind: int, attribute_hint: int, text: str) -> int:
        node_id = len(self.nodes)
        parent_id = self.open[-1][1] if self.open else node_id
        depth = len(self.open) - self.silenced
        self.nodes.append(
            (parent_id, depth, kind, attribute_hint, min(self.linked, len(text)))
        )
        self.texts.append(text)
        return node_id


class PageTrees:
    """Parsed trees for a batch of pages. Nodes are in document order, and only leaves have text."""

    def __init__(self, pages: Iterable[str]):
        nodes: list[tuple] = []
        self.texts: list[str] = []
        for html in pages:
            builder = _TreeBuilder(nodes, self.texts)
            builder.feed(html.removeprefix("\ufeff"))
            builder.close()
        self.parents, self.depths, self.kinds, self.naming, self.linked = np.array(
            nodes
        ).T
        self.bounds = np.append(np.flatnonzero(self.depths == 0), len(nodes))
        self.page = np.cumsum(self.depths == 0) - 1
        self.chars = np.array([len(text) for text in self.texts])
        self.is_text = self.chars > 0
        self._levels = Forest(self.parents, self.depths, np.empty(0)).levels[1:]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in `mask` and all their descendants."""
        in_subtree = mask.copy()
        for level in self._levels:
            in_subtree[level] |= in_subtree[self.parents[level]]
        return in_subtree

    def of_page(self, values: np.ndarray, agg_func: np.ufunc = np.add) -> np.ndarray:
        """Aggregate `values` by page and return the page's result for each node."""
        return agg_func.reduceat(values.astype(float), self.bounds[:-1])[self.page]

    def join_texts(self, mask: np.ndarray) -> list[str]:
        """Concatenate each page's selected text blocks, separated by blank lines."""
        leaves = np.flatnonzero(mask & self.is_text)
        leaves_by_page = np.split(leaves, leaves.searchsorted(self.bounds[1:-1]))
        return [
            "\n\n".join([self.texts[leaf] for leaf in page_leaves.tolist()])
            for page_leaves in leaves_by_page
        ]

    def declared_article(self) -> np.ndarray:
        """Flag non-boilerplate nodes in each page's sole `<article>`, or sole `<main>` if none."""
        in_boilerplate = self.within(self._furniture)
        is_article, is_main = (
            self._is(kind) & ~in_boilerplate for kind in ("article", "main")
        )
        is_landmark = np.where(self.of_page(is_article) > 0, is_article, is_main)
        return (
            self.within(is_landmark & (self.of_page(is_landmark) == 1))
            & ~in_boilerplate
        )

    def forest(self) -> Forest:
        """Compute each node's features and return the trees as a `Forest`."""
        node_content_chars = (self.chars - self.linked) * ~self.within(self._furniture)
        chars, content_chars, n_blocks = map(
            self.below, (self.chars, node_content_chars, self.is_text)
        )
        link_density = self.below(self.linked) / np.maximum(chars, 1)
        n_terminated_blocks = self.below(
            np.array([text.endswith(_SENTENCE_ENDS) for text in self.texts])
        )
        content_fraction = content_chars / np.maximum(
            self.of_page(node_content_chars), 1
        )

        # The element whose child paragraphs contain the most text is usually the article body.
        container_ids = self.parents[self.parents]
        container_ids = np.where(
            self._is("article")[self.parents], self.parents, container_ids
        )
        content_scores = np.bincount(
            container_ids, np.sqrt(node_content_chars), len(container_ids)
        )
        is_top_candidate = (content_scores > 0) & (
            content_scores == self.of_page(content_scores, np.maximum)
        )
        is_title = self._is("title") & ~self.within(self._furniture)
        # The smallest element containing both a title and some other text is usually the article.
        non_title_chars = self.below(node_content_chars * ~self.within(is_title))
        is_title_container = (self.below(is_title) > 0) & (
            20 * non_title_chars > self.of_page(node_content_chars)
        )
        is_title_container &= self.below(is_title_container) == 1
        is_landmark = (self._is("article") | self._is("main")) & (content_chars > 0)
        has_article_hint = (self.naming == _NAMED_ARTICLE) & (content_chars > 0)
        candidate_masks = (
            is_top_candidate,
            is_title_container,
            is_landmark,
            has_article_hint,
        )
        is_container = ~self.is_text & (n_blocks > 1)
        features = [
            *(self.kinds == kind for kind in _KIND.values()),
            self.naming == _NAMED_ARTICLE,
            self._furniture,
            self.within(self._furniture),
            link_density,
            link_density > 0.7,
            link_density * is_container,
            content_fraction,
            content_fraction > 0.999,
            chars == 0,
            np.log1p(np.minimum(chars / np.maximum(n_blocks, 1), 200)) / 5,
            n_terminated_blocks / np.maximum(n_blocks, 1),
            is_container,
            self.below(is_title) > 0,
            self._before_first(is_title) & (self.below(is_title) == 0),
            self.declared_article() & self.within(self._is("article")),
            *(
                relation
                for mask in candidate_masks
                for relation in self._relations(mask)
            ),
        ]
        return Forest(self.parents, self.depths, np.array(features, np.float32))

    def _is(self, kind: str) -> np.ndarray:
        return self.kinds == _KIND[kind]

    def _relations(self, mask: np.ndarray) -> list[np.ndarray]:
        """Return masks of the selected nodes, their subtrees, their ancestors and all other nodes.

        The last mask only covers pages that have a selected node.
        """
        in_subtree = self.within(mask)
        is_ancestor = self.below(mask) > mask
        return [
            mask,
            in_subtree,
            is_ancestor,
            (self.of_page(mask) > 0) & ~in_subtree & ~is_ancestor,
        ]

    def _before_first(self, mask: np.ndarray) -> np.ndarray:
        """Flag the nodes that precede their page's first node in `mask`, if there is one."""
        node_ids = np.arange(len(mask))
        first_match = self.of_page(np.where(mask, node_ids, np.inf), np.minimum)
        return np.isfinite(first_match) & (node_ids < first_match)

    @cached_property
    def _furniture(self) -> np.ndarray:
        """Mask of the elements whose tag, attributes or comments heading indicate boilerplate.

        A header inside the article counts as content. An element containing the title and most of
        the text, or an article and all of the text, is a page wrapper regardless of its attributes.
        """
        is_article = (
            self._is("article") | self._is("main") | (self.naming == _NAMED_ARTICLE)
        )
        is_page_header = (
            self._is("header") | (self.naming == _NAMED_HEADER)
        ) & ~self.within(is_article)
        is_likely_boilerplate = self._is("form") | (self.naming == _NAMED_FURNITURE)
        non_link_chars = self.below(self.chars - self.linked)
        text_fraction = non_link_chars / np.maximum(
            self.of_page(non_link_chars, np.maximum), 1
        )
        has_title = (
            self.below(self._is("title") & (non_link_chars > 0) | self._is("main")) > 0
        )
        is_wrapper = has_title & (text_fraction > 0.5) | (
            self.below(self._is("article")) > 0
        ) & (text_fraction == 1)
        return (
            self._is("furniture")
            | is_page_header
            | (is_likely_boilerplate | self._discussions()) & ~is_wrapper
        )

    def _discussions(self) -> np.ndarray:
        """Flag comment sections: elements that start with a heading such as "3 comments"."""
        is_first_child = self.parents == np.arange(len(self.parents)) - 1
        is_comment_section = np.zeros(len(self.parents), np.bool_)
        for heading in np.flatnonzero((self._is("heading") & is_first_child)[:-1]):
            is_comment_section[heading - 1] = bool(
                _COMMENTS_HEADING_PATTERN.fullmatch(self.texts[heading + 1])
            )
        return is_comment_section & (self.depths > 0)
