"""Feature extraction for DOM nodes, based on node type, text, markup cues and position in the page."""

import math
import re
from collections import Counter
from functools import cached_property
from itertools import pairwise

from staylens.llm.html_tree import (
    BOILERPLATE,
    CONTENT,
    HEADER,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TEXT_TAG,
    Node,
)

# Node features and their prior weights: each one's contribution to the log-odds of content before training.
FEATURE_PRIORS = {
    "is_text": 0.0,
    "is_element": 0.0,
    "in_paragraph": 0.5,
    "in_headline": 3.0,
    "in_boilerplate": -9.0,
    "in_article": 4.0,
    "beside_article": -5.0,
    "in_core": 2.5,
    "beside_core": -2.5,
    "link_share": -1.5,
    "in_link_list": -9.0,
    "length": 0.5,
    "page_share": 1.0,
    "ends_sentence": 0.3,
    "is_notice": -6.0,
}
# Child-to-parent edge kinds and their prior weights: how strongly each favours matching labels.
EDGE_PRIORS = {"text": 1.5, "plain": 0.7, "border": 0.1}

LINK_LIST_SHARE = 0.6
WRAPPER_SHARE = 0.4
# Multiplier on an element's text score, applied once for a title and once for a name that suggests content.
BOOST = 3
_LANDMARK_TAGS = ("article", "main")
_NON_WRAPPER_TAGS = ("nav", "aside", "header", "footer")
_GROUPING_TAGS = PARAGRAPH_TAGS | frozenset("blockquote dl ol ul".split())
_NOTICE_WORDS = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|^advertisement$", re.I
)
_NOTICE_CHARS = 300
_ASIDE_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)|leave a (reply|comment)|related( articles| posts| stories)?",
    re.I,
)


class Page:
    """A parsed page and its node features. If `use_cues` is false, markup cues and landmarks are ignored."""

    def __init__(self, nodes: list[Node], use_cues: bool = True) -> None:
        self.nodes, self._use_cues = nodes, use_cues
        self._chars = [len(node.text) for node in nodes]
        self._link_chars = [node.link_chars for node in nodes]
        self._last = list(range(len(nodes)))
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            self._chars[parent] += self._chars[index]
            self._link_chars[parent] += self._link_chars[index]
            self._last[parent] = max(self._last[parent], self._last[index])
        self._link_share = [
            link_chars / chars if chars else 0.0
            for link_chars, chars in zip(self._link_chars, self._chars)
        ]
        self._title_tag = "h1" if any(node.tag == "h1" for node in nodes) else "h2"
        self._cues = self._trusted_cues() if use_cues else [None] * len(nodes)
        # Track each node's strongest inherited non-content cue and its nearest non-paragraph container.
        self.depths = [0]
        self._warnings = [None]
        self._boxes = [0]
        for index, node in enumerate(nodes[1:], 1):
            cue = self._cues[index]
            inherited = self._warnings[node.parent]
            self.depths.append(self.depths[node.parent] + 1)
            self._warnings.append(
                cue
                if cue in (BOILERPLATE, HEADER) and inherited != BOILERPLATE
                else inherited
            )
            self._boxes.append(
                self._boxes[node.parent]
                if node.text or node.tag in PARAGRAPH_TAGS
                else index
            )

    def _holds(self, ancestor: int | None, index: int) -> bool:
        return ancestor is not None and ancestor <= index <= self._last[ancestor]

    def _is_beside(self, region: int | None, index: int) -> bool:
        overlaps_region = (
            region is None or self._holds(region, index) or self._holds(index, region)
        )
        return not overlaps_region and not self._holds(self.headline, index)

    def _ancestry(self, index: int | None) -> list[int]:
        """Return the indices of a node and its ancestors, excluding the root."""
        path = []
        while index:
            path.append(index)
            index = self.nodes[index].parent
        return path

    def _trusted_cues(self) -> list[str | None]:
        """Return node cues, adding those from headings like "3 comments" and ignoring page-wide form or layout wrappers."""
        cues = [node.cue for node in self.nodes]
        has_title_or_main = [node.tag in ("h1", "main") for node in self.nodes]
        first_title = None
        for index, (heading, node) in enumerate(pairwise(self.nodes)):
            if heading.tag in HEADING_TAGS and _ASIDE_HEADING.fullmatch(node.text):
                cues[index - 1 if heading.parent == index - 1 > 0 else index] = (
                    BOILERPLATE
                )
            elif heading.tag == self._title_tag and first_title is None:
                has_title_or_main[index], first_title = True, index
        for index in range(len(cues) - 1, 0, -1):
            node = self.nodes[index]
            has_title_or_main[node.parent] |= has_title_or_main[index]
            is_large = self._chars[index] >= WRAPPER_SHARE * self._chars[0]
            if (
                has_title_or_main[index]
                and is_large
                and node.cue != CONTENT
                and node.tag not in _NON_WRAPPER_TAGS
            ):
                cues[index] = CONTENT if node.tag in _LANDMARK_TAGS else None
        return cues

    def _is_paragraph(self, index: int) -> bool:
        """Check whether a node is text, a paragraph grouping element, or a `div` used as a paragraph."""
        node = self.nodes[index]
        return (
            bool(node.text)
            or node.tag in _GROUPING_TAGS
            or (node.tag == "div" and self._last[index] == index + 1)
        )

    @cached_property
    def _densest(self) -> int | None:
        """The element with the most paragraph text, excluding links and boilerplate. A title boosts its score."""
        scores, containers, titled_nodes = [0.0] * len(self.nodes), [0], set()
        for index, node in enumerate(self.nodes[1:], 1):
            container = containers[node.parent]
            containers.append(
                container
                if self._is_paragraph(index) and self._cues[index] != CONTENT
                else index
            )
            if (
                node.tag == self._title_tag
                and self._link_share[index] < LINK_LIST_SHARE
            ):
                titled_nodes |= {container, self._last[index] + 1}
            if node.text and not self._warnings[index]:
                non_link_chars = len(node.text) - node.link_chars
                scores[container] += non_link_chars
                if self.nodes[container].parent > 0:
                    scores[self.nodes[container].parent] += non_link_chars / 2
        boosts = (
            (index in titled_nodes) + (cue == CONTENT)
            for index, cue in enumerate(self._cues)
        )
        scores = [score * BOOST**boost for score, boost in zip(scores, boosts)]
        return scores.index(max(scores)) if any(scores) else None

    @cached_property
    def headline(self) -> int | None:
        """The last top-level heading before the end of the densest element, excluding those in the site header."""
        if self._densest is None:
            return None
        titles = [
            index
            for index in range(self._last[self._densest] + 1)
            if self.nodes[index].tag == self._title_tag
            and self._warnings[index] != BOILERPLATE
            and (
                self._holds(self.landmark, index)
                or not (self._warnings[index] or self._link_share[index])
            )
        ]
        return titles[-1] if titles else None

    @cached_property
    def core(self) -> int | None:
        """The densest element, expanded to an ancestor if needed to include a nearby headline."""
        candidates = self._ancestry(self._densest)[:3] if self.headline else []
        return next(
            (index for index in candidates if self._holds(index, self.headline)),
            self._densest,
        )

    @cached_property
    def landmark(self) -> int | None:
        """The innermost `article` or `main` element containing the densest element."""
        ancestors = self._ancestry(self._densest) if self._use_cues else []
        return next(
            (index for index in ancestors if self.nodes[index].tag in _LANDMARK_TAGS),
            None,
        )

    @cached_property
    def article(self) -> int | None:
        """The landmark, falling back to the innermost element that contains the core and has a content cue.

        Page-wide layout wrappers can also have content cues, so a core that contains the headline takes
        precedence over the fallback.
        """
        content_ancestor = next(
            (
                index
                for index in self._ancestry(self.core)
                if self._cues[index] == CONTENT
            ),
            None,
        )
        prefer_core = (
            content_ancestor and self.headline and self._holds(self.core, self.headline)
        )
        return self.landmark or (self.core if prefer_core else content_ancestor)

    @cached_property
    def _paragraph_tags(self) -> frozenset[str]:
        """The standard paragraph tags, plus the tag with the most text in this page's core."""
        chars_by_tag = Counter()
        for node in (
            self.nodes[self.core : self._last[self.core] + 1]
            if self.core is not None
            else ()
        ):
            chars_by_tag[self.nodes[node.parent].tag] += len(node.text)
        return _GROUPING_TAGS | {tag for tag, _ in chars_by_tag.most_common(1)}

    def _in_boilerplate(self, index: int) -> bool:
        return bool(self._warnings[index]) and not self._holds(self.headline, index)

    def _in_link_list(self, index: int) -> bool:
        container = self._boxes[index]
        return self._link_share[container] >= LINK_LIST_SHARE and not (
            self.core is not None and self._holds(container, self.core)
        )

    def declared_text(self) -> str | None:
        """Return the landmark's text without boilerplate or link lists, or None if the page has no landmark."""
        if self.landmark is None:
            return None
        text_indices = (
            index
            for index in range(self.landmark, self._last[self.landmark] + 1)
            if self.nodes[index].text
        )
        content_indices = (
            index
            for index in text_indices
            if not self._in_boilerplate(index) and not self._in_link_list(index)
        )
        return " ".join(self.nodes[index].text for index in content_indices)

    def edge_kinds(self) -> list[int]:
        """Return the kind of each node's edge to its parent, as an index into `EDGE_PRIORS`."""
        region_roots = (self.core, self.article, self.headline)
        border_flags = (
            bool(cue) or index in region_roots for index, cue in enumerate(self._cues)
        )
        return [
            0 if node.text else 1 + is_border
            for node, is_border in zip(self.nodes, border_flags)
        ]

    def features(self) -> list[tuple[float, ...]]:
        """Return each node's feature vector, in `FEATURE_PRIORS` order."""
        return [self._features_of(index, node) for index, node in enumerate(self.nodes)]

    def _features_of(self, index: int, node: Node) -> tuple[float, ...]:
        outside_boilerplate = not self._in_boilerplate(index)
        is_notice_candidate = 0 < len(node.text) <= _NOTICE_CHARS and not self._holds(
            self.article, index
        )
        return (
            node.tag == TEXT_TAG,
            node.tag != TEXT_TAG,
            node.tag == TEXT_TAG
            and self.nodes[node.parent].tag in self._paragraph_tags,
            self._holds(self.headline, index),
            not outside_boilerplate,
            outside_boilerplate and self._holds(self.article, index),
            self._is_beside(self.article, index),
            outside_boilerplate and self._holds(self.core, index),
            self._is_beside(self.core, index),
            self._link_share[index],
            self._in_link_list(index),
            math.tanh(len(node.text) / 100),
            len(node.text) / max(self._chars[0], 1),
            node.text.endswith((".", "!", "?", "。")),
            is_notice_candidate and _NOTICE_WORDS.search(node.text) is not None,
        )
