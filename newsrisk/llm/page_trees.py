"""Parse HTML pages into trees of block elements and align them using simple tree matching (Yang, 1991)."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

import numpy as np

TEXT_TAG = "#text"
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Text content elements and layout containers. All other elements are treated as inline.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address summary hgroup".split()
)
CONTAINER_TAGS = set(
    "main article section div center details table thead tbody tfoot tr td th".split()
)
# Tags, ARIA roles and class name keywords that mark boilerplate around the main content.
BOILERPLATE_TAGS = set("nav menu header footer aside form fieldset dialog".split())
_BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search form dialog alert".split()
)
_AD_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer sidebar banner cookie cookies "
    "consent notice popup newsletter subscribe share sharing related comment comments replies".split()
)
# Class names containing one of these keywords describe an element's contents or topic, not its role.
_MODIFIER_KEYWORDS = {"has", "with", "no", "and", "tag", "category"}

_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | {"br", "hr"}
_FORM_CONTROL_TAGS = {"button", "select", "textarea"}
_IGNORED_TAGS = _FORM_CONTROL_TAGS | set(
    "title script style template noscript iframe object svg canvas video audio".split()
)
_NO_CONTENT_TAGS = set(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADING_TAGS], HEADING_TAGS),
}

_MENU_LINK_SHARE, _ARTICLE_CHARS = 0.8, 250
# Elements nested deeper than this still delimit text, but do not get their own nodes.
_MAX_DEPTH = 100
# Maximum dynamic programming (DP) table cells held at once. Larger tables are halved and the second half recomputed.
_MAX_CELLS = 2**22
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)(?=\d{9})0*(\d{1,8})\d*")


class Node:
    """A block element, or a leaf holding the text between two block tags.

    Consecutive children with the same ``shape``, such as paragraphs or list items, are grouped into ``runs`` and
    aligned as a unit, so pages that differ only in run length match fully. ``weight`` is the score of a full match.
    """

    def __init__(
        self,
        tag: str,
        name: str = "",
        parent: "Node | None" = None,
        is_boilerplate: bool = False,
    ):
        self.tag = tag
        self.name = name
        self.parent = parent
        self.is_furniture = is_boilerplate
        self.depth = parent.depth + 1 if parent else 0
        self.runs: list[list[Node]] = []
        self.text = ""
        self.chars = 0
        self.link_chars = 0
        self.tags_inside = set()
        self.shape, self.weight, self.slot = 0, 2, 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            if not (node := stack.pop()).is_furniture:
                yield node
                stack.extend(
                    child for run in reversed(node.runs) for child in reversed(run)
                )

    def close(self) -> None:
        """Finalize this node's shape hash and statistics, and attach it to its parent."""
        self.shape = hash((self.tag, self.name, *(run[0].shape for run in self.runs)))
        self.weight += sum(run[0].weight for run in self.runs)
        if (parent := self.parent) is None:
            return
        self.is_furniture = self._is_menu() or (
            self.is_furniture and not self._wraps_article()
        )
        if not self.is_furniture:
            parent.chars, parent.link_chars = (
                parent.chars + self.chars,
                parent.link_chars + self.link_chars,
            )
            parent.tags_inside.update(self.tags_inside, [self.tag])
        # Unnamed div and td elements can only be distinguished by position, so they are never merged into a run.
        if (
            parent.runs
            and parent.runs[-1][0].shape == self.shape
            and (self.name or self.tag not in ("div", "td"))
        ):
            parent.runs[-1].append(self)
        else:
            parent.runs.append([self])

    def _is_menu(self) -> bool:
        is_list = (
            self.tag in ("ul", "ol", "div", "section", "table")
            and "h1" not in self.tags_inside
        )
        return is_list and self.link_chars > _MENU_LINK_SHARE * self.chars

    def _wraps_article(self) -> bool:
        """Check whether this node contains the article. Some sites wrap the page in a form or leave a menu unclosed."""
        num_signals = (
            len(self.tags_inside & {"h1", "article"})
            + (self.chars >= _ARTICLE_CHARS)
            + (self.tag == "form")
        )
        return "main" in self.tags_inside or (
            num_signals >= 2 and (self.tag == "form" or "h1" in self.tags_inside)
        )


class _OpenElement(NamedTuple):
    """An element that has not been closed yet, and the node that receives its content."""

    tag: str
    node: Node
    is_unseen: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_OpenElement("", Node("html"))]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (tag in _BLOCK_TAGS or "-" in tag) and not self._open[-1].is_unseen
        if is_block:
            self._end_text()
            while tag != "br" and (
                (open_tag := self._open[-1].node.tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(open_tag)
        if tag in _NO_CONTENT_TAGS:
            return
        _, node, is_hidden = self._open[-1]
        attributes = {name: (value or "").lower() for name, value in attrs}
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        keywords = _extract_class_keywords([*names, tag] if "-" in tag else names)
        is_hidden |= tag in _IGNORED_TAGS or "hidden" in attributes
        is_hidden |= "display:none" in attributes.get("style", "").replace(" ", "")
        if is_block and node.depth < _MAX_DEPTH:
            is_boilerplate = is_hidden or self._is_furniture(
                tag, attributes.get("role"), keywords
            )
            node = Node(
                tag, re.sub(r"\d+", "", " ".join(names[:1])), node, is_boilerplate
            )
            is_hidden = False
        else:
            is_hidden |= tag in BOILERPLATE_TAGS or bool(keywords & _AD_KEYWORDS)
        self._open.append(_OpenElement(tag, node, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def finish(self) -> Node:
        """Close any remaining open elements and return the root node."""
        while len(self._open) > 1:
            self._pop()
        self._end_text()
        self._open[0].node.close()
        return self._open[0].node

    def _is_furniture(self, tag: str, role: str | None, keywords: set[str]) -> bool:
        if role in _BOILERPLATE_ROLES or keywords & _BOILERPLATE_KEYWORDS:
            return True
        if tag == "header" or "header" in keywords:
            return not (
                self._open_tags["article"]
                or self._open_tags["main"]
                or keywords & {"article", "entry", "post"}
            )
        return tag in BOILERPLATE_TAGS

    def _pop(self) -> str:
        (tag, node, _), enclosing = self._open[-1], self._open[-2]
        if node is not enclosing.node or (
            tag in _BLOCK_TAGS and not enclosing.is_unseen
        ):
            self._end_text()
        if node is not enclosing.node:
            node.close()
        self._open_tags[self._open.pop().tag] -= 1
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            leaf = Node(TEXT_TAG, parent=self._open[-1].node)
            leaf.text, leaf.chars, leaf.link_chars = (
                text,
                len(text),
                min(self._link_chars, len(text)),
            )
            leaf.close()
        self._pieces, self._link_chars = [], 0


def _extract_class_keywords(names: list[str]) -> set[str]:
    """Return the first and last words of class names such as "site-footer" or "comment_list"."""
    tokenized_names = (
        re.findall("[a-z]+", name) for name in names if not re.search(r"\d[a-z]", name)
    )
    return {
        word
        for words in tokenized_names
        if _MODIFIER_KEYWORDS.isdisjoint(words)
        for word in words[:1] + words[-1:]
    }


def parse_page(html: str) -> Node:
    """Parse any string into a tree, tolerating missing or unmatched end tags and dropping truncated trailing markup."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub(r"\1", html.removeprefix("\ufeff")).replace(
            "<![", "<! ["
        )
        + "\n"
    )
    return builder.finish()


class TreeMatcher:
    """Simple tree matching: nodes match only if their tags and parents match, and sibling order is preserved.

    A matched pair scores 1, plus 1 if the names are equal. Scores depend only on shapes and are memoized by shape pair.
    """

    def __init__(self) -> None:
        self._known: dict[tuple[int, int], tuple[int, dict[int, int]]] = {}

    def match(self, left: Node, right: Node) -> tuple[int, dict[int, int]]:
        """Return the maximum matching score of two trees and the mapping from left to right child run indices."""
        if left.tag != right.tag:
            return 0, {}
        if (cache_key := (left.shape, right.shape)) not in self._known:
            children_score, pairs = self._match_children(
                *([run[0] for run in node.runs] for node in (left, right))
            )
            self._known[cache_key] = (
                1 + (left.name == right.name) + children_score,
                pairs,
            )
        return self._known[cache_key]

    def _match_children(
        self, left: list[Node], right: list[Node]
    ) -> tuple[int, dict[int, int]]:
        """Align two child lists. Identical shapes are an optimal match, so the common prefix skips the DP table."""
        j = prefix_len = sum(
            1
            for _ in takewhile(
                lambda pair: pair[0].shape == pair[1].shape, zip(left, right)
            )
        )
        score = sum(child.weight for child in left[:prefix_len])
        pairs = {index: index for index in range(prefix_len)}
        dp_rows = (
            self._rows(
                left[prefix_len:],
                right[prefix_len:],
                np.zeros(len(right) - prefix_len + 1, np.int32),
            )
            if right[prefix_len:]
            else ()
        )
        for i, (pair_scores, row, next_row) in enumerate(dp_rows, prefix_len):
            while best_score := row[j - prefix_len]:
                if (
                    pair_scores[j - prefix_len]
                    and best_score
                    == pair_scores[j - prefix_len] + next_row[j - prefix_len + 1]
                ):
                    score, pairs[i], j = (
                        score + int(pair_scores[j - prefix_len]),
                        j,
                        j + 1,
                    )
                    break
                if best_score == next_row[j - prefix_len]:
                    break
                j += 1
        return score, pairs

    def _rows(
        self, left: list[Node], right: list[Node], base_row: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each left child's scores against the right children, its DP row of suffix totals, and the next row."""
        _, unique_indices, inverse_indices = np.unique(
            [child.shape for child in right], return_index=True, return_inverse=True
        )

        def compute_row(next_row: np.ndarray, child: Node) -> tuple[np.ndarray, ...]:
            pair_scores = np.array(
                [self.match(child, right[index])[0] for index in unique_indices],
                np.int32,
            )[inverse_indices]
            row = next_row.copy()
            row[:-1] = np.maximum.accumulate(
                np.maximum(pair_scores + next_row[1:], next_row[:-1])[::-1]
            )[::-1]
            return pair_scores, row, next_row

        if len(left) > max(1, _MAX_CELLS // len(base_row)):
            first_half = left[: len(left) // 2]
            second_half = left[len(left) // 2 :]
            yield from self._rows(
                first_half,
                right,
                reduce(
                    lambda acc, child: compute_row(acc, child)[1],
                    second_half[::-1],
                    base_row,
                ),
            )
            yield from self._rows(second_half, right, base_row)
            return
        dp_rows = []
        for child in reversed(left):
            dp_rows.append(compute_row(dp_rows[-1][1] if dp_rows else base_row, child))
        yield from reversed(dp_rows)
