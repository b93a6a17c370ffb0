"""Selector rules for locating a page's title and body."""

from typing import NamedTuple


class AttributeCondition(NamedTuple):
    """A predicate on one attribute. ``op`` is "equals", "prefix" or "class"; unknown operators never match."""

    attr: str
    op: str
    val: str

    def holds(self, attributes: dict[str, str]) -> bool:
        """Return whether the attributes match. "class" matches a single class name or the full class list in order."""
        value = attributes.get(self.attr)
        if value is None or self.val is None:
            return False
        if self.op == "class":
            class_names = value.split()
            return self.val in class_names or self.val == " ".join(class_names)
        if self.op == "prefix":
            return value.startswith(self.val)
        return self.op == "equals" and value == self.val


class SelectorRule(NamedTuple):
    """Selects the elements that have this tag and meet every condition. Tag and attribute names are lowercase."""

    tag: str
    conditions: tuple[AttributeCondition, ...] = ()


class SelectorProfile(NamedTuple):
    """Rules in priority order. Each field uses the first rule that matches an element, even if its text is empty.

    An unclosed ``p`` contains the paragraphs that follow it, which duplicates their text. With
    ``close_paragraphs``, a new ``p`` implicitly closes the open one, as in a browser.
    """

    title: tuple[SelectorRule, ...]
    body: tuple[SelectorRule, ...]
    close_paragraphs: bool = False


def make_rule(tag: str, *conditions: tuple[str, str, str]) -> SelectorRule:
    """Build a rule from ``(attr, op, val)`` triples."""
    return SelectorRule(
        tag, tuple(AttributeCondition(*condition) for condition in conditions)
    )


# Plain headings and paragraphs, plus the two most common news layouts.
BASE_PROFILE = SelectorProfile(
    title=(
        make_rule("h1"),
        make_rule("h2"),
        make_rule("div", ("class", "class", "view_headline LoraMedium")),
    ),
    body=(make_rule("div", ("data-testid", "prefix", "paragraph-")), make_rule("p")),
)

# The base rules plus layouts for additional news and disaster-alert sites.
EXTENDED_PROFILE = SelectorProfile(
    title=(
        make_rule(
            "h1",
            ("class", "class", "_804759db85ec8cc17e4f"),
            ("data-testid", "equals", "ArticleHeader-headline"),
        ),
        make_rule("div", ("id", "equals", "alert_TC_Green_title_big")),
        make_rule("span", ("id", "equals", "ctl00_masterReportTitle")),
        make_rule("h1"),
        make_rule("h2"),
        make_rule("div", ("class", "class", "view_headline LoraMedium")),
        make_rule("div", ("data-qa", "equals", "headline")),
        make_rule("h1", ("class", "class", "css-xyz")),
        make_rule("div", ("class", "class", "alert_title")),
    ),
    body=(
        make_rule("div", ("data-testid", "prefix", "paragraph-")),
        make_rule("p"),
        make_rule("td", ("class", "class", "cell_value_summary")),
        make_rule("span", ("class", "class", "read")),
        make_rule("p", ("class", "class", "p_summary")),
        make_rule("p", ("class", "class", "css-at9mc1 evys1bk0")),
    ),
)

PROFILES = {"base": BASE_PROFILE, "extended": EXTENDED_PROFILE}
