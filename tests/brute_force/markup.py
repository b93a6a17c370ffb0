"""Reference article extraction built on the standard library's HTML parser."""

from dataclasses import dataclass
from html.parser import HTMLParser


@dataclass
class Element:
    tag: str
    attributes: dict
    text: str = ""

    def meets(self, attr, op, expected) -> bool:
        if attr is None or expected is None or attr.lower() not in self.attributes:
            return False
        actual = self.attributes[attr.lower()] or ""
        classes = [*actual.split(), " ".join(actual.split())]
        return {
            "equals": actual == expected,
            "prefix": actual[: len(expected)] == expected,
            "class": expected in classes,
        }.get(op, False)


class Document(HTMLParser):
    """An HTML parser that appends each text node to all of its enclosing elements."""

    def __init__(self, html: str | None, close_paragraphs: bool = False):
        super().__init__()
        self.close_paragraphs = close_paragraphs
        self.elements = []
        self.open = []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "p" and self.close_paragraphs:
            self.handle_endtag("p")
        self.elements.append(Element(tag, dict(attrs)))
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if not any(element.tag in ("script", "style") for element in self.open):
            for element in self.open:
                element.text += data

    def texts(self, rule) -> list[str]:
        tag, conditions = rule
        return [
            element.text.strip()
            for element in self.elements
            if element.tag == tag.lower()
            and all(element.meets(*condition) for condition in conditions)
        ]

    def field(self, name: str, rules) -> tuple[int | None, str | None]:
        """Return the index of the first matching rule and the title or body it extracts."""
        for index, texts in enumerate(map(self.texts, rules)):
            if texts:
                return index, texts[0] if name == "title" else " ".join(texts)
        return None, None

    def article(self, profile) -> tuple[str | None, str | None]:
        return (
            self.field("title", profile.title)[1],
            self.field("body", profile.body)[1],
        )
