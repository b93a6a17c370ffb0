"""Reference implementations of text cleaning and offline enrichment for a single text."""

import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import batched, groupby

import numpy as np

from newsrisk.functions.labels import IMPACT_AREAS, CATEGORIES
from newsrisk.functions.text import BOILERPLATE_PHRASES

NO_AREA = "Unclear Impact"
NO_REASON = "The impact on supply chain is not specified."


@cache
def is_word_character(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


def strip_symbols(text: str) -> str:
    return "".join(
        c for c in text if is_word_character(c) or c.isspace() or c in ",.!?'\""
    )


def clean_text(text: str) -> str:
    for phrase in BOILERPLATE_PHRASES:
        text = "".join(text.split(phrase))
    return strip_symbols(text).strip()


def tokens(text: str) -> tuple[str, ...]:
    return tuple(
        "".join(chars).lower()
        for is_word, chars in groupby(text, is_word_character)
        if is_word
    )


def sentences(text: str) -> list[str]:
    sentence_words = [[]]
    for word in text.split():
        sentence_words[-1].append(word)
        if word[-1] in ".!?":
            sentence_words.append([])
    return [" ".join(words) for words in sentence_words if words]


def lead_summary(text: str) -> str:
    words = []
    for sentence in sentences(text):
        if len(words) <= 100:
            words += sentence.split()
    return " ".join(words[:150])


def split_chunks(text: str, max_words: int) -> list[str]:
    chunks = []
    for segment in (
        segment
        for sentence in sentences(text)
        for segment in batched(sentence.split(), max_words)
    ):
        if not chunks or len(chunks[-1]) + len(segment) > max_words:
            chunks.append([])
        chunks[-1] += segment
    return [" ".join(words) for words in chunks]


def levenshtein(left: str, right: str) -> int:
    previous_row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def parse_impact(reply: str) -> tuple[str, str]:
    area, rest = NO_AREA, reply
    while "supply_chain_impact:" in rest:
        rest = rest.partition("supply_chain_impact:")[2]
        field = rest.lstrip().partition(",")[0]
        if "\n" not in field:
            area = field.strip()
            break
    _, marker, rest = reply.partition("reason_for_impact:")
    return area, rest.lstrip().partition("\n")[0].strip() if marker else NO_REASON


def centrality(texts: list[str]) -> list[float]:
    token_sets = [set(tokens(text)) for text in texts]
    weights = np.array(
        [
            [
                len(a & b) / len(a | b) if a is not b and a & b else 0.0
                for b in token_sets
            ]
            for a in token_sets
        ]
    )
    transition_matrix = np.array(
        [row / row.sum() if row.any() else row for row in weights]
    )
    scores = np.ones(len(token_sets))
    for _ in range(20 if token_sets else 0):
        scores = 0.15 + 0.85 * scores @ transition_matrix
    return scores.tolist()


class Dictionaries:
    """Dictionary-based enrichment using a gazetteer, lexicon and priors, each given as a list of dicts."""

    def __init__(self, gazetteer: list[dict], lexicon: list[dict], priors: list[dict]):
        self.entries = defaultdict(list)
        for term, kind, label, weight in {tuple(row.values()) for row in lexicon}:
            self.entries[kind, tokens(strip_symbols(term))].append((label, weight or 0))
        for row in gazetteer:
            self.entries["place", tokens(strip_symbols(row["place_name"]))].append(
                (row["state"], row["country"])
            )
        self.longest = max((len(term) for _, term in self.entries), default=0)
        self.priors = {tuple(row.values()) for row in priors}

    def hits(self, kind: str, text: str):
        words = tokens(text)
        for start in range(len(words)):
            for end in range(start + 1, min(start + self.longest, len(words)) + 1):
                for entry in self.entries.get((kind, words[start:end]), ()):
                    yield start, entry

    def _best(self, kind: str, text: str, labels, prior_weights=()) -> str | None:
        scores = Counter()
        for label, weight in [
            *(entry for _, entry in self.hits(kind, text)),
            *prior_weights,
        ]:
            scores[label] += weight
        best_label = max(labels, key=scores.__getitem__)
        return best_label if scores[best_label] > 0 else None

    def category(self, summary: str) -> str:
        return self._best("category", summary, CATEGORIES) or "Others"

    def impact(self, summary: str, category: str) -> tuple[str, str]:
        prior_weights = [
            (area, weight or 0)
            for name, area, weight in self.priors
            if name == category
        ]
        area = self._best("area", summary, IMPACT_AREAS, prior_weights)
        reasons = (
            text
            for text in sentences(summary)
            if area in {label for _, (label, _) in self.hits("area", text)}
        )
        return area or NO_AREA, next(reasons, NO_REASON)

    def location(self, body: str) -> str | None:
        offsets_by_place = defaultdict(set)
        for offset, place in self.hits("place", body):
            offsets_by_place[place].add(offset)
        candidates = [
            (
                state is None,
                -len(offsets),
                min(offsets),
                country if state is None else f"{state}, {country}",
            )
            for (state, country), offsets in offsets_by_place.items()
        ]
        return min(candidates)[-1] if candidates else None
