"""Synthetic test documents in artificial languages."""

import random

from tests.helpers import make_df

COLUMNS = ["doc_id", "text", "lang", "source"]
LANGUAGES = {
    "north": (
        "the of and to in is".split(),
        "ther ing ton wick ham ford ley shaw".split(),
    ),
    "south": ("la de que el y un".split(), "ción ado mente ña rro illa zo qui".split()),
}
CONFLICTING_COLUMN_NAMES = (
    *(
        "digest",
        "identity",
        "_identity",
        "__key",
        "key",
        "range",
        "start",
        "count",
        "hash",
        "words",
        "lines",
        "root",
    ),
    *(
        "size",
        "taken",
        "epoch",
        "deleted_lines",
        "kept",
        "score",
        "toxic",
        "spans",
        "fingerprint",
        "length",
        "license",
    ),
)


def prose(seed: int, words: int = 120, lang: str = "north") -> str:
    """Generate a single line of random text, split into twelve-word sentences."""
    rng, (stopwords, syllables) = random.Random(seed), LANGUAGES[lang]
    tokens = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, words, 12)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from tuples holding values for the first two or more ``COLUMNS``."""
    records = [dict(zip(COLUMNS, row)) for row in rows]
    return make_df(
        spark, "doc_id long, text string, lang string, source string", records
    )


LONG_TEXT = "\n".join(prose(1000 + line_number, 48) for line_number in range(1500))
EDGE_CASE_ROWS = [
    (1, None, "north", "a"),
    (2, "", None, "a"),
    (3, " \n\t\r\v\f\n", "north", None),
    (4, LONG_TEXT, "north", "b"),
    (5, prose(5, lang="south"), "south", "b"),
    (5, prose(5, lang="south"), "south", "b"),
    (5, prose(6), "north", None),
    (None, prose(6), "north", "a"),
    (None, None, None, None),
    (-(2**63), "İ ß 𝒳\u00a0😀 \u0301 \0 12", "north", "é"),
    (2**63 - 1, LONG_TEXT, None, "b"),
]
