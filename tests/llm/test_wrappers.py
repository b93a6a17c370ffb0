"""Tests for main text extraction by wrapper induction. The sites and pages are synthetic test data."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsrisk.llm.page_trees import TreeMatcher, parse_page
from newsrisk.llm.queries import main_texts
from newsrisk.llm.wrappers import extract_main_text, strip_site_templates
from tests.helpers import make_df, table, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, prose

PAGES_SCHEMA = "page_id long, url string, html string"
TERMS_TEXT = prose(9_000, 150)
HTML_FRAGMENTS = [
    "<div>",
    "<div class=a>",
    "</div>",
    "<p>",
    "</p>",
    "<ul><li>",
    "<li>",
    "</ul>",
    "<section>",
    "x",
    "<br>",
]


def extract_texts(pages: list[str]) -> list[str]:
    trees = list(map(parse_page, pages))
    results_by_tree = strip_site_templates(trees)
    return [results_by_tree[tree][0] for tree in trees]


def generate_article_lines(seed: int) -> list[str]:
    return [
        prose(100 * seed + line, 6 if line == 0 else 20) for line in range(2 + seed % 5)
    ]


def bare_page(seed: int, lines: list[str] | None = None) -> str:
    """Build a page with no semantic markup and a terms section longer than any article. Some get an extra news box."""
    headline, *paragraphs = lines or generate_article_lines(seed)
    news_box = f"<div><h3>Just in</h3><div>{prose(seed + 7_000, 8)}</div></div>" * (
        seed % 3 == 0
    )
    body = "".join(f"<p>{line}</p>" for line in [*paragraphs, "Thank you for reading."])
    return (
        f"<div><div>Gazette</div><div>Est. 1901</div></div>{news_box}<div><h2>{headline}</h2>{body}</div>"
        f"<div>{prose(seed + 8_000, 30)}</div><div><div><p>{TERMS_TEXT}</p></div></div>"
    )


def article_text(page: str) -> str:
    parts = re.split("<[^>]+>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


@settings(database=None, deadline=None)
@given(
    *[
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14)
        .map("".join)
        .map(parse_page)
    ]
    * 2
)
def test_tree_matching_is_optimal(left, right):
    matcher = TreeMatcher()
    score, pairs = matcher.match(left, right)
    assert score == brute_force.tree_matching_score(left, right)
    assert score == 2 + sum(
        matcher.match(left.runs[i][0], right.runs[j][0])[0] for i, j in pairs.items()
    )
    assert matcher.match(left, left)[0] == left.weight


@pytest.mark.parametrize("max_cells", [50, 2**22])
def test_aligns_long_child_lists_with_large_offset(monkeypatch, max_cells):
    monkeypatch.setattr("newsrisk.llm.page_trees._MAX_CELLS", max_cells)
    shared_html = "<h2>x</h2><p>y</p>" * 150
    short_tree = parse_page(shared_html)
    long_tree = parse_page("<h3>x</h3><pre>y</pre>" * 100 + shared_html)
    assert TreeMatcher().match(short_tree, long_tree) == (
        short_tree.weight,
        {n: 200 + n for n in range(300)},
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*HTML_FRAGMENTS, *"<>&\"'/", "<!--", "<![", "<a>", "<nav>", "<td>"]
            )
        ).map("".join)
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_lines(pages):
    assert all(
        line == " ".join(line.split()) != ""
        for text in extract_texts(pages)
        for line in text.splitlines()
    )


def test_extraction_from_non_semantic_markup_requires_tree_alignment(monkeypatch):
    pages = [bare_page(seed) for seed in range(12)]
    expected = ["\n".join(generate_article_lines(seed)) for seed in range(12)]
    assert extract_texts(pages) == expected
    monkeypatch.setattr(TreeMatcher, "match", lambda *_: (0, {}))
    assert all(TERMS_TEXT in text for text in extract_texts(pages))


def test_locates_content_slot_from_two_pages():
    assert extract_texts([bare_page(3), bare_page(4)]) == [
        "\n".join([*generate_article_lines(n), "Thank you for reading."])
        for n in (3, 4)
    ]


def test_induces_separate_wrapper_per_site_layout():
    def build_table_page(seed: int) -> str:
        return f"<table><tr><td>{TERMS_TEXT}<td>{'<br>'.join(generate_article_lines(seed))}<tr><td>Seen {seed} times</table>"

    pages = [
        *map(bare_page, range(6)),
        *map(build_table_page, range(6, 9)),
        "",
        "<p>Not found",
    ]
    assert extract_texts(pages) == [
        *("\n".join(generate_article_lines(seed)) for seed in range(9)),
        "",
        "Not found",
    ]


def test_template_only_page_yields_empty_text():
    pages = [
        f"<div>{TERMS_TEXT}</div><div>Gazette</div>"
        + f"<main>{prose(n, 9)}</main>" * (n > 0)
        for n in range(5)
    ]
    assert extract_texts(pages) == ["", *(prose(n, 9) for n in range(1, 5))]


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate():
    assert extract_texts([bare_page(4)] * 20 + list(map(bare_page, range(5))))[
        0
    ] == "\n".join(generate_article_lines(4))
    versions = [[*generate_article_lines(4), f"Update {n}"] for n in range(8)]
    pages = [
        "<nav>Home</nav>" + "".join(f"<p>{line}" for line in lines)
        for lines in versions
    ]
    assert extract_texts(pages) == list(map("\n".join, versions))


@pytest.mark.parametrize(
    "around",
    [
        "<header><h1>Site</h1></header><nav>Home</nav><article>{}<aside>{terms}</aside><footer>Ours</footer></article>",
        '<div id="cookie-banner">{terms}</div><div class="has-sidebar">{}</div><div class="comments"><p>{terms}</div>',
        '<main>{}<div class="ad_slot">Buy</div><form><label>Mail<input></label></form><ul><li><a>More</a></ul></main>',
        "<title>{terms}</title><form><div role=navigation>{terms}</div><div>{}</div></form>",
        "<nav><ul><li><a>Unclosed menu</a></ul><main>{}</main>",
        '<article>{}<section id="comments"><article><p>{terms}</article></section><p hidden>{terms}<p class="',
    ],
)
def test_single_page_extraction_uses_markup_heuristics(around):
    body = (
        "<header></header><H1>Fish &amp;\n chips</H1><p> One<b>word</b>&nbsp;&#x1F600;<!-- <p>no --> <a href=x>link</a>"
        "<script>'</p>'</script><span style='display: none'>no</span>.<p>&lt;p&gt;<br>next<ul><li>a<li>b</ul><p> </p>"
    )
    assert extract_texts([around.format(body, terms=TERMS_TEXT)]) == [
        "Fish & chips\nOneword 😀 link.\n<p>\nnext\na\nb"
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><p>{}</p><div>Print</div><div class=text><p>{}<p>{}</div></div><div>Weather: fine</div>",
        "<div><h1>{}</h1><section><p>{}</section><section><h2>{}</h2><p>{}</section></div><div>Weather: fine</div>",
        "<div><h1>{}</h1><div id=p1>{}</div><div id=p2>{}</div><div id=p3>{}</div></div><div>Weather: fine</div>",
    ],
)
def test_extracts_full_article_spanning_multiple_regions(layout):
    assert extract_texts([layout.format(*generate_article_lines(2))]) == [
        "\n".join(generate_article_lines(2))
    ]


def test_large_site_is_sharded_and_output_is_independent_of_partitioning(
    spark, no_broadcast
):
    rows = [
        (n, f"https://{'Big' if n % 8 else f'small{n % 3}'}.example/{n}", bare_page(n))
        for n in range(400)
    ]
    actual = collect_tuples(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows), group_pages=8)
    )
    assert [text for _, _, text, _ in actual] == [
        "\n".join(generate_article_lines(n)) for n in range(400)
    ]
    assert max(aligned_count for *_, aligned_count in actual) < 16
    shuffled = make_df(
        spark, PAGES_SCHEMA, random.Random(1).sample(rows, len(rows))
    ).repartition(7)
    assert collect_tuples(extract_main_text(shuffled, group_pages=8)) == actual


def test_handles_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (None, None, None, ""),
        (1, "no url", "", ""),
        (2, "http://a.example", "<nav>Only a menu</nav>", ""),
        *[
            (
                3,
                "http://b.example",
                "plain \0 text &#" + "9" * 5_000,
                "plain \0 text \ufffd",
            )
        ]
        * 2,
        (
            4,
            "http://c.example",
            "".join(f"<div>{line}" for line in lines[:5_000]).join(["<article>", ""]),
            None,
        ),
        (
            5,
            "http://d.example",
            "".join(f"<{('p', 'h2')[n % 2]}>{line}" for n, line in enumerate(lines)),
            None,
        ),
    ]
    expected = [
        *(case[3] for case in cases[:-2]),
        "\n".join(lines[:5_000]),
        "\n".join(lines),
    ]
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in (*CONFLICTING_COLUMN_NAMES, "text", "site", "shard", "shards")
    )
    pages = make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases]).selectExpr(
        "*", *extra_columns
    )
    actual = collect_tuples(extract_main_text(pages), "page_id", "url", "text")
    assert actual == [(*case[:2], text) for case, text in zip(cases, expected)]
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).count() == 0


def test_extracts_article_text_on_sample_data(spark, data_dir):
    expected = sorted(
        (row["page_id"], article_text(row["html"])) for row in table(data_dir, "pages")
    )
    actual = collect_tuples(main_texts(spark, data_dir), "page_id", "text", "n_chars")
    assert actual == [(page_id, text, len(text)) for page_id, text in expected]
