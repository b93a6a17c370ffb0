"""Selector rules applied to individual pages. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsrisk.functions.markup import BLOCK_CHARS, Page
from newsrisk.functions.selectors import BASE_PROFILE, EXTENDED_PROFILE, make_rule
from newsrisk.operators.extract import extract_articles
from tests.brute_force.markup import Document
from tests.helpers import make_df, collect_tuples


@pytest.mark.parametrize(
    ("html", "title", "body"),
    [
        (None, None, None),
        ("<h1>A</h1><h1>B</h1><p> x </p><p>y</p>", "A", "x y"),
        ("<h1></h1><h2>A</h2><p>x</p>", "", "x"),
        ("<h2>B</h2><h1>A</h1><p></p><p></p>", "A", " "),
        ("<title>A</title><p>x</p>", None, "x"),
        ("<h1>A &amp; B</h1><p>x<br>y<!--z--></p>", "A & B", "xy"),
        ("<div><p>x<p>y</p></div>z", None, "xy y"),
        ("<p>a</b>b<script>'</p><h1>'</script>c<STYLE>p{}</STYLE ></p>", None, "abc"),
        ("<p title=\"a>b\" data-x='</p>'>1 < 2 &am<b></b>p;</p>", None, "1 < 2 &amp;"),
        ("<p/>x<p class=a/>y", None, " y"),
        ('<p>cut <a href="x', None, 'cut <a href="x'),
        ('<h2>T</h2><p>a</p><h1 class="x', "T", "a"),
        ("<p>a<!-- never closed <h1>x", None, "a<!-- never closed <h1>x"),
        ("<p>a<script src=x />b<script>never closed", None, "ab"),
        (f"<p>&#{'9' * 5000};", None, f"&#{'9' * 5000};"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_base_rules(html, title, body):
    assert Page(html).article(BASE_PROFILE)[:2] == (title, body)


@pytest.mark.parametrize(
    ("element", "rank"),
    [
        (
            '<h1 class="a _804759db85ec8cc17e4f" data-testid="ArticleHeader-headline">',
            1,
        ),
        ("<DIV ID=alert_TC_Green_title_big>", 2),
        ("<span id='ctl00_masterReportTitle'>", 3),
        ('<h1 class="_804759db85ec8cc17e4f css-xyz">', 4),
        ("<h2>", 5),
        ('<div class="view_headline  LoraMedium">', 6),
        ('<div data-qa = "head&#108;ine">', 7),
        ('<div class="x alert_title">', 9),
        (
            '<div class="view_headline LoraMedium x" id="ALERT_TC_GREEN_TITLE_BIG">',
            None,
        ),
    ],
)
def test_extended_title_rules(element, rank):
    assert Page(element + "A").article(EXTENDED_PROFILE).title_rank == rank


@pytest.mark.parametrize(
    ("element", "rank"),
    [
        ('<p>decoy</p><div data-testid="paragraph-0">', 1),
        ('<p class="p_summary">', 2),
        ('<td class="cell_value_summary">', 3),
        ('<span class="read">', 4),
        ('<span class="read-more"><div data-testid="body-paragraph-0">', None),
    ],
)
def test_extended_body_rules(element, rank):
    assert Page(element + "A").article(EXTENDED_PROFILE).body_rank == rank


HTML_FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<P >",
        "<p/>",
        "<h1>",
        "</h1>",
        "<h2>",
        "<b>",
        "</b>",
        "<br>",
        "</br>",
        "</div>",
        "</span>",
    ),
    *(
        '<div data-testid="paragraph-1">',
        "<div class='x alert_title'>",
        "<span class=read>",
    ),
    *(
        "<style></p></style>",
        "<!--<p>-->",
        "<!doctype x>",
        "a",
        " ",
        "\n",
        "&lt;",
        "1 < 2",
    ),
]


@settings(max_examples=500, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join), st.booleans()
)
def test_extraction_matches_standard_tokenizer(html, close_paragraphs):
    assert Page(html, close_paragraphs).article(EXTENDED_PROFILE)[:2] == Document(
        html, close_paragraphs
    ).article(EXTENDED_PROFILE)


@settings(max_examples=500, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
    st.booleans(),
    st.sampled_from(["p", "b"]),
)
def test_field_predicates_are_consistent_with_extracted_text(
    html, close_paragraphs, tag
):
    page = Page(html)
    new_profile = EXTENDED_PROFILE._replace(
        body=(make_rule(tag), *EXTENDED_PROFILE.body)
    )
    field_pairs = zip(
        page.fields(BASE_PROFILE),
        (Page(html, True) if close_paragraphs else page).fields(new_profile),
    )
    text_pairs = zip(
        Document(html).article(BASE_PROFILE),
        Document(html, close_paragraphs).article(new_profile),
    )
    for (old_field, new_field), (old_text, new_text) in zip(field_pairs, text_pairs):
        assert (old_field.has_text(), new_field.has_text()) == (
            bool(old_text),
            bool(new_text),
        )
        assert (
            old_field.differs_from(new_field)
            == new_field.differs_from(old_field)
            == (old_text != new_text)
        )


@pytest.mark.parametrize(
    "length", [0, 1, BLOCK_CHARS - 1, BLOCK_CHARS, 2 * BLOCK_CHARS + 1]
)
def test_body_comparison_is_exact_regardless_of_element_boundaries(length):
    def make_body_field(*texts: str):
        return Page("".join(f"<p>{text}</p>" for text in texts)).fields(BASE_PROFILE)[1]

    word = "x" * length
    assert not make_body_field("a", word, word, "b").differs_from(
        make_body_field(f"a {word} {word} b")
    )
    assert make_body_field("a", word, word, "b").differs_from(
        make_body_field(f"a {word} {word} c")
    )
    assert make_body_field(word).differs_from(make_body_field(word, ""))
    assert make_body_field(word).differs_from(make_body_field())


def test_page_truncated_at_any_offset_matches_standard_tokenizer():
    html = (
        "<!doctype html><h2>T</h2><p>a<!-- b --> 1 < 2</p><script>'<h1>'</script><h1 class=\"x>y\" id='z'>U</h1>"
        '<div data-testid="paragraph-1" class=b>c &amp; d<br/></div>'
    )
    for end in range(len(html) + 1):
        assert Page(html[:end]).article(EXTENDED_PROFILE)[:2] == Document(
            html[:end]
        ).article(EXTENDED_PROFILE), html[:end]


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script>", "<b></i>", "<", "<div a= "]
)
def test_parses_pathological_pages_in_linear_time(piece):
    start_time = time.perf_counter()
    Page("<p>" + piece * 100_000).article(EXTENDED_PROFILE)
    assert time.perf_counter() - start_time < 5


def test_profile_can_auto_close_paragraphs(spark):
    pages_df = make_df(spark, "html string", [("<h1>A</h1><p><b>x<p>y",)])
    assert collect_tuples(
        extract_articles(pages_df, BASE_PROFILE._replace(close_paragraphs=True))
    ) == [("A", "x y")]


def test_invalid_utf8_does_not_fail_the_job(spark):
    pages_df = make_df(spark, "html binary", [(b"<p>a\xffb",)]).selectExpr(
        "string(html) AS html"
    )
    assert collect_tuples(extract_articles(pages_df)) == [(None, "a\ufffdb")]
