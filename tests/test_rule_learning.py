"""Learning per-site extraction rules, using synthetic sites and layouts."""

import os
from collections import Counter

import pytest

from newsrisk.cli import main
from newsrisk.functions.selectors import EXTENDED_PROFILE
from newsrisk.operators.extract import extract_with_site_rules
from newsrisk.operators.rule_learning import (
    learn_rules,
    build_recovery_report,
    evaluate_rules,
)
from newsrisk.queries.extraction import PAGES_TEST_FROM, learn_site_rules
from newsrisk.schemas import FETCH_LOG_SCHEMA, SITE_RULES_SCHEMA
from newsrisk.sources.folders import materialize
from newsrisk.sources.tables import VersionedTable, read_parquet, read_table
from tests.brute_force.queries import expected
from tests.helpers import collect_dicts, make_df, collect_tuples
from tests.made_up import response
from tests.odd_tables import write_tables

TITLE = "<title>{head} | The Site</title>"
NOTICE = "<div class=legal>" + "A long standing notice. " * 40 + "</div>"
LAYOUTS = {
    "divs": TITLE + "<div class=menu>Home</div><div class='big hl'>{head}</div>"
    "<div class=wrap><div class=tx>{one}</div><div class=tx>{two}</div></div>" + NOTICE,
    "numbered": "<h1>{head}</h1><td id=line7>{one}</td><td id=line8>{two}</td><td id=side><a>{one} and more</a>!</td>"
    "<td>Contact the newsroom</td>",
    "logo": TITLE
    + "<h1><img src=logo.png></h1><h2>Latest</h2><H2 DATA-X=lead>{head}</H2><p>{one}</p><p>{two}</p>",
    "untitled": "<div>Menu</div><center>{head}</center><span class=para>{one}</span><span class=para>{two}</span>",
    "readable": TITLE
    + "<h1>{head}</h1><p>{one}</p><p>{two}</p><aside>More on {two}</aside>",
    "teaser": TITLE + "<h1>{head}</h1><aside>More on {two}</aside>",
}
SITES = {
    **{name: [name] for name in ("divs", "numbered", "logo", "untitled", "readable")},
    "redesigned": ["readable", "numbered", "divs"],
    "with teasers": ["readable", "teaser"],
}


def texts(n: int) -> dict[str, str]:
    paragraphs = {
        name: f"Paragraph {name} of story {n} goes on for long enough."
        for name in ("one", "two")
    }
    return {"head": f"Headline number {n}", **paragraphs}


def crawl(start_id: int, pages_per_layout: int) -> list[dict]:
    pages = [
        (host, layout)
        for host, layouts in SITES.items()
        for layout in layouts
        for _ in range(pages_per_layout)
    ]
    return [
        response(n, layout + str(n), html=LAYOUTS[layout].format(**texts(n)), host=host)
        for n, (host, layout) in enumerate(pages, start_id)
    ]


@pytest.fixture(scope="module")
def learned(spark):
    malformed_responses = [
        response(-n, f"odd{n}", html=html, host="divs")
        for n, html in enumerate([None, "", "<div>x" * 3_000], 1)
    ]
    single_url_responses = [
        response(-n, "one url", html=LAYOUTS["divs"].format(**texts(n)), host="lone")
        for n in range(10, 20)
    ]
    return materialize(
        learn_rules(
            make_df(
                spark,
                FETCH_LOG_SCHEMA,
                (crawl(0, 6) + malformed_responses + single_url_responses) * 2,
            )
        ),
        "rules",
    )


def test_learns_only_missing_rules_for_each_layout(learned):
    actual_rules = {
        (
            row["host"],
            row["tag"],
            *(condition["val"] for condition in row["conditions"]),
        )
        for row in collect_dicts(learned)
    }
    div_selectors = [("div", "big"), ("div", "tx")]
    numbered_selectors = [("td", "line")]
    expected_by_host = {
        "divs": div_selectors,
        "numbered": numbered_selectors,
        "redesigned": div_selectors + numbered_selectors,
    }
    expected_by_host |= {
        "logo": [("h2", "lead")],
        "untitled": [("center",), ("span", "para")],
    }
    assert actual_rules == {
        (host, *selector)
        for host, selectors in expected_by_host.items()
        for selector in selectors
    }


def test_learned_rules_generalize_to_unseen_pages(spark, learned):
    holdout_df = make_df(spark, FETCH_LOG_SCHEMA, crawl(1_000, 1)).filter(
        "url NOT LIKE 'teaser%'"
    )
    for fetch_id, title, body in collect_tuples(
        extract_with_site_rules(holdout_df, learned),
        "fetch_id",
        "raw_title",
        "raw_body",
    ):
        assert (title, body) == (
            texts(fetch_id)["head"],
            "{one} {two}".format(**texts(fetch_id)),
        )

    manual_rules_df = make_df(
        spark,
        SITE_RULES_SCHEMA,
        [(1, "logo", "title", 1, "title", None), (2, "numbered", "body", 1, "td", [])],
    )
    report_df = build_recovery_report(
        evaluate_rules(holdout_df, learned, manual_rules_df)
    ).filter("host IN ('logo', 'numbered', 'readable')")
    assert collect_tuples(report_df, "host", "rescued", "agreeing") == [
        ("logo", 1, 1),
        ("numbered", 1, 0),
        ("readable", 0, 0),
    ]


def test_cli_learns_same_rules_regardless_of_row_order(
    spark, learned, tmp_path, capsys
):
    fetch_log_path = (
        f"{write_tables(tmp_path, {'fetch_log': crawl(0, 6)[::-1]})}/fetch_log.parquet"
    )
    assert (
        main(
            [
                "learn-rules",
                "--fetch-log",
                fetch_log_path,
                "--output",
                str(tmp_path / "rules"),
            ]
        )
        == 0
    )
    stored_rules_df = read_parquet(
        spark, capsys.readouterr().out.split()[-1], SITE_RULES_SCHEMA
    )
    assert collect_tuples(stored_rules_df) == collect_tuples(
        learned, *SITE_RULES_SCHEMA.names
    )


def test_learned_rules_agree_with_manual_rules_on_large_sample(spark, tmp_path):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    reference = expected(data_dir)
    result_df = learn_site_rules(spark, data_dir, str(tmp_path))
    learned_by_id = {row["fetch_id"]: row for row in collect_dicts(result_df)}
    manual_by_id = {
        row["fetch_id"]: (row["raw_title"], row["raw_body"])
        for row in reference.extract_with_site_rules()
    }
    pages = [
        (
            page,
            page["document"].article(EXTENDED_PROFILE),
            manual_by_id[page["fetch_id"]],
        )
        for page in reference.pages
    ]
    training_pages = [
        (page, baseline, manual)
        for page, baseline, manual in pages
        if page["fetched_at"] < PAGES_TEST_FROM
    ]
    recovered_urls = {
        (page["host"], page["url"])
        for page, baseline, manual in training_pages
        if all(manual) and not all(baseline)
    }
    support_by_host = Counter(host for host, _ in recovered_urls)
    assert len(learned_by_id) == len(pages) - len(training_pages)

    agreement = {"rescued": [], "unchanged": []}
    for page, baseline, (title, body) in pages:
        if row := learned_by_id.get(page["fetch_id"]):
            assert row["rescued"] == bool(
                row["raw_title"] and row["raw_body"] and not all(baseline)
            )
            agrees = (
                bool(row["raw_title"])
                and (title or "").startswith(row["raw_title"])
                and body == row["raw_body"]
            )
            if all(baseline) and tuple(baseline) == (title, body):
                agreement["unchanged"].append(agrees)
            elif (
                title
                and body
                and not all(baseline)
                and support_by_host[page["host"]] >= 5
            ):
                agreement["rescued"].append(agrees)
    assert all(
        len(flags) >= 20 and sum(flags) >= 0.9 * len(flags)
        for flags in agreement.values()
    )

    holdout_df = (
        read_table(spark, data_dir, "fetch_log")
        .join(result_df, "fetch_id", "left_semi")
        .dropDuplicates(["fetch_id"])
    )
    extracted_df = extract_with_site_rules(
        holdout_df, VersionedTable(spark, f"{tmp_path}/site_rules").read()
    )
    assert collect_tuples(
        extracted_df, "fetch_id", "raw_title", "raw_body"
    ) == collect_tuples(result_df.drop("rescued"))
