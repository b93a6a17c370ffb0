"""A small edge-case dataset covering every table. All values are synthetic, and some are deliberately malformed.

Rows are sampled from short lists so that ties, duplicates, boundary timestamps and nulls occur in combination.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from newsrisk.functions.labels import IMPACT_AREAS, CATEGORIES
from newsrisk.functions.selectors import EXTENDED_PROFILE
from newsrisk.schemas import TABLE_SCHEMAS
from tests.brute_force.markup import Document
from tests.brute_force.text import clean_text
from tests.helpers import make_arrow_table, time_at, sha256
from tests.made_up import make_call_row, package, page, response, workbook

HOSTS = ["a.example", "b.example", "A.example"]
URLS = (
    ["https://a.example/live"] * 8
    + [f"https://a.example/{n}" for n in range(24)]
    + ["", " x", 'http://é/"a,b"']
)
TEXTS = [
    "",
    " \u3000",
    "★ — ★",
    "Log-in Subscribers (Reuters) SubSubscribescribe",
    "Port port port strike. A two-tier wage at the plant! Rail. Freight waits?",
    "Stock. Levels fell. Then stock levels rose in Los Angeles and New York, New York.",
    "A hurricane hit the border of Georgia near İzmir; ΟΔΟΣ café m² 🙂 東京",
    "Tariffs,tariffs'tariffs in Germany and China.\x1cBuyers\x85wait for steel coil and sensors",
    "word " * 99 + "end. Port strike in Hong Kong. " + "more " * 80,
    "word " * 100 + "end. Tariffs",
    "no end " * 90 + "strike",
    "Same. Same. Same. ... Other same words. ?",
]
PAGES = [
    None,
    "",
    "<h1></h1><h2>Second</h2><p>x</p>",
    "<h1>A</h1><p></p>",
    "<h1>★</h1><p></p><p></p>",
    "<H2 CLASS=x>A &amp; B</H2><div><P>x<br>y<!-- <p>z --><p>w</div></p><p>cut &amp",
    '<h1>Decoy</h1><div id=alert_TC_Green_title_big>Real</div><td class="a cell_value_summary">Port strike</td>',
    '<div class=" view_headline\nLoraMedium">A</div><p>Decoy</p>'
    '<div data-testid="paragraph-1">b<script>"</div>"</script></div>',
    '<div class="LoraMedium view_headline">No</div><div data-qa=\'headline\'>A</div><span class="read large">b</span>',
    *(
        page(f"Title {n // 3}", text, "Subscribe to us.")
        for n, text in enumerate(TEXTS)
    ),
]
LABELS = [
    *CATEGORIES,
    "Transport",
    "Labour",
    " TRADE\n",
    "Labor",
    "transportation",
    "Trade.",
    "",
    " ",
    None,
]
IMPACT_REPLIES = [
    "supply_chain_impact: Logistics, reason_for_impact: Ports shut, ships wait.\nMore.",
    "supply_chain_impact: Logistics\nreason_for_impact:\n Late.\r\nsupply_chain_impact:\xa0Production\n",
    "supply_chain_impact: , reason_for_impact:",
    "Supply_Chain_Impact: Logistics",
]
LOCATIONS = [
    *["Los Angeles"] * 6,
    "'california', UNITED STATES.",
    "Georgia",
    "Georgia, US",
    "Nowhere, Germany",
    "York, x, China",
    "Nowhere, Congo",
    "Germany,",
    ", Germany",
    "—",
    "",
    None,
]
CELLS = [
    "=1+1",
    "007",
    " a\r\nb\t",
    "<&>\"'",
    "_x0041_x0042_",
    "a\x00\x0bb\ufffe",
    "\x01",
    "🙂" * 3,
    "",
    None,
]

GAZETTEER = [
    ("Los Angeles", "California", "United States"),
    ("Los Angeles", "California", "United States"),
    (" CALIFORNIA ", "California", "United States"),
    ("New York", "New York", "United States"),
    ("New York, New", "New York", "United States"),
    ("York", "England", "United Kingdom"),
    ("Georgia", "Georgia", "United States"),
    ("Georgia", None, "Georgia"),
    ("United States", None, "United States"),
    ("U-S", None, "United States"),
    ("Hong Kong", "Hong Kong", "China"),
    ("China", None, "China"),
    ("Germany", None, "Germany"),
    ("Congo", None, "Congo East"),
    ("Congo", None, "Congo West"),
    ("İzmir", "", "Turkey"),
    ("—", None, "Nowhere"),
]
LEXICON = [
    ("port", "category", "Transport", 1),
    ("port", "category", "Transport", 1),
    ("Port ", "category", "Transport", 1),
    ("port port", "category", "Transport", 2**31 - 1),
    ("rail freight", "category", "Transport", None),
    ("strike", "category", "Labour", 2),
    ("two-tier wage", "category", "Labour", 3),
    ("hurricane", "category", "Natural Disaster", 2),
    ("hurricane", "category", "Geo-politics", -4),
    ("οδος", "category", "Geo-politics", 6),
    ("tariffs", "category", "Trade", 1),
    ("word", "category", "trade", 9),
    ("same", "category", "Others", 1),
    ("—", "category", "Trade", 5),
    ("stock levels", "area", "Inventory Management", 2),
    ("rail freight", "area", "Logistics", 1),
    ("plant", "area", "Production", 1),
    ("buyers", "area", "Procurement", None),
    ("steel coil", "chain", "Metals", 2),
    ("sensors", "chain", "Électronique", 2),
    ("port", "chain", "Food", -1),
]
PRIORS = [
    ("Transport", "Logistics", 2),
    ("Transport", "Logistics", 2),
    ("Trade", "Procurement", 1),
    ("Trade", "Procurement", 2),
    ("Trade", "Logistics", 3),
    ("Labour", "Production", None),
    ("Others", "Nothing", 4),
]
SITE_RULES = [
    (1, "a.example", "title", 2, "H2", None),
    (2, "a.example", "title", 2, "div", [("DATA-QA", "equals", "headline")]),
    (3, "a.example", "body", 1, "span", [("class", "class", "large read")]),
    (
        4,
        "a.example",
        "body",
        1,
        "span",
        [("class", "class", "read large"), ("class", "prefix", "re")],
    ),
    (5, "b.example", "title", 0, "h1", [None]),
    (6, "b.example", "title", 0, "h2", [("class", "contains", "x")]),
    (7, "b.example", "title", 0, "h2", [("class", "equals", None)]),
    (8, "b.example", "body", -1, "div", []),
    (9, "b.example", "byline", 0, "p", []),
]


class _RandomDataGenerator(random.Random):
    def time(self):
        return time_at(
            hours=self.choice([0, 1, 6, 12, 48, 96, 167, 168, 336]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 5) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def positions(self, batch_ids: range) -> list[tuple[int, int]]:
        return [
            (batch_id, row_idx)
            for batch_id in batch_ids
            for row_idx in (*range(40), 9_999, 10_000, 2**40)
            if self.random() < 0.8
        ]

    def response(self, fetch_id: int) -> dict:
        return response(
            fetch_id,
            self.choice(URLS),
            self.choice(
                [200] * 8
                + [None, None, 206, 301, 302, 303, 307, 308, 304, 403, 404, 429, 500]
            ),
            self.choice(PAGES),
            host=self.choice(HOSTS),
            fetched_at=self.time(),
            error=self.choice([None, "timeout"]),
            elapsed_s=self.choice([None, 0.0, 0.5, 2.25]),
            redirect_to=self.choice([*URLS, "https://elsewhere.example", None]),
        )

    def calls(self) -> list[dict]:
        bodies = sorted(
            {
                clean_text(Document(html).article(EXTENDED_PROFILE)[1] or "")
                for html in PAGES
            }
        )
        summaries = ["", "One.", "Two\nlines"]
        categories = ["Trade", "", "Labor"]
        call_specs = [("summary", body, summaries) for body in bodies]
        call_specs += [
            ("location", body, ["Germany", "GERMANY", "", "é"]) for body in bodies
        ]
        call_specs += [("category", summary, categories) for summary in summaries] * 2
        call_specs += [
            ("impact", f"{category}\n{summary}", IMPACT_REPLIES)
            for category in categories
            for summary in summaries
        ]
        faults = [
            {"error": "busy"},
            {"choices": None},
            {"choices": []},
            {"choices": [None]},
        ]
        faults += [
            {"choices": [{}, {"text": "second"}]},
            {"choices": [{"text": "One.", "finish_reason": "length"}]},
        ]
        return [
            make_call_row(
                call_id,
                task,
                text,
                f"\n{self.choice(replies)} ",
                called_at=self.time(),
                token_usage=self.choice([None, (None, 3), (2**31 - 1, 2**31 - 1)]),
                **self.choice([{}] * 14 + faults),
            )
            for call_id, (task, text, replies) in enumerate(call_specs * 2)
        ]

    def workbooks(self) -> list[tuple]:
        def build_links_workbook(num_rows: int) -> bytes:
            return workbook("Links", *self.choices([*URLS, None], k=num_rows))

        def build_truth_workbook(num_rows: int) -> bytes:
            return workbook("Category", *self.choices(LABELS, k=num_rows))

        uploads = [
            (-1, "links", 0, build_links_workbook(40)),
            (-1, "truth", 0, build_truth_workbook(30)),
            (2, "links", 5, build_links_workbook(9)),
            (2, "links", 4, build_links_workbook(20)),
            (2, "truth", 0, build_truth_workbook(9)),
            (2, "truth", 0, build_truth_workbook(9)[:-30]),
            (3, "links", 0, build_links_workbook(5)),
            (3, "links", 1, b""),
            (4, "links", 0, workbook("links", "https://a.example/1")),
            (4, "truth", 0, package("")),
            (5, "links", 0, workbook("Links")),
            (5, "truth", 0, workbook("Category")),
            (6, "notes", 0, build_links_workbook(2)),
        ]
        return [
            (n, *key, "../a b.xlsx", time_at(hours=hour), content)
            for n, (*key, hour, content) in enumerate(uploads)
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    choice, texts = rng.choice, [*TEXTS, None]
    areas = [*IMPACT_AREAS[:3], " risk management", "Unclear Impact", None]
    url_values = [*URLS, None, "unknown"]
    event_column_values = [URLS[:20], CELLS, texts, LOCATIONS, LABELS, areas, CELLS]
    articles = [
        (
            n,
            choice(URLS),
            choice(HOSTS),
            rng.time(),
            *map(choice, (texts, texts, LABELS)),
        )
        for n in range(-5, 70)
    ]
    articles += [
        (
            100 + n,
            f"u{n}",
            "c.example",
            rng.time(),
            "T",
            f"{n}. Our\napp. Our app.",
            None,
        )
        for n in range(3)
    ]
    articles += [
        (
            200,
            "long",
            "c.example",
            time_at(),
            "T",
            f"Port. {'word ' * 1_500}end. {'A strike. ' * 600}",
            None,
        )
    ]
    tables = {
        "workbook_files": rng.workbooks(),
        "link_rows": [
            (*position, choice(url_values), rng.time())
            for position in rng.positions(range(3))
        ],
        "category_rows": [
            (*position, choice(LABELS)) for position in rng.positions(range(-3, 2))
        ],
        "fetch_log": rng.with_copies(
            [rng.response(fetch_id) for fetch_id in range(-5, 260)]
        ),
        "pages": [(n, choice([*URLS, None]), html) for n, html in enumerate(PAGES)],
        "raw_articles": rng.with_copies(articles),
        "model_calls": rng.with_copies(rng.calls()),
        "past_events": [
            (*position, rng.time(), *map(choice, event_column_values))
            for position in rng.positions(range(-4, 1))
        ],
        "gazetteer": GAZETTEER,
        "lexicon": LEXICON,
        "impact_priors": PRIORS,
        "site_rules": SITE_RULES,
    }
    chains = [
        *(label for _, kind, label, _ in LEXICON if kind == "chain"),
        "off the list",
    ]
    event_hashes = [
        sha256("\n".join(cell or "" for cell in event[4:8]))
        for event in tables["past_events"]
    ]
    replies = [
        None,
        [],
        *(
            [{"text": text}, {"text": "second"}]
            for text in (*CELLS, " Not affected.\n")
        ),
    ]
    brief_calls = [
        (
            n,
            choice(chains),
            choice(event_hashes),
            rng.time(),
            choice([None, None, "busy"]),
            choice(replies),
        )
        for n in range(900)
    ]
    return tables | {"brief_calls": rng.with_copies(brief_calls)}


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write one Parquet file per table from tuple or dict rows. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
