"""Builders for synthetic test inputs: workbooks, HTTP responses and model calls."""

import io
import zipfile
from xml.sax.saxutils import escape

from tests.helpers import time_at, sha256

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def package(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with the given rows in its first tab, which is stored as ``sheet2.xml``."""

    def build_relationships_xml(*relationships: tuple[str, str]) -> str:
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        entries = (
            template.format(n, RELATIONSHIPS_NS, rel_type, target)
            for n, (rel_type, target) in enumerate(relationships)
        )
        return f'<Relationships xmlns="urn:package">{"".join(entries)}</Relationships>'

    decoy_rows = '<row r="1"><c r="A1" t="inlineStr"><is><t>Links</t></is></c></row><row r="2"><c r="A2"><v>0</v></c></row>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "/xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Now" sheetId="2" r:id="r1"/><sheet name="Old" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{decoy_rows}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(*values: str | None) -> bytes:
    """Build a single-column workbook, using the first value as the header."""
    row_template = (
        '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>{1}</t></is></c></row>'
    )
    return package(
        "".join(
            row_template.format(n, escape(text))
            for n, text in enumerate(values, start=1)
            if text is not None
        )
    )


def page(title: str, *paragraphs: str) -> str:
    return f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)


def response(
    fetch_id: int,
    url: str,
    status: int | None = 200,
    html: str | None = None,
    **overrides,
) -> dict:
    """Build a fetch log row. The timestamp defaults to ``fetch_id`` minutes into the week."""
    row = {
        "fetch_id": fetch_id,
        "url": url,
        "host": "a.example",
        "fetched_at": time_at(minutes=fetch_id),
        "elapsed_s": 1.0,
    }
    return row | {"status": status, "html": html} | overrides


def make_call_row(
    call_id: int, task: str, text: str, reply: str | None, **overrides
) -> dict:
    """Build a model call log row. The timestamp defaults to ``call_id`` minutes into the week."""
    row = {
        "call_id": call_id,
        "task": task,
        "input_sha256": sha256(text),
        "called_at": time_at(minutes=call_id),
    }
    return (
        row
        | {"elapsed_s": 0.25, "choices": [{"text": reply, "finish_reason": "stop"}]}
        | overrides
    )


def calls_for(first_call_id: int, body: str, category: str = "Trade") -> list[dict]:
    """Build the four model call rows needed to turn a cleaned article body into an event."""
    summary = f"In short: {body}"
    return [
        make_call_row(first_call_id, "summary", body, f"\n{summary}"),
        make_call_row(first_call_id + 1, "location", body, "Germany"),
        make_call_row(first_call_id + 2, "category", summary, category),
        make_call_row(
            first_call_id + 3,
            "impact",
            f"{category}\n{summary}",
            "supply_chain_impact: Logistics",
        ),
    ]
