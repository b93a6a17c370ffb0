"""Parse upload metadata from workbook file names, and read the workbooks' contents.

``batch=17.at=1724630400000000.file=3.xlsx`` is upload 3 for batch 17, with a timestamp in microseconds; ``at`` and
``file`` are optional. Only files named this way can supersede one another. Any other file defines its own batch, named
after the file without the word "links" or "truth": ``links asia.xlsx`` pairs with ``truth asia.xlsx``, or with
``asia.xlsx`` in the truth folder.
"""

import hashlib
import re
from typing import NamedTuple

from newsrisk.schemas import LONG, STRING, TIMESTAMP, build_schema
from newsrisk.sources import xlsx

LINKS, TRUTH = "links", "truth"
# Header of the single column read from each kind of workbook.
HEADERS = {LINKS: "Links", TRUTH: "Category"}

OK = "ok"
UNREADABLE = "unreadable"
NO_COLUMN = "no_column"
MISSING = "missing"
# SUPERSEDED: the batch has a newer upload. CLASH: several file names map to one batch, not all by an explicit batch id.
SUPERSEDED, CLASH = "superseded", "clash"

UPLOAD_SCHEMA = build_schema(
    file_id=LONG,
    batch_id=LONG,
    batch_name=STRING,
    kind=STRING,
    file_name=STRING,
    uploaded_at=TIMESTAMP,
)

_NAME_SUFFIX_PATTERN = re.compile(
    r"\.(?:xlsx\Z|(?:at|file)=-?\d+)", re.ASCII | re.IGNORECASE
)
_KIND_PATTERN = re.compile(
    r"[ _.-]*(?<![a-z])(?:links|truth)(?![a-z])/?", re.ASCII | re.IGNORECASE
)


class Upload(NamedTuple):
    """A row of ``UPLOAD_SCHEMA``, with ``uploaded_at`` in microseconds."""

    file_id: int
    batch_id: int
    batch_name: str | None
    kind: str
    file_name: str
    uploaded_at: int


def parse_upload_path(
    file_name: str, folder: str, modified_at: int, kind: str | None = None
) -> Upload:
    """Parse the path of a file under ``folder`` into an ``Upload``. ``kind`` defaults to the parent folder's name.

    ``batch_name`` is None if the file name has an explicit batch id. Otherwise the id is derived from the batch name:
    its value if it is a plain number, 0 if it is empty, and its hash in all other cases.
    """
    *_, parent_name, base_name = file_name.split("/")

    def parse_int_field(key: str, default: int | None = None) -> int | None:
        match = re.search(rf"\b{key}=(-?\d+)", base_name, re.ASCII)
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else default

    batch_id = parse_int_field("batch")
    batch_name = None
    if batch_id is None:
        relative_path = (
            base_name if file_name == folder else file_name.removeprefix(folder)
        )
        batch_name = _KIND_PATTERN.sub(
            "", _NAME_SUFFIX_PATTERN.sub("", relative_path)
        ).strip(" _.-/")
        batch_id = (
            int(batch_name or 0)
            if re.fullmatch("|[1-9][0-9]{0,17}", batch_name)
            else _stable_hash(batch_name.lower())
        )
    file_id = parse_int_field("file", _stable_hash(file_name))
    uploaded_at = parse_int_field("at", modified_at)
    return Upload(
        file_id, batch_id, batch_name, kind or parent_name, file_name, uploaded_at
    )


def _stable_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest()) >> 1


def read_column(content: bytes | None, kind: str) -> tuple[str, list[str | None]]:
    """Return the workbook's state and the values under the header for ``kind``, up to the sheet's last non-empty row."""
    if content is None:
        return MISSING, []
    column_index, values_by_row, last_row = None, {}, 1
    try:
        for row_number, cells in xlsx.iter_sheet_rows(content):
            if row_number == 1:
                column_index = min(
                    (
                        index
                        for index, text in cells.items()
                        if text == HEADERS.get(kind)
                    ),
                    default=None,
                )
            elif cells:
                values_by_row[row_number], last_row = cells.get(column_index), max(
                    last_row, row_number
                )
    except (
        Exception
    ):  # A corrupt file can raise almost any error from the zip, XML or number parsers.
        return UNREADABLE, []
    return (
        (OK, [values_by_row.get(row_number) for row_number in range(2, last_row + 1)])
        if column_index
        else (NO_COLUMN, [])
    )
