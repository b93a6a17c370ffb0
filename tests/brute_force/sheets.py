"""Reference XLSX reader that loads each XML part fully into memory."""

import io
import re
import zipfile
from xml.dom.minidom import parseString


def _text(node, tag: str) -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def read_cells(content: bytes) -> dict[tuple[int, str], str]:
    """Return the first sheet's non-empty cell values, keyed by row number and column letter."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        return (
            parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if f"xl/{part}" in archive.namelist()
            else []
        )

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in read_elements(
        targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        text = (
            shared_strings[int(_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else _text(cell, "t") or _text(cell, "v")
        )
        col_letter, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        if text:
            cells[int(row_number), col_letter] = text
    return cells


def column(content: bytes, header: str) -> tuple[str, list[str | None]]:
    """Return the workbook's parse status and the values in the column with the given header."""
    try:
        cells = read_cells(content)
    except zipfile.BadZipFile:
        return "unreadable", []
    col_letters = sorted(
        letter
        for (row_number, letter), text in cells.items()
        if row_number == 1 and text == header
    )
    if not col_letters:
        return "no_column", []
    return "ok", [
        cells.get((row_number, col_letters[0]))
        for row_number in range(2, max(cells)[0] + 1)
    ]
