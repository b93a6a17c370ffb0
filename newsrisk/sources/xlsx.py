"""Read and write the cell text of a single XLSX sheet. Styles, dates and formulas are not interpreted."""

import io
import posixpath
import re
import string
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

# XLSX format limits.
MAX_ROWS = 1_048_576
MAX_CELL_CHARACTERS = 32_767

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_CHUNK_BYTES = 16 * 2**10
_COLUMN_NUMBER_BY_LETTER = {
    letter: number for number, letter in enumerate(string.ascii_uppercase, start=1)
}
_ESCAPED_CHAR_PATTERN = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def _build_relationship_xml(rel_type: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONS}/{rel_type}" Target="{target}"/></Relationships>'
    )


# Package parts required in addition to the worksheet.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _build_relationship_xml("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _build_relationship_xml(
        "worksheet", "worksheets/sheet1.xml"
    ),
}


def write_sheet(stream: BinaryIO, rows_xml: Iterable[str], max_xml_bytes: int) -> int:
    """Stream ``<row>`` elements into a single-sheet workbook and return the row count.

    ``max_xml_bytes`` must be an upper bound on the total size of the row XML.
    """
    row_count = 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in _STATIC_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + xml, zipfile.ZIP_STORED)
        # Spreadsheet applications have limited ZIP64 support, so enable it only when needed.
        with archive.open(
            _SHEET_PATH, "w", force_zip64=max_xml_bytes > zipfile.ZIP64_LIMIT * 0.9
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN}"><sheetData>'.encode()
            )
            for row_count, xml in enumerate(rows_xml, start=1):
                sheet.write(xml.encode())
            sheet.write(b"</sheetData></worksheet>")
    return row_count


def _find_related_parts(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Map relationship IDs to target paths for the ``rel_type`` relationships of ``part``."""
    folder, name = posixpath.split(part)
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.get("Target"))
        ).lstrip("/")
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        if rel.get("Type").endswith(f"/{rel_type}")
    }


def _drain_completed_elements(parent: Element, tag: str) -> Iterator[Element]:
    """Yield completed elements matching ``tag`` and prune the partially parsed tree.

    The last child at each level is retained because it may still be open.
    """
    while len(parent) and parent.tag != tag:
        for completed_child in parent[:-1]:
            yield from completed_child.iter(tag)
        del parent[:-1]
        parent = parent[0]


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Parse ``part`` incrementally and yield elements matching ``tag``, pruning the tree to limit memory use."""
    builder = TreeBuilder()
    # A synthetic root gives access to the document while it is still being parsed.
    root = builder.start("top", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            try:
                parser.feed(chunk)
            finally:  # On malformed XML, yield the elements parsed so far before raising.
                yield from _drain_completed_elements(root, tag)
    parser.close()
    yield from root.iter(tag)


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_" in text
        else text
    )


def _parse_rich_text(element: Element, namespace: str) -> str:
    """Concatenate plain text and rich text runs, ignoring phonetic hints."""
    if (
        len(element) == 1
        and (plain_text := element.findtext(f"{namespace}t")) is not None
    ):
        return _unescape(plain_text)
    return _unescape(
        "".join(
            node.findtext(f"{namespace}t", "")
            for node in (element, *element.findall(f"{namespace}r"))
        )
    )


def _parse_cell_text(cell: Element, shared_strings: list[str], namespace: str) -> str:
    if (inline_string := cell.find(f"{namespace}is")) is not None:
        return _parse_rich_text(inline_string, namespace)
    value = cell.findtext(f"{namespace}v", "")
    return (
        shared_strings[int(value)]
        if value and cell.get("t") == "s"
        else _unescape(value)
    )


def _parse_column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    if number := _COLUMN_NUMBER_BY_LETTER.get(letters, 0):
        return number
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row_number, text_by_column)`` for each stored row of the first worksheet in tab order.

    Row and column numbers are 1-based. Empty cells are omitted.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook_path,) = _find_related_parts(archive, "", "officeDocument").values()
        workbook = fromstring(archive.read(workbook_path))
        namespace = workbook.tag.removesuffix("workbook")
        sheet_paths = _find_related_parts(archive, workbook_path, "worksheet")
        rel_ids = (
            value
            for sheet in workbook.iter(f"{namespace}sheet")
            for key, value in sheet.items()
            if key.endswith("}id")
        )
        first_sheet_path = [
            sheet_paths[rel_id] for rel_id in rel_ids if rel_id in sheet_paths
        ][0]
        shared_strings = [
            _parse_rich_text(item, namespace)
            for part in _find_related_parts(
                archive, workbook_path, "sharedStrings"
            ).values()
            for item in _iter_elements(archive, part, f"{namespace}si")
        ]
        row_number = 0
        for row in _iter_elements(archive, first_sheet_path, f"{namespace}row"):
            row_number, column_number, text_by_column = (
                int(row.get("r", row_number + 1)),
                0,
                {},
            )
            if not 1 <= row_number <= MAX_ROWS:
                raise ValueError(f"Row {row_number} is outside the sheet.")
            for cell in row.findall(f"{namespace}c"):
                column_number = (
                    _parse_column_number(cell.get("r", "")) or column_number + 1
                )
                if text := _parse_cell_text(cell, shared_strings, namespace):
                    text_by_column[column_number] = text
            yield row_number, text_by_column
