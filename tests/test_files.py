"""Tests for workbook and CSV I/O. The corrupt files and edge-case cell values are synthetic."""

import pytest
from pyspark.sql import functions as F

from newsrisk.plans.publish import ingest_link_files
from newsrisk.schemas import (
    LINK_ROWS_SCHEMA,
    PAST_EVENTS_SCHEMA,
    RESULT_COLUMNS,
    SchemaError,
)
from newsrisk.sources import xlsx
from newsrisk.sources.link_files import read_link_files, write_link_files
from newsrisk.sources.result_workbooks import (
    manifest_table,
    build_numbered_targets,
    read_export,
    write_workbooks,
)
from newsrisk.sources.tables import VersionedTable
from newsrisk.sources.uploads import LINKS
from newsrisk.sources.workbook_source import scan_sheets
from newsrisk.sources.workbooks import (
    get_file_states,
    read_named_sheets,
    filter_data_rows,
    filter_unusable_files,
)
from tests.brute_force import sheets
from tests.helpers import time_at, make_df, get_physical_plan, collect_tuples
from tests.made_up import package, workbook


def events(spark, *rows: tuple[int, int, str]):
    return make_df(
        spark,
        PAST_EVENTS_SCHEMA,
        [dict(zip(("batch_id", "row_idx", "title"), row)) for row in rows],
    )


def export_workbooks(events_df, output_dir, batches_df=None, **options):
    return write_workbooks(
        events_df,
        build_numbered_targets(events_df if batches_df is None else batches_df),
        str(output_dir),
        **options,
    )


def test_reads_every_cell_type_as_text():
    shared_strings_xml = "<si><t> a </t></si><si><r><rPr><b/></rPr><t>b</t></r><r><t>c</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA2"><v>1.50</v></c></row>'
        '<row><c t="str"><f>A1</f><v>result</v></c><c/><c t="inlineStr"><is><t>x_x000D_y</t></is></c></row>'
        '<row r="9"><c r="A9" t="inlineStr"><is><t/></is></c></row>'
    )
    actual = list(xlsx.iter_sheet_rows(package(rows_xml, shared_strings_xml)))
    assert actual == [
        (2, {2: " a ", 3: "bc", 27: "1.50"}),
        (3, {1: "result", 3: "x\ry"}),
        (9, {}),
    ]


def test_scans_directory_of_workbooks_with_plain_file_names(spark, tmp_path):
    header_xml = '<row r="1"><c r="B1" t="str"><v>Links</v></c><c r="C1" t="str"><v>Links</v></c></row>'
    numeric_rows_xml = (
        '<row r="2"><c r="B2"><v>5</v></c></row><row r="3"><c r="C3"><v>6</v></c></row>'
    )
    files = {
        "links.xlsx": workbook("Links", "a", None, "b", None),
        "links 7.xlsx": package(header_xml + numeric_rows_xml),
        "links-8.xlsx": workbook("Links", "a")[:200],
        "links-9.xlsx": workbook("Links ", "a"),
        "10.at=5.xlsx": package(header_xml + numeric_rows_xml + '<row r="2000000"/>'),
        "~$links 7.xlsx": b"lock",
        "notes.txt": b"text",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    sheets_df = scan_sheets(spark, str(tmp_path), LINKS)
    rows = collect_tuples(filter_data_rows(sheets_df), "batch_id", "row_idx", "value")
    assert rows == [(0, 0, "a"), (0, 1, None), (0, 2, "b"), (7, 0, "5"), (7, 1, None)]
    unusable_files = collect_tuples(
        filter_unusable_files(sheets_df), "batch_id", "state"
    )
    assert unusable_files == [(8, "unreadable"), (9, "no_column"), (10, "unreadable")]
    assert collect_tuples(
        get_file_states(scan_sheets(spark, str(tmp_path / "links 7.xlsx"))), "batch_id"
    ) == [(7,)]


def test_every_file_is_read_superseded_or_quarantined(spark, tmp_path):
    states = dict.fromkeys(
        [
            "asia",
            "europe",
            "africa",
            "links 2024-1-12",
            "links 2024-11-2",
            "old/asia",
            "07",
        ],
        "ok",
    )
    states |= {
        "batch=1.at=9": "ok",
        "batch=1.at=5": "superseded",
        "links 7": "clash",
        "links-7": "clash",
    }
    (tmp_path / "old").mkdir()
    for name in states:
        (tmp_path / f"{name}.xlsx").write_bytes(workbook("Links", name))
    sheets_df = scan_sheets(spark, str(tmp_path), LINKS)
    assert collect_tuples(filter_data_rows(sheets_df), "value") == sorted(
        (name,) for name, state in states.items() if state == "ok"
    )
    file_states_df = get_file_states(sheets_df)
    expected_by_path = {
        f"file:{tmp_path}/{name}.xlsx": state for name, state in states.items()
    }
    assert (
        dict(collect_tuples(file_states_df, "file_name", "state")) == expected_by_path
    )
    assert (
        collect_tuples(filter_unusable_files(file_states_df), "batch_id", "state")
        == [(7, "clash")] * 2
    )


def test_exported_workbook_is_readable_by_independent_parser(spark, tmp_path):
    export_workbooks(
        events(spark, (1, 20_000, "=1+1"), (1, 3, " <a&b>\r\n")),
        tmp_path / "100% my results",
    )
    (path,) = tmp_path.glob("100% my results/*.xlsx")
    header = {(1, letter): name for letter, name in zip("ABCDEFG", RESULT_COLUMNS)}
    assert sheets.read_cells(path.read_bytes()) == header | {
        (2, "B"): " <a&b>\r\n",
        (3, "B"): "=1+1",
    }


def test_export_splits_large_batches_and_truncates_long_cells(spark, tmp_path):
    events_df = events(
        spark, *((1, 7_000 * n, str(n)) for n in range(5)), (2, 0, "\0" + "é" * 40_000)
    )
    export_workbooks(events_df, tmp_path, rows_per_sheet=3)
    row_counts = {
        path.stem: max(sheets.read_cells(path.read_bytes()))[0]
        for path in tmp_path.glob("*.xlsx")
    }
    assert row_counts == {
        "batch=1": 3,
        "batch=1.first=2": 3,
        "batch=1.first=4": 2,
        "batch=2": 2,
    }
    exported_rows = collect_tuples(
        read_export(spark, str(tmp_path)), "batch_id", "position", "title"
    )
    assert exported_rows == [*((1, n, str(n)) for n in range(5)), (2, 0, "é" * 32_767)]


def test_second_export_overwrites_its_files_and_reports_stale_ones(spark, tmp_path):
    (tmp_path / "mine.xlsx").write_bytes(b"someone else's")
    export_workbooks(events(spark, (1, 0, "old"), (2, 0, "old")), tmp_path)
    second_export = export_workbooks(
        events(spark, (2, 0, "new")), tmp_path, spark.range(2, 4).toDF("batch_id")
    )
    assert collect_tuples(second_export.stale, "path") == [("batch=1.xlsx",)]
    assert sorted(path.stem for path in tmp_path.rglob("*.xlsx")) == [
        "batch=1",
        "batch=2",
        "batch=3",
        "mine",
    ]
    manifest_rows = collect_tuples(
        manifest_table(spark, str(tmp_path)).read(), "path", "current"
    )
    assert manifest_rows == [
        ("batch=1.xlsx", False),
        ("batch=2.xlsx", True),
        ("batch=3.xlsx", True),
    ]
    assert collect_tuples(read_export(spark, str(tmp_path)), "batch_id", "title") == [
        (2, "new")
    ]
    assert (tmp_path / "mine.xlsx").read_bytes() == b"someone else's"


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    urls = [
        None,
        "",
        " ",
        '""',
        '"',
        'a,"b"',
        "a\nb",
        "a\r\nb\r",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
    ]
    urls += [" é\t", "\ufeffx", "a\0b", "x" * 100_000]
    links_df = make_df(
        spark,
        LINK_ROWS_SCHEMA,
        [(-1, n, url, time_at(days=6, microseconds=n)) for n, url in enumerate(urls)],
    )
    write_link_files(links_df, str(tmp_path / "csv"))
    assert collect_tuples(
        read_link_files(spark, str(tmp_path / "csv"))
    ) == collect_tuples(links_df)


def test_ingests_csv_exported_from_spreadsheet(spark, tmp_path):
    lines = [
        "note,listed_at,batch_id,row_idx,url",
        "x,2024-09-23T00:00:00Z,1,0,http://A.example/",
    ]
    lines += [",2024-09-23T00:00:00Z,1,1,a"]
    (tmp_path / "links.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    table_path = str(tmp_path / "links")
    quarantine_path = str(tmp_path / "quarantine")
    ingest_link_files(spark, str(tmp_path / "links.csv"), table_path, quarantine_path)
    assert collect_tuples(VersionedTable(spark, table_path).read()) == [
        (1, 0, "http://A.example/", time_at(), "a.example", None)
    ]
    assert collect_tuples(VersionedTable(spark, quarantine_path).read()) == [
        (1, 1, "a", time_at(), None, "malformed")
    ]


def test_schema_error_names_missing_csv_column(spark, tmp_path):
    (tmp_path / "links.csv").write_text("batch_id,row_idx,link,listed_at\n")
    with pytest.raises(SchemaError, match="url should be string but is missing"):
        read_link_files(spark, str(tmp_path))


def test_named_workbooks_are_opened_and_parsed_in_same_worker(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook("Links", "x", None, "y"))
    paths = [(1, f"{tmp_path}/a.xlsx", f"{tmp_path}/absent.xlsx"), (2, "", None)]
    sheets_df = read_named_sheets(
        make_df(spark, "batch_id long, links_path string, truth_path string", paths)
    )
    assert "content#" not in get_physical_plan(sheets_df)
    assert collect_tuples(
        sheets_df, "batch_id", "kind", "state", "row_idx", "value"
    ) == [
        *((1, "links", "ok", n, value) for n, value in enumerate(["x", None, "y"])),
        (1, "truth", "missing", None, None),
        (2, "links", "unreadable", None, None),
    ]


def test_large_workbook_is_read_first_in_its_own_partition(spark, tmp_path):
    export_workbooks(
        events(
            spark,
            *((0, n, "long") for n in range(10_001)),
            *((n, 0, "short") for n in range(1, 30)),
        ),
        tmp_path,
    )
    partition_titles = collect_tuples(
        read_export(spark, str(tmp_path))
        .select(F.spark_partition_id(), "title")
        .distinct()
    )
    (first_partition_id, first_title), *remaining = partition_titles
    assert first_title == "long"
    assert remaining and all(
        partition_id > first_partition_id and title == "short"
        for partition_id, title in remaining
    )


def test_export_preserves_or_strips_each_special_character_in_isolation(
    spark, tmp_path
):
    preserved = [*"\t\n\r&<>_é", "]]>", "_x0041_"]
    stripped = [
        character
        for character in map(chr, [*range(32), 0xFFFE, 0xFFFF])
        if character not in preserved
    ]
    export_workbooks(
        events(
            spark, *((1, n, f"a{text}b") for n, text in enumerate(preserved + stripped))
        ),
        tmp_path,
    )
    expected = [f"a{text}b" for text in preserved] + ["ab"] * len(stripped)
    assert collect_tuples(
        read_export(spark, str(tmp_path)), "position", "title"
    ) == list(enumerate(expected))
