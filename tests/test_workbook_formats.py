"""Tests for the workbook data source and sink, using synthetic corrupt files and injected failures."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newsrisk.schemas import SchemaError
from newsrisk.sources.folders import register_data_source
from newsrisk.sources.result_workbooks import (
    build_numbered_targets,
    publish_workbooks,
    get_published_folder,
    read_published,
    write_workbooks,
)
from newsrisk.sources.uploads import LINKS
from newsrisk.sources.workbook_sink import WorkbookSink, list_committed_exports
from newsrisk.sources.workbook_source import WorkbookSource, scan_sheets
from newsrisk.sources.workbooks import (
    filter_data_rows,
    filter_unusable_files,
    validate_batches,
)
from tests.helpers import make_df, collect_tuples
from tests.made_up import workbook
from tests.stand_ins import crash_on_first_attempt

TITLE_COLUMNS = ["title"]


def create_titles_df(spark, prefix: str, batch_ids: range, rows_each: int = 2):
    rows = [
        (batch_id, row_idx, f"{prefix} {batch_id} {row_idx}")
        for batch_id in batch_ids
        for row_idx in range(rows_each)
    ]
    return make_df(spark, "batch_id long, row_idx long, title string", rows)


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def to_local_path(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create an input folder with six batches, where batch 2 is uploaded twice."""
    for batch_id in range(6):
        (tmp_path / f"batch={batch_id}.at=9.file={batch_id}.xlsx").write_bytes(
            workbook("Links", f"link {batch_id}")
        )
    (tmp_path / "batch=2.at=5.file=99.xlsx").write_bytes(workbook("Links", "older"))
    return tmp_path


def test_new_export_does_not_carry_over_previous_batches(spark, tmp_path):
    destination = str(tmp_path / "100% my results")
    first_export = publish_workbooks(
        create_titles_df(spark, "old", range(4)), destination, columns=TITLE_COLUMNS
    )
    snapshot_df = read_published(spark, destination, TITLE_COLUMNS)
    new_df = create_titles_df(spark, "new", range(3, 4), rows_each=3)
    second_export = publish_workbooks(
        new_df, destination, columns=TITLE_COLUMNS, rows_per_sheet=3
    )
    assert sorted(
        path.name for path in to_local_path(second_export).glob("*.xlsx")
    ) == ["batch=3.first=2.xlsx", "batch=3.xlsx"]
    assert collect_tuples(
        read_published(spark, destination, TITLE_COLUMNS)
    ) == collect_tuples(new_df)
    assert collect_tuples(snapshot_df) == collect_tuples(
        create_titles_df(spark, "old", range(4))
    )

    third_export = publish_workbooks(
        new_df.limit(0), destination, columns=TITLE_COLUMNS
    )
    assert read_published(spark, destination, TITLE_COLUMNS).isEmpty()
    assert list(list_committed_exports(spark, destination)) == [
        third_export,
        second_export,
        first_export,
    ]


@pytest.mark.parametrize("point", ["before the tasks", "in one task", "in the commit"])
def test_failed_export_leaves_published_data_unchanged(spark, tmp_path, point):
    old_df = create_titles_df(spark, "old", range(12))
    new_df = create_titles_df(spark, "new", range(6, 18))
    folder = publish_workbooks(old_df, str(tmp_path), columns=TITLE_COLUMNS)
    contents_before = read_folder_contents(to_local_path(folder))
    is_last_batch = F.col("batch_id") == 17
    targets_df = build_numbered_targets(new_df).withColumn(
        "path", F.when(is_last_batch, "../outside.xlsx").otherwise(F.col("path"))
    )
    failure_cases = {
        "before the tasks": (
            new_df.filter(F.assert_true(~is_last_batch, "spoilt").isNull()),
            {},
            "spoilt",
        ),
        "in one task": (new_df, {"names": targets_df}, "must lie inside"),
        "in the commit": (new_df, {"min_rows": 25}, "has 24 rows, but needs 25"),
    }
    input_df, options, message = failure_cases[point]
    with pytest.raises(Exception, match=message):
        publish_workbooks(input_df, str(tmp_path), columns=TITLE_COLUMNS, **options)
    assert get_published_folder(spark, str(tmp_path)) == folder
    assert (
        read_folder_contents(
            tmp_path if point == "in the commit" else to_local_path(folder)
        )
        == contents_before
    )

    publish_workbooks(new_df, str(tmp_path), columns=TITLE_COLUMNS, min_rows=24)
    assert collect_tuples(
        read_published(spark, str(tmp_path), TITLE_COLUMNS)
    ) == collect_tuples(new_df)


def test_task_retry_after_write_creates_no_duplicates(spark, tmp_path, notes):
    format_row = '<row><c t="inlineStr"><is><t>{}</t></is></c></row>'.format
    rows = [
        row
        for n in range(9)
        for row in (
            (n, 0, f"{n}.xlsx", 99, format_row("title")),
            (n, 0, None, None, format_row(n)),
        )
    ]
    sheets_df = make_df(
        spark,
        "batch_id long, first long, path string, xml_bytes long, xml string",
        rows,
    ).coalesce(1)
    writer = sheets_df.mapInArrow(crash_on_first_attempt(notes), sheets_df.schema).write
    writer.format(register_data_source(spark, WorkbookSink)).mode("overwrite").save(
        (tmp_path / "set").as_uri()
    )
    assert notes.of("attempt") == [(0,), (1,)]
    assert collect_tuples(
        read_published(spark, str(tmp_path / "set"), TITLE_COLUMNS)
    ) == [(n, 0, str(n)) for n in range(9)]
    assert len(list(tmp_path.rglob("*.xlsx"))) == 9


def test_failed_write_leaves_existing_workbooks_unchanged(spark, tmp_path):
    old_df = create_titles_df(spark, "old", range(12))
    write_workbooks(
        old_df, build_numbered_targets(old_df), str(tmp_path), TITLE_COLUMNS
    )
    contents_before = read_folder_contents(tmp_path)
    failing_expr = F.when(
        F.assert_true(F.col("batch_id") < 11, "spoilt").isNull(), F.lit("new")
    )
    with pytest.raises(Exception, match="spoilt"):
        write_workbooks(
            old_df.repartition(4).withColumn("title", failing_expr),
            build_numbered_targets(old_df),
            str(tmp_path),
            TITLE_COLUMNS,
        )
    assert read_folder_contents(tmp_path) == contents_before


def test_duplicate_paths_are_rejected_and_nothing_is_published(spark, tmp_path):
    df = create_titles_df(spark, "new", range(2))
    with pytest.raises(SchemaError, match="path of its own"):
        publish_workbooks(
            df,
            str(tmp_path),
            build_numbered_targets(df).withColumn("path", F.lit("same.xlsx")),
            TITLE_COLUMNS,
        )
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_batch_filter_pushdown_prunes_files(spark, inbox):
    def scan_and_track_files(predicate) -> tuple[list, list]:
        for path in inbox.iterdir():
            os.utime(path, (0, 1))
        rows = collect_tuples(
            filter_data_rows(scan_sheets(spark, str(inbox), LINKS, predicate)), "value"
        )
        return rows, sorted(
            path.name for path in inbox.iterdir() if path.stat().st_atime
        )

    all_rows, opened_files = scan_and_track_files(None)
    if not opened_files:
        pytest.skip("The file system keeps no access times.")
    assert all_rows == [(f"link {n}",) for n in range(6)]
    assert opened_files == [f"batch={n}.at=9.file={n}.xlsx" for n in range(6)]
    assert scan_and_track_files(F.col("batch_id").isin(2, 4)) == (
        all_rows[2:5:2],
        opened_files[2:5:2],
    )
    assert scan_and_track_files(
        (F.col("batch_id") > 3) & (F.col("value") != "link 4")
    ) == (all_rows[5:], opened_files[4:])
    assert scan_and_track_files(F.col("file_id") == 99) == ([], [])


def test_filters_do_not_leak_when_scan_is_reused(spark, inbox):
    for predicate, expected_count in ((F.col("batch_id") < 4, 5), (None, 7)):
        sheets_df = scan_sheets(spark, str(inbox), LINKS, predicate)
        assert collect_tuples(
            sheets_df.filter("batch_id = 0").union(sheets_df.filter("batch_id = 1")),
            "batch_id",
        ) == [(0,), (1,)]
        assert sheets_df.count() == expected_count


def test_empty_file_is_quarantined_without_fallback_to_older_upload(spark, inbox):
    (inbox / "batch=2.at=10.xlsx").write_bytes(b"")
    sheets_df = scan_sheets(spark, str(inbox), LINKS)
    assert collect_tuples(filter_unusable_files(sheets_df), "batch_id", "state") == [
        (2, "unreadable")
    ]
    assert collect_tuples(
        validate_batches(sheets_df).filter("batch_id = 2"), "links_state", "link_count"
    ) == [("unreadable", 0)]


def test_large_file_gets_own_partition_and_small_files_share_one(inbox):
    (inbox / "batch=9.xlsx").write_bytes(random.Random(0).randbytes(200_000))
    source = WorkbookSource(
        {"path": inbox.as_uri(), "kind": LINKS, "minPartitions": "4"}
    )
    assert [
        len(partition.value)
        for partition in source.reader(source.schema()).partitions()
    ] == [1, 7]


def test_scan_handles_large_sheet_and_empty_or_missing_folder(spark, tmp_path):
    assert scan_sheets(spark, str(tmp_path)).isEmpty()
    (tmp_path / "100% mine.xlsx").write_bytes(
        workbook("Links", *map(str, range(25_000)))
    )
    sheets_df = scan_sheets(spark, str(tmp_path), LINKS)
    assert collect_tuples(sheets_df, "batch_name", "row_idx", "value") == [
        ("100% mine", n, str(n)) for n in range(25_000)
    ]
    with pytest.raises(FileNotFoundError):
        scan_sheets(spark, str(tmp_path / "absent"))
