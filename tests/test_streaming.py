"""Tests that streaming jobs handle late data, duplicates, restarts and micro-batch replay after a crash."""

from datetime import date
from pathlib import Path

import pytest

from newsrisk.plans.link_run import RunOutput
from newsrisk.plans.progress import RunProgress
from newsrisk.queries.runs import build_replay_job
from newsrisk.schemas import LEXICON_SCHEMA, TABLE_SCHEMAS
from newsrisk.sources.workbooks import filter_data_rows
from newsrisk.streaming import counts, crawl_watch, intake
from newsrisk.streaming.history import DailyHistory
from newsrisk.streaming.runner import read_parquet_stream
from tests.helpers import time_at, make_df, collect_tuples
from tests.made_up import calls_for, page, response, workbook
from tests.odd_tables import write_tables


class StreamingHarness:
    """Manages the input and output folders of one streaming job."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")

    def stream(self, name: str):
        (self.folder / name).mkdir(exist_ok=True)
        return read_parquet_stream(
            self.spark, str(self.folder / name), TABLE_SCHEMAS[name]
        )

    def add_files(self, **tables: list) -> None:
        for name, rows in tables.items():
            make_df(self.spark, TABLE_SCHEMAS[name], rows).write.mode("append").parquet(
                str(self.folder / name)
            )

    def deliver(self, start_query, replay: bool = False, **tables: list) -> None:
        """Add input files and run the job. With ``replay``, rerun it as if it had crashed just before committing."""
        self.add_files(**tables)
        start_query().awaitTermination()
        if replay:
            commits_dir = Path(self.output, "checkpoint", "commits")
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
            start_query().awaitTermination()


@pytest.fixture
def rig(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def test_link_stream_writes_events_exactly_once(spark, rig, tmp_path):
    tables = {
        "fetch_log": [response(1, "good", html=page("A", "one"))],
        "model_calls": calls_for(0, "one"),
    }
    job = build_replay_job(spark, write_tables(tmp_path, tables))

    def start_query():
        return intake.start_link_stream(rig.stream("link_rows"), job, rig.output)

    rig.deliver(start_query, link_rows=[(1, 5, "good", time_at(days=9))])
    rig.deliver(
        start_query,
        replay=True,
        link_rows=[
            (1, 0, "good", time_at()),
            (1, 1, "bad", time_at()),
            (1, 5, "good", time_at(days=9)),
        ],
    )
    output = RunOutput(spark, rig.output)
    assert collect_tuples(output.events(), "row_idx", "content") == [
        (0, "In short: one"),
        (5, "In short: one"),
    ]
    assert collect_tuples(output.rejects(), "row_idx", "reject_reason") == [
        (1, "fetch_error")
    ]
    assert collect_tuples(
        RunProgress(output).table.read(), "slice_no", "links_done", "rejected"
    ) == [(1, 1, 0), (2, 4, 1)]


def test_newer_upload_overwrites_batch(spark, rig, tmp_path):
    (tmp_path / "inbox" / "links").mkdir(parents=True)

    def upload(files: dict[str, bytes], replay: bool = False) -> list[tuple]:
        for name, content in files.items():
            (tmp_path / "inbox" / "links" / f"{name}.xlsx").write_bytes(content)
        rig.deliver(
            lambda: intake.start_workbook_inbox(
                spark, str(tmp_path / "inbox"), rig.output
            ),
            replay,
        )
        return collect_tuples(
            filter_data_rows(intake.sheet_table(spark, rig.output).read()),
            "batch_id",
            "row_idx",
            "value",
        )

    initial_files = {
        "batch=1.at=5": workbook("Links", "a", "b"),
        "batch=2.at=5": workbook("Links", "c"),
    }
    assert upload(initial_files) == [(1, 0, "a"), (1, 1, "b"), (2, 0, "c")]
    newer_files = {
        "batch=1.at=9": workbook("Links", "d"),
        "batch=2.at=9": b"made-up damage",
    }
    assert upload(newer_files, replay=True) == [(1, 0, "d")]
    older_files = {
        "batch=1.at=7": workbook("Links", "e", "f"),
        "batch=2.at=7": workbook("Links", "g"),
    }
    assert upload(older_files) == [(1, 0, "d")]
    assert collect_tuples(
        intake.quarantine_table(spark, rig.output).read(), "batch_id", "state"
    ) == [(2, "unreadable")]


def test_late_or_failed_responses_do_not_overwrite_articles(spark, rig):
    def start_query():
        return intake.start_article_stream(rig.stream("fetch_log"), rig.output)

    rig.deliver(
        start_query,
        fetch_log=[
            response(5, "a", html=page("New!", "x")),
            response(1, "b", html=page("Old", "x")),
        ],
    )
    late_or_failed = [
        response(2, "a", html=page("Old", "x")),
        response(6, "a", 500),
        response(7, "a", html=page("No body")),
    ]
    rig.deliver(
        start_query,
        replay=True,
        fetch_log=[*late_or_failed, response(8, "b", html=page("New ★", "x"))],
    )
    assert collect_tuples(
        intake.article_table(spark, rig.output).read(), "url", "title"
    ) == [("a", "New!"), ("b", "New")]


def test_processing_time_trigger_picks_up_new_files(spark, rig):
    query = intake.start_article_stream(
        rig.stream("fetch_log"), rig.output, trigger={"processingTime": "1 second"}
    )
    try:
        for fetch_id in (1, 2):
            rig.add_files(fetch_log=[response(fetch_id, "a", html=page("A", "x"))])
            query.processAllAvailable()
            assert collect_tuples(
                intake.article_table(spark, rig.output).read(), "fetch_id"
            ) == [(fetch_id,)]
    finally:
        query.stop()


def test_articles_are_deduplicated_and_counted_by_fetch_date(spark, rig):
    lexicon_df = make_df(spark, LEXICON_SCHEMA, [("strike", "category", "Labour", 1)])

    def make_article(article_id: int, days: int, body: str | None) -> dict:
        return {
            "article_id": article_id,
            "fetched_at": time_at(days=days),
            "raw_title": "T",
            "raw_body": body,
        }

    def run_batch(*rows: dict, replay: bool = False) -> list[tuple]:
        rig.deliver(start_query, replay, raw_articles=rows)
        return collect_tuples(
            counts.category_count_table(spark, rig.output).read(),
            "day",
            "category",
            "articles",
        )

    def start_query():
        return counts.start_category_counts(
            rig.stream("raw_articles"), lexicon_df, rig.output
        )

    assert run_batch(make_article(1, 7, "strike"), make_article(2, 7, None)) == [
        (date(2024, 9, 30), "Labour", 1)
    ]
    expected = [(date(2024, 9, 23), "Others", 1), (date(2024, 9, 30), "Labour", 2)]
    assert (
        run_batch(
            make_article(1, 7, "strike"),
            make_article(3, 7, "Strike"),
            make_article(4, 0, "calm"),
            replay=True,
        )
        == expected
    )
    assert run_batch(make_article(3, 7, "Strike")) == expected


def test_labels_join_events_in_either_arrival_order(spark, rig):
    def make_event(row_idx: int, days: int) -> dict:
        return {
            "batch_id": 1,
            "row_idx": row_idx,
            "written_at": time_at(days=days),
            "category": "Trade",
        }

    def start_query():
        return counts.start_running_accuracy(
            rig.stream("past_events"), rig.stream("category_rows"), rig.output
        )

    def read_accuracy() -> list[tuple]:
        return collect_tuples(
            counts.accuracy_table(spark, rig.output).read().drop("delivery")
        )

    events = [make_event(0, 7), make_event(1, 7), make_event(3, 7)]
    rig.deliver(
        start_query,
        past_events=events,
        category_rows=[(1, 0, "trade"), (1, 2, "Trade")],
    )
    assert read_accuracy() == [(date(2024, 9, 30), 1, 1, 100.0, 100.0)]
    rig.deliver(
        start_query,
        replay=True,
        past_events=[make_event(2, 0)],
        category_rows=[(1, 1, "Labour"), (1, 3, "")],
    )
    assert read_accuracy() == [
        (date(2024, 9, 23), 1, 1, 100.0, 100.0),
        (date(2024, 9, 30), 2, 1, 50.0, 66.67),
    ]
    state_df = spark.read.format("statestore").load(f"{rig.output}/checkpoint")
    assert collect_tuples(state_df, "value.groupState.row_idx") == [([3],)]
    # The query uses the RocksDB state store but leaves the session config unchanged.
    assert list(Path(rig.output, "checkpoint", "state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_links_join_responses_in_either_arrival_order(spark, rig):
    def start_query():
        return crawl_watch.start_fetch_delays(
            rig.stream("link_rows"), rig.stream("fetch_log"), rig.output
        )

    links = [
        (1, 0, "a", time_at()),
        (1, 1, "b", time_at()),
        (1, 2, "b", time_at(microseconds=-1)),
        (1, 3, None, time_at()),
    ]
    rig.deliver(
        start_query,
        link_rows=links,
        fetch_log=[response(50, "a"), response(130, "c"), response(1, "b", 404)],
    )
    rig.deliver(start_query, fetch_log=[response(2, "b", 500)])
    links = [
        (1, 4, "c", time_at(minutes=130)),
        (1, 5, "c", time_at(minutes=70, seconds=0.5)),
        (1, 6, "c", time_at(minutes=131)),
    ]
    responses = [response(10, "a"), response(50, "a"), response(60, "b")]
    rig.deliver(start_query, replay=True, link_rows=links, fetch_log=responses)
    assert sorted(
        collect_tuples(
            crawl_watch.delay_table(spark, rig.output).read().drop("batch_id")
        )
    ) == [
        (0, 10, 600.0, False),
        (1, 60, 3600.0, False),
        (2, None, None, True),
        (3, None, None, True),
        (4, 130, 0.0, False),
        (5, 130, 3599.5, False),
        (6, None, None, True),
    ]


def test_late_failure_merges_two_outages(spark, rig):
    def run_batch(
        *hours: int, status: int | None = 503, replay: bool = False
    ) -> list[tuple]:
        rows = [response(60 * hour, f"u{hour % 2}", status) for hour in hours]
        rig.deliver(
            lambda: crawl_watch.start_host_outages(rig.stream("fetch_log"), rig.output),
            replay,
            fetch_log=rows,
        )
        return collect_tuples(crawl_watch.read_outages(spark, rig.output).drop("host"))

    first_outage = (time_at(hours=0), time_at(hours=2), 3, 2)
    assert run_batch(0, 1, 2, 8, 12, 16, 26) == [
        first_outage,
        (time_at(hours=8), time_at(hours=16), 3, 1),
    ]
    assert run_batch(5, status=404) == [
        first_outage,
        (time_at(hours=8), time_at(hours=16), 3, 1),
    ]
    assert run_batch(21, 26, replay=True) == [
        first_outage,
        (time_at(hours=8), time_at(hours=26), 5, 2),
    ]


def test_multi_day_outage_extends_at_both_ends(spark, rig):
    for hours in (range(20, 100, 5), [100], [15]):
        rows = [response(60 * hour, "u", 503) for hour in hours]
        rig.deliver(
            lambda: crawl_watch.start_host_outages(rig.stream("fetch_log"), rig.output),
            fetch_log=rows,
        )
    assert collect_tuples(crawl_watch.read_outages(spark, rig.output).drop("host")) == [
        (time_at(hours=15), time_at(hours=100), 18, 1)
    ]


@pytest.mark.parametrize("job", ["counts", "delays", "outages"])
def test_micro_batch_reads_only_affected_day_partitions(spark, rig, monkeypatch, job):
    lexicon_df = make_df(spark, LEXICON_SCHEMA, [])
    start_query = {
        "counts": lambda: counts.start_category_counts(
            rig.stream("raw_articles"), lexicon_df, rig.output
        ),
        "delays": lambda: crawl_watch.start_fetch_delays(
            rig.stream("link_rows"), rig.stream("fetch_log"), rig.output
        ),
        "outages": lambda: crawl_watch.start_host_outages(
            rig.stream("fetch_log"), rig.output
        ),
    }[job]

    def run_batch(*days: int) -> None:
        noon_offsets = [(24 * day + 12) * 60 for day in days]
        articles = [
            {
                "article_id": n,
                "fetched_at": time_at(minutes=n),
                "raw_title": "T",
                "raw_body": "x",
            }
            for n in noon_offsets
        ]
        fetch_log = [
            response(n + step, "u", status)
            for n in noon_offsets
            for step, status in enumerate((200, 503))
        ]
        rig.deliver(start_query, raw_articles=articles, fetch_log=fetch_log)

    run_batch(0, 1, 2, 3, 4)
    partitions_read = set()
    original_read = DailyHistory.read

    def read_spy(history: DailyHistory, days=None):
        df = original_read(history, days)
        partitions_read.update(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(DailyHistory, "read", read_spy)
    run_batch(0, 4)
    assert partitions_read == {"day=2024-09-23", "day=2024-09-27"}
