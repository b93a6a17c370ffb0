"""Sliced runs and progress tracking, using fake sites and a fake model."""

from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest

from newsrisk.cli import main
from newsrisk.operators.completion import HostedModel
from newsrisk.operators.live_crawl import LiveCrawl
from newsrisk.plans.enrichers import Enricher, ModelEnricher
from newsrisk.plans.link_run import LinkJob, RunOutput
from newsrisk.plans.progress import RunProgress, run_in_slices
from newsrisk.plans.work import WorkFolder
from newsrisk.schemas import CATEGORY_ROWS_SCHEMA, LINKS_SCHEMA
from tests.helpers import time_at, make_df, collect_tuples
from tests.made_up import calls_for, page, response
from tests.odd_tables import write_tables
from tests.stand_ins import EchoModel, FakeSites


@dataclass
class ProgressObserver:
    """Enricher wrapper that reads the stored progress without Spark during each slice and interrupts the second."""

    enricher: Enricher
    progress: RunProgress
    seen: list = field(default_factory=list)

    def enrich(self, articles, work):
        progress_rows = [
            row
            for path in self.progress.table.versions.current()
            for row in pq.read_table(path).to_pylist()
        ]
        self.seen.append(
            [(row["links_done"], row["links_total"]) for row in progress_rows]
        )
        if len(self.seen) == 2:
            raise KeyboardInterrupt
        return self.enricher.enrich(articles, work)


def test_progress_is_readable_mid_run_and_restart_skips_completed_work(
    spark, notes, tmp_path
):
    scripted_responses = {
        "a": [(200, page("A", "one"))],
        "b": [(404, "")],
        "c": [(200, page("C", "two"))],
    }
    links_df = make_df(
        spark,
        LINKS_SCHEMA,
        [(2, 0, "a"), (1, 9, "b"), (1, 3, "a"), (2, 1, "c"), (3, 0, None)],
    )
    truth_df = make_df(
        spark,
        CATEGORY_ROWS_SCHEMA,
        [(1, 3, "trade"), (1, 9, "Trade"), (2, 0, "Labour"), (2, 1, "Labour")],
    )
    output = RunOutput(spark, str(tmp_path / "output"))
    work = WorkFolder(spark, str(tmp_path / "work"))
    observer = ProgressObserver(
        ModelEnricher(HostedModel(EchoModel(notes), tasks=1)), RunProgress(output)
    )
    job = LinkJob(LiveCrawl(FakeSites(notes, scripted_responses), tasks=1), observer)
    with pytest.raises(KeyboardInterrupt):
        run_in_slices(job, links_df, output.path, 3, truth_df, work)
    assert collect_tuples(output.links.read(), "row_idx", "reject_reason") == [
        (3, None),
        (9, "bad_status"),
    ]

    run_in_slices(job, links_df, output.path, 3, truth_df, work)
    assert observer.seen == [[], [(2, 5)], [(2, 5)], [(2, 5), (4, 5)]]
    progress_rows = collect_tuples(
        RunProgress(output).table.read(),
        "links_done",
        "events",
        "attempts",
        "scored",
        "accuracy_pct",
    )
    assert progress_rows == [
        (2, 1, 4, 1, 100),
        (4, 3, 6, 3, 33.33),
        (5, 3, 6, 3, 33.33),
    ]
    assert notes.of("get") == [("a",), ("b",), ("b",), ("b",), ("c",)]
    assert output.links.read().count() == 5


def test_cli_sliced_run_with_misaligned_ground_truth(spark, tmp_path, capsys):
    categories = ["Trade", "Labour", "Transport"]
    tables = {
        "fetch_log": [
            response(n, name, html=page("Title", name))
            for n, name in enumerate(categories)
        ],
        "model_calls": [
            call
            for n, name in enumerate(categories)
            for call in calls_for(10 * n, name, name)
        ],
        "link_rows": [(1, n, name, time_at()) for n, name in enumerate(categories * 4)],
        "category_rows": [
            (1, n, name)
            for n, name in enumerate([*categories, "Others", *categories * 3])
        ],
    }
    input_dir = write_tables(tmp_path, tables)
    output = RunOutput(spark, str(tmp_path / "output"))
    table_by_flag = dict(
        zip(("--fetch-log", "--model-calls", "--links", "--truth"), tables)
    )
    command = [
        "run-table",
        "--output",
        output.path,
        *(f"{flag}={input_dir}/{name}.parquet" for flag, name in table_by_flag.items()),
    ]
    assert (
        main(
            [
                *command,
                "--slices",
                "2",
                "--realign-truth",
                "--max-input-words",
                "9",
                "--main-event",
                input_dir,
            ]
        )
        == 0
    )
    assert "12 scored, category accuracy 100.00%" in capsys.readouterr().out
    assert collect_tuples(
        output.table("truth_slips").read(), "skipped", "truth_idx"
    ) == [("truth", 3)]
    assert main(["progress", "--output", output.path]) == 0
    assert (
        "slice 2: 12 of 12 links done, 12 events, 0 rejected, 24 s"
        in capsys.readouterr().out
    )

    assert main([*command, "--slices", "1"]) == 0
    assert "12 scored, category accuracy 25.00%" in capsys.readouterr().out
    assert collect_tuples(
        RunProgress(output).table.read(), "slice_no", "links_done"
    ) == [(1, 12)]
