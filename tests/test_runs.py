"""End-to-end runs: outputs, idempotency and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest

from newsrisk.cli import main
from newsrisk.operators.completion import HostedModel
from newsrisk.operators.live_crawl import LiveCrawl
from newsrisk.plans.enrichers import ModelEnricher
from newsrisk.plans.link_run import LinkJob, RunOutput
from newsrisk.plans.work import RunStopped, WorkFolder
from newsrisk.queries.runs import build_replay_job
from newsrisk.schemas import (
    LINKS_SCHEMA,
    RESULT_COLUMNS,
    SITE_RULES_SCHEMA,
    SchemaError,
)
from newsrisk.sources.result_workbooks import read_export
from newsrisk.sources.tables import VersionedTable
from tests.brute_force import sheets
from tests.brute_force.text import NO_REASON
from tests.helpers import time_at, make_df, sha256, collect_tuples
from tests.made_up import calls_for, page, response, workbook
from tests.odd_tables import write_tables
from tests.stand_ins import EchoModel, FakeSites

SCRIPTED_RESPONSES = {
    "good": [(200, page("Port shut (Reuters)", "Ships wait."))],
    "same text": [(200, page("Other title", "Ships wait."))],
    "no body": [(200, page("Title"))],
    "no reply": [(200, page("Title", "refused"))],
}
REDESIGNED_PAGE = "<h1>D</h1><section>one</section>"
RULES = [(1, "a.example", "body", 1, "section", [])]


def make_live_job(notes) -> LinkJob:
    return LinkJob(
        LiveCrawl(FakeSites(notes, SCRIPTED_RESPONSES)),
        ModelEnricher(HostedModel(EchoModel(notes), pause=notes.pause)),
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.fixture
def recorded(tmp_path) -> str:
    """Write logs where "late" succeeds on its fourth attempt, "gone" always fails and "mute" has no model responses."""
    fetch_log = [
        response(1, "good", html=page("A", "one")),
        response(2, "mute", html=page("B", "two")),
    ]
    fetch_log += [response(3, "once", 404)]
    fetch_log += [response(10 + n, "late", 503) for n in range(3)] + [
        response(13, "late", html=page("C", "three"))
    ]
    fetch_log += [
        response(20 + n, "gone", status)
        for n, status in enumerate((404, 404, 404, None))
    ]
    model_calls = calls_for(0, "one") + calls_for(10, "three", "Labour")
    lexicon = [("two", "category", "Trade", 1), ("wheat", "chain", "Food", 1)]
    fetch_log += [response(30, "redesigned", html=REDESIGNED_PAGE)]
    brief_calls = [
        (
            1,
            "Food",
            sha256("A\nIn short: one\nGermany\nTrade"),
            time_at(),
            None,
            [{"text": " Mills wait."}],
        )
    ]
    tables = {
        "fetch_log": fetch_log,
        "model_calls": model_calls,
        "lexicon": lexicon,
        "site_rules": RULES,
        "brief_calls": brief_calls,
    }
    return write_tables(tmp_path, tables)


def read_titles(path: Path) -> list[str]:
    return sheets.column(path.read_bytes(), "title")[1]


def build_replay_args(replay_dir: str, output_path: Path) -> list[str]:
    log_args = [
        "--fetch-log",
        f"{replay_dir}/fetch_log.parquet",
        "--model-calls",
        f"{replay_dir}/model_calls.parquet",
    ]
    return [*log_args, "--output", str(output_path)]


def test_resumed_run_does_not_repeat_requests(spark, notes, tmp_path):
    links_df = make_df(
        spark,
        LINKS_SCHEMA,
        [(1, n, url) for n, url in enumerate([*SCRIPTED_RESPONSES, "good", None])],
    )
    job = make_live_job(notes)
    output_path = str(tmp_path / "output")
    work_path = str(tmp_path / "work")
    for stage in ("pages", "summaries", "enriched"):
        with pytest.raises(RunStopped):
            job.run(
                links_df, output_path, WorkFolder(spark, work_path, stop_after=stage)
            )
        assert not RunOutput(spark, output_path).links.exists()
    output = job.run(links_df, output_path, WorkFolder(spark, work_path))

    expected_enrichment = (
        "In short: Ships wait.",
        "Germany",
        "Trade",
        "Logistics",
        NO_REASON,
    )
    assert collect_tuples(output.events(), "row_idx", *RESULT_COLUMNS) == [
        (0, "good", "Port shut", *expected_enrichment),
        (1, "same text", "Other title", *expected_enrichment),
        (4, "good", "Port shut", *expected_enrichment),
    ]
    rejects = collect_tuples(output.rejects(), "row_idx", "reject_reason")
    assert rejects == [(2, "no_body"), (3, "model_error"), (5, "fetch_error")]
    assert [url for (url,) in notes.of("get")] == [
        "good",
        *["no body"] * 3,
        "no reply",
        "same text",
    ]
    completed_tasks = [task for task, text in notes.of("ask") if text != "refused"]
    assert completed_tasks == ["category", "impact", "location", "summary"]

    mtimes_before = get_file_mtimes(tmp_path)
    job.run(links_df, output_path, WorkFolder(spark, work_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_worker_failure_repeats_requests_without_losing_rows(spark, notes, tmp_path):
    links_df = make_df(
        spark, LINKS_SCHEMA, [(1, n, url) for n, url in enumerate(SCRIPTED_RESPONSES)]
    )
    job = replace(
        make_live_job(notes),
        crawl=LiveCrawl(
            FakeSites(notes, SCRIPTED_RESPONSES, kills_first_worker="good"), tasks=1
        ),
    )
    output = job.run(links_df, str(tmp_path / "output"))
    assert notes.of("get").count(("good",)) == 2
    assert collect_tuples(output.events(), "row_idx", "attempts") == [(0, 1), (1, 1)]
    assert collect_tuples(output.rejects(), "row_idx") == [(2,), (3,)]


def test_live_run_does_not_retry_when_site_rule_matches(spark, notes):
    urls = ["https://a.example/1", "https://b.example/1"]
    crawl = LiveCrawl(FakeSites(notes, dict.fromkeys(urls, [(200, REDESIGNED_PAGE)])))
    job = replace(
        make_live_job(notes),
        crawl=crawl,
        site_rules=make_df(spark, SITE_RULES_SCHEMA, RULES),
    )
    pages_df = job.pages(
        make_df(spark, "url string", [(url,) for url in urls]), WorkFolder(spark)
    )
    assert collect_tuples(pages_df, "attempts", "body", "reject_reason") == [
        (1, "one", None),
        (3, None, "no_body"),
    ]
    assert len(notes.of("get")) == 4


def test_input_schema_is_validated_before_processing(spark, notes, tmp_path):
    with pytest.raises(SchemaError, match="row_idx"):
        make_live_job(notes).run(
            make_df(spark, "batch_id long, url string", [(1, "good")]),
            str(tmp_path / "output"),
        )
    assert not get_file_mtimes(tmp_path)


def test_retry_moves_recovered_links_to_events_idempotently(spark, recorded, tmp_path):
    links_df = make_df(
        spark,
        LINKS_SCHEMA,
        [(1, n, url) for n, url in enumerate(["late", "good", "mute", "gone", "once"])],
    )
    initial_work = WorkFolder(spark, str(tmp_path / "work"))
    output = build_replay_job(spark, recorded).run(
        links_df, str(tmp_path / "output"), initial_work
    )
    for work in (initial_work, initial_work, WorkFolder(spark)):
        build_replay_job(spark, recorded, used_tries=3).retry_rejects(output, work)
        assert collect_tuples(output.events(), "row_idx", "category") == [
            (0, "Labour"),
            (1, "Trade"),
        ]
        (version_dir,) = output.links.versions.current()
        assert collect_tuples(
            spark.read.parquet(f"{version_dir}/part=events"), "attempts", "elapsed_s"
        ) == [(1, 2.0), (4, 5.0)]
        rejects = collect_tuples(
            spark.read.parquet(f"{version_dir}/part=rejects"),
            "row_idx",
            "reject_reason",
            "attempts",
        )
        assert rejects == [
            (2, "model_error", 1),
            (3, "fetch_error", 4),
            (4, "bad_status", 1),
        ]


def test_cli_run(spark, recorded, tmp_path, capsys):
    links_workbook = workbook(
        "Links", "gone", "good", None, "good", "good", "mute", "good"
    )
    truth_workbook = workbook(
        "Category", "Labour", "TRADE", "Trade", "Others", "Labour", "Trade"
    )
    (tmp_path / "links").mkdir()
    (tmp_path / "links" / "news.xlsx").write_bytes(links_workbook)
    (tmp_path / "links" / "links 2.xlsx").write_bytes(b"made up, and not a workbook")
    (tmp_path / "truth news.xlsx").write_bytes(truth_workbook)
    output = RunOutput(spark, str(tmp_path / "output"))
    command = [
        "run",
        "--links",
        f"{tmp_path}/links",
        "--truth",
        f"{tmp_path}/truth news.xlsx",
        "--output",
        output.path,
    ]
    command += ["--fetch-log", f"{recorded}/fetch_log.parquet"]

    assert main([*command, "--model-calls", f"{recorded}/model_calls.parquet"]) == 0
    assert "4 events, 3 scored, category accuracy 33.33%" in capsys.readouterr().out
    scores = collect_tuples(
        output.table("scores").read(), "row_idx", "score", "elapsed_s"
    )
    assert scores == [(1, 100, 2.0), (3, 0, 2.0), (4, 0, 2.0), (6, None, 2.0)]
    assert collect_tuples(output.table("quarantine").read(), "batch_id", "state") == [
        (2, "unreadable")
    ]

    assert main([*command, "--dictionaries", recorded, "--profile", "base"]) == 0
    exported_rows = collect_tuples(
        read_export(spark, output.path), "position", "content", "category"
    )
    assert exported_rows == [
        (n, "two", "Trade") if n == 3 else (n, "one", "Others") for n in range(5)
    ]
    assert [path.name for path in Path(output.path).rglob("*.xlsx")] == ["news.xlsx"]

    assert main(["publish", "--output", output.path, "--to", f"{tmp_path}/desk"]) == 0
    (published_path,) = Path(
        capsys.readouterr().out.split("Published: file:")[1].strip()
    ).rglob("*.xlsx")
    assert (published_path.name, read_titles(published_path)) == (
        "news.xlsx",
        ["A", "A", "A", "B", "A"],
    )


def test_named_result_workbook_stays_complete_after_retry_and_supports_briefs(
    spark, recorded, tmp_path, capsys
):
    (tmp_path / "week 1.xlsx").write_bytes(workbook("Links", "late", "good"))
    (tmp_path / "my labels 2.xlsx").write_bytes(workbook("Category", "Trade", "Trade"))
    job_args = build_replay_args(recorded, tmp_path / "output")
    result_path = tmp_path / "desk" / "Final Output.xlsx"
    file_args = [
        "--links",
        f"{tmp_path}/week 1.xlsx",
        "--truth",
        f"{tmp_path}/my labels 2.xlsx",
        "--result",
        str(result_path),
    ]
    assert main(["run", *job_args, *file_args]) == 0
    assert "1 scored, category accuracy 100.00%" in capsys.readouterr().out
    assert read_titles(result_path) == ["A"]

    assert main(["retry", *job_args, "--used-tries", "3"]) == 0
    assert "2 scored, category accuracy 50.00%" in capsys.readouterr().out
    assert read_titles(result_path) == ["C", "A"]

    command = [
        "briefs",
        *job_args[-2:],
        "--brief-calls",
        f"{recorded}/brief_calls.parquet",
    ]
    command += ["--lexicon", f"{recorded}/lexicon.parquet", "--workbook"]
    assert main([*command, str(result_path), f"{tmp_path}/briefs.xlsx"]) == 0
    assert sheets.column((tmp_path / "briefs.xlsx").read_bytes(), "brief") == (
        "ok",
        [None, "Mills wait."],
    )
    assert main([*command, f"{tmp_path}/week 1.xlsx", f"{tmp_path}/none.xlsx"]) == 0
    assert "1 input workbooks could not be used" in capsys.readouterr().out
    assert not (tmp_path / "none.xlsx").exists()


def test_cli_run_list_with_site_rules(spark, recorded, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook("Links", "redesigned"))
    csv_lines = [
        "batch_id,links_path,truth_path,result_path",
        f"1,{tmp_path}/a.xlsx,,one.xlsx",
        "2,absent.xlsx,,two.xlsx",
    ]
    (tmp_path / "runs.csv").write_text("\n".join(csv_lines))
    command = [
        "run-list",
        *build_replay_args(recorded, tmp_path / "output"),
        "--runs",
        f"{tmp_path}/runs.csv",
    ]
    assert main([*command, "--site-rules", f"{recorded}/site_rules.parquet"]) == 0
    assert read_titles(tmp_path / "output" / "one.xlsx") == ["D"]
    report = collect_tuples(VersionedTable(spark, f"{tmp_path}/output/runs").read())
    assert report == [(1, "one.xlsx", 1, 1, 0, 0.0), (2, None, 0, 0, 0, 0.0)]
    assert collect_tuples(
        VersionedTable(spark, f"{tmp_path}/output/quarantine").read(),
        "batch_id",
        "state",
    ) == [(2, "missing")]

    (tmp_path / "runs.csv").write_text(
        "\n".join(csv_lines).replace("two.xlsx", "one.xlsx")
    )
    assert main(command) == 1


def test_cli_run_table_retry_and_briefs(spark, recorded, tmp_path, capsys, caplog):
    make_df(spark, LINKS_SCHEMA, [(1, 0, "late"), (1, 1, "gone")]).write.parquet(
        f"{tmp_path}/links"
    )
    common_args = [
        "--output",
        f"{tmp_path}/output",
        "--model-calls",
        f"{recorded}/model_calls.parquet",
    ]
    job_args = [*common_args, "--fetch-log", f"{recorded}/fetch_log.parquet"]
    steps = {
        "0 events, 0 scored": ["run-table", *job_args, "--links", f"{tmp_path}/links"],
        "1 of 2 links recovered": ["retry", *job_args, "--used-tries", "3"],
        "0 of 1 briefs written": [
            "briefs",
            *common_args,
            "--lexicon",
            f"{recorded}/lexicon.parquet",
        ],
    }
    for expected_message, command in steps.items():
        assert main(command) == 0
        assert expected_message in capsys.readouterr().out
    assert "pages: 2 rows" in caplog.text


def test_cli_queries(spark, recorded, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "host_fetch_health: Per site" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "host_fetch_health",
                "--data",
                recorded,
                "--output",
                str(tmp_path / "health"),
            ]
        )
        == 0
    )
    assert main(["where", str(tmp_path / "health")]) == 0
    assert collect_tuples(
        spark.read.parquet(capsys.readouterr().out.strip()), "urls", "first_try", "lost"
    ) == [(6, 3, 3)]


def test_cli_query_preserves_all_output_files(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "write_result_workbooks",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    batches = collect_tuples(
        VersionedTable(spark, f"{tmp_path}/result").read().select("batch_id").distinct()
    )
    assert {path.name for path in tmp_path.glob("*.xlsx")} == {
        f"batch={batch_id}.xlsx" for (batch_id,) in batches
    }


def test_cli_reports_schema_mismatch(spark, recorded, tmp_path, capsys):
    wrong_table_path = f"{recorded}/lexicon.parquet"
    assert (
        main(
            [
                "retry",
                "--output",
                str(tmp_path),
                "--fetch-log",
                wrong_table_path,
                "--dictionaries",
                recorded,
            ]
        )
        == 1
    )
    assert "fetch_id should be bigint but is missing" in capsys.readouterr().err
