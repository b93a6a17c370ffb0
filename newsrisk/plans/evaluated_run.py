"""Run jobs, score them against hand-labeled categories and export the results as workbooks."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.operators.evaluate import (
    batch_accuracy,
    compute_overall_accuracy,
    score_events,
)
from newsrisk.operators.fetch import run_metrics
from newsrisk.operators.truth_alignment import TruthAlignment
from newsrisk.plans.link_run import LinkJob, RunOutput
from newsrisk.plans.progress import run_in_slices
from newsrisk.plans.work import WorkFolder
from newsrisk.schemas import (
    CATEGORY_ROWS_SCHEMA,
    NAMED_RUNS_SCHEMA,
    ROW_KEY,
    SchemaError,
    require_schema,
)
from newsrisk.sources import workbooks
from newsrisk.sources.result_workbooks import (
    publish_workbooks,
    read_export,
    write_workbooks,
)
from newsrisk.sources.tables import run_writes_concurrently
from newsrisk.sources.uploads import LINKS, TRUTH
from newsrisk.sources.workbook_source import scan_sheets


class Evaluation(NamedTuple):
    """A run's events and evaluation reports. Each report is also a table of the same name in the output folder."""

    events: DataFrame
    scores: DataFrame
    accuracy: DataFrame
    batch_accuracy: DataFrame
    metrics: DataFrame


@dataclass(frozen=True)
class RunOptions:
    """Run settings. ``slices`` is the number of progress updates; see ``evaluate`` for ``realign_truth``."""

    slices: int | None = None
    realign_truth: bool = False


def evaluate(output: RunOutput, truth: DataFrame, realign: bool = False) -> Evaluation:
    """Write a run's reports: per-event score and duration, overall and per-batch accuracy, and metrics per outcome.

    If ``realign`` is set, sheets with inserted or deleted rows are realigned first, and the gaps are written to the
    ``truth_slips`` table. ``truth`` is saved in the output folder so that events added by a retry can be scored.
    """
    truth = require_schema(truth, CATEGORY_ROWS_SCHEMA, "truth")
    write_truth = partial(
        output.table("truth").replace, truth.withColumn("realign", F.lit(realign))
    )
    return run_writes_concurrently(
        output.spark, partial(_write_reports, output, truth, realign), write_truth
    )[0]


def refresh_reports(output: RunOutput) -> Evaluation | None:
    """Regenerate a run's existing workbooks and reports, if any, after a retry."""
    if output.table("targets").exists():
        write_workbooks(output.events(), output.table("targets").read(), output.path)
    if not output.table("truth").exists():
        return None
    truth = output.table("truth").read()
    return _write_reports(output, truth, realign=not truth.filter("realign").isEmpty())


def run_table(
    job: LinkJob,
    links: DataFrame,
    truth: DataFrame,
    output_path: str,
    work: WorkFolder | None = None,
    options: RunOptions = RunOptions(),
) -> Evaluation:
    """Run ``job`` on a table of links and ``evaluate`` it, without reading or writing workbooks."""
    return evaluate(
        _run_job(job, links, truth, output_path, work, options),
        truth,
        options.realign_truth,
    )


def run_workbooks(
    spark: SparkSession,
    job: LinkJob,
    links_path: str,
    truth_path: str | None,
    output_path: str,
    work: WorkFolder | None = None,
    options: RunOptions = RunOptions(),
) -> Evaluation:
    """Run ``job`` on folders of link and truth workbooks, matched by file name, then score and export the results.

    In addition to the tables from ``LinkJob.run`` and ``evaluate``, the output folder contains ``workbooks`` (one
    file per batch), ``inputs`` (the status of every input file) and ``quarantine`` (unusable files). Quarantined
    files do not block other batches. Nothing is scored without a ``truth_path``.
    """
    work = work or WorkFolder(spark)

    def scan_inputs() -> DataFrame:
        links = scan_sheets(spark, links_path, LINKS)
        return (
            links.union(scan_sheets(spark, truth_path, TRUTH)) if truth_path else links
        )

    sheets = work.keep("sheets", scan_inputs)
    workbook_name = F.coalesce(
        F.nullif("batch_name", F.lit("")), F.concat(F.lit("batch="), "batch_id")
    )
    path = F.format_string("workbooks/%s.xlsx", workbook_name).alias("path")
    targets = workbooks.get_runnable_batches(sheets).select("batch_id", path)
    return _run_sheets(job, sheets, targets, output_path, work, options)


def run_named_workbooks(
    runs: DataFrame,
    job: LinkJob,
    output_path: str,
    work: WorkFolder | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Like ``run_workbooks``, but driven by a manifest of links, truth and result paths for each ``batch_id``.

    Files are matched only by the manifest, and a relative ``result_path`` resolves against the output folder. Writes
    and returns the ``runs`` table, with one row per run: its link count, the number of events read back from its
    workbook, and their accuracy. A run without a usable link workbook writes nothing and has a null ``result_path``.
    """
    spark, runs = runs.sparkSession, require_schema(runs, NAMED_RUNS_SCHEMA, "runs")
    if (
        len(
            set(
                runs.agg(
                    F.count("*"),
                    F.count_distinct("batch_id"),
                    F.count_distinct("result_path"),
                ).first()
            )
        )
        > 1
    ):
        raise SchemaError("runs: each needs a batch_id and a result_path of its own")
    work = work or WorkFolder(spark)
    sheets = work.keep("sheets", lambda: workbooks.read_named_sheets(runs))
    runnable = runs.join(
        workbooks.get_runnable_batches(sheets), "batch_id", "left_semi"
    ).select("batch_id", "result_path")
    evaluation = _run_sheets(
        job, sheets, runnable.toDF("batch_id", "path"), output_path, work, options
    )

    exported_counts = (
        read_export(spark, output_path)
        .groupBy("batch_id")
        .agg(F.count("*").alias("events"))
    )
    report = (
        runs.select("batch_id")
        .join(runnable, "batch_id", "left")
        .join(evaluation.batch_accuracy.drop("events"), "batch_id", "left")
        .join(exported_counts, "batch_id", "left")
        .select("batch_id", "result_path", "links", "events", "scored", "accuracy_pct")
    )
    return RunOutput(spark, output_path).table("runs").replace(report.fillna(0))


def publish_run(output: RunOutput, destination: str, min_rows: int = 0) -> str:
    """Publish a completed run's events as a standalone set of workbooks and return its folder.

    Workbooks keep their names, unless the caller specified their paths, in which case they are numbered.
    """
    has_names = output.table("targets").exists() and not output.table("runs").exists()
    targets = output.table("targets").read() if has_names else None
    return publish_workbooks(output.events(), destination, targets, min_rows=min_rows)


def _run_job(
    job: LinkJob,
    links: DataFrame,
    truth: DataFrame,
    output_path: str,
    work: WorkFolder | None,
    options: RunOptions,
) -> RunOutput:
    if options.slices is None:
        return job.run(links, output_path, work)
    return run_in_slices(job, links, output_path, options.slices, truth, work)


def _run_sheets(
    job: LinkJob,
    sheets: DataFrame,
    targets: DataFrame,
    output_path: str,
    work: WorkFolder,
    options: RunOptions,
) -> Evaluation:
    truth = workbooks.select_sheet_column(sheets, TRUTH, "true_category")
    output = _run_job(
        job,
        workbooks.select_sheet_column(sheets, LINKS, "url"),
        truth,
        output_path,
        work,
        options,
    )

    def write_input_status() -> None:
        inputs = output.table("inputs").replace(workbooks.get_file_states(sheets))
        output.table("quarantine").replace(workbooks.filter_unusable_files(inputs))

    def export_results() -> None:
        write_workbooks(
            output.events(), output.table("targets").replace(targets), output_path
        )

    *_, evaluation = run_writes_concurrently(
        output.spark,
        lambda: work.once("inputs", write_input_status),
        lambda: work.once("workbooks", export_results),
        lambda: evaluate(output, truth, options.realign_truth),
    )
    return evaluation


def _write_reports(output: RunOutput, truth: DataFrame, realign: bool) -> Evaluation:
    events = output.events()
    rejects = output.rejects()
    if realign:
        alignment = TruthAlignment(events, truth)
        output.table("truth_slips").replace(alignment.skips())
        truth = alignment.labels()
    scores = output.table("scores").replace(
        score_events(events, truth).select(
            *ROW_KEY, "category", "true_category", "score", "alias_score", "elapsed_s"
        )
    )
    reports = {
        "accuracy": compute_overall_accuracy(scores),
        "batch_accuracy": batch_accuracy(scores, rejects),
        "metrics": run_metrics(events.unionByName(rejects, allowMissingColumns=True)),
    }
    writes = (partial(output.table(name).replace, df) for name, df in reports.items())
    return Evaluation(events, scores, *run_writes_concurrently(output.spark, *writes))
