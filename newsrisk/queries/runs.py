"""End-to-end link-to-event runs that replay the fetch and call logs instead of calling live sites and the model."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.selectors import BASE_PROFILE, EXTENDED_PROFILE, SelectorProfile
from newsrisk.functions.text import lead_summary
from newsrisk.operators import evaluate as scoring
from newsrisk.operators.classify import classify
from newsrisk.operators.completion import RecordedModel
from newsrisk.operators.fetch import MAX_ATTEMPTS, RecordedCrawl
from newsrisk.operators.groups import latest, skew_safe_join
from newsrisk.plans import evaluated_run
from newsrisk.plans.enrichers import ModelEnricher, OfflineEnricher
from newsrisk.plans.link_run import LinkJob, RunOutput, select_events
from newsrisk.plans.progress import RunProgress, run_in_slices
from newsrisk.plans.stores import EventStore
from newsrisk.plans.work import RunStopped, WorkFolder
from newsrisk.schemas import EVENT_FIELDS, ROW_KEY, RESULT_COLUMNS
from newsrisk.sources.folders import new_scratch_path
from newsrisk.sources.tables import read_table, read_tables
from newsrisk.sources.uploads import LINKS, TRUTH
from newsrisk.sources.workbooks import (
    SHEET_KEY,
    UPLOAD_ORDER,
    unpack_uploads,
    unpacked_file_path,
)


def build_replay_job(
    spark: SparkSession,
    data_dir: str,
    profile: SelectorProfile = EXTENDED_PROFILE,
    used_tries: int = 0,
) -> LinkJob:
    """Build a model-backed job that replays the fetch and call logs in ``data_dir``."""
    crawl = RecordedCrawl(read_table(spark, data_dir, "fetch_log"), skip=used_tries)
    return LinkJob(
        crawl,
        ModelEnricher(RecordedModel(read_table(spark, data_dir, "model_calls"))),
        profile,
    )


def build_offline_job(spark: SparkSession, data_dir: str) -> LinkJob:
    """Build a model-free job from the fetch log and dictionaries in ``data_dir``."""
    return LinkJob(
        RecordedCrawl(read_table(spark, data_dir, "fetch_log")),
        OfflineEnricher.load(spark, data_dir),
    )


def _run_all_links(
    spark: SparkSession, data_dir: str, job: LinkJob, output_path: str | None
) -> RunOutput:
    return job.run(
        read_table(spark, data_dir, "link_rows"),
        output_path or new_scratch_path(spark, "run"),
    )


def _select_results(output: RunOutput) -> DataFrame:
    return output.events().select(*ROW_KEY, *RESULT_COLUMNS)


def _run_all_workbooks(
    spark: SparkSession,
    data_dir: str,
    profile: SelectorProfile,
    output_path: str | None,
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "evaluated-run")
    unpack_uploads(read_table(spark, data_dir, "workbook_files"), scratch_dir)
    job = build_replay_job(spark, data_dir, profile)
    output_path = output_path or f"{scratch_dir}/output"
    evaluation = evaluated_run.run_workbooks(
        spark, job, f"{scratch_dir}/{LINKS}", f"{scratch_dir}/{TRUTH}", output_path
    )
    scores = evaluation.scores.select(*ROW_KEY, "true_category", "score")
    return evaluation.events.select(*ROW_KEY, *RESULT_COLUMNS).join(scores, ROW_KEY)


def evaluated_run_base(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Process uploaded link and ground-truth workbooks into scored result workbooks using the base profile."""
    return _run_all_workbooks(spark, data_dir, BASE_PROFILE, output_path)


def evaluated_run_extended(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Process uploaded link and ground-truth workbooks into scored result workbooks using the extended profile."""
    return _run_all_workbooks(spark, data_dir, EXTENDED_PROFILE, output_path)


def run_named_workbooks(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run each batch's newest uploads, deliver its result as "run N/Final Output.xlsx", and report on each run."""
    uploads = read_table(spark, data_dir, "workbook_files")
    inbox_dir = new_scratch_path(spark, "inbox")
    unpack_uploads(uploads, inbox_dir)
    latest_uploads = latest(uploads.drop("content"), SHEET_KEY, UPLOAD_ORDER)
    path_col = F.concat(F.lit(f"{inbox_dir}/"), unpacked_file_path())
    runs = latest_uploads.groupBy("batch_id").agg(
        *(
            F.max(F.when(F.col("kind") == kind, path_col)).alias(f"{kind}_path")
            for kind in (LINKS, TRUTH)
        ),
        F.format_string("run %s/Final Output.xlsx", "batch_id").alias("result_path"),
    )
    job = build_replay_job(spark, data_dir)
    return evaluated_run.run_named_workbooks(
        runs, job, output_path or new_scratch_path(spark, "runs")
    )


def evaluated_run_offline(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the model-free job over all links and report each batch's category accuracy."""
    output = _run_all_links(
        spark, data_dir, build_offline_job(spark, data_dir), output_path
    )
    return evaluated_run.evaluate(
        output, read_table(spark, data_dir, "category_rows")
    ).batch_accuracy


def links_to_events(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return one event per link that has a complete page and all four model replies."""
    return _select_results(
        _run_all_links(spark, data_dir, build_replay_job(spark, data_dir), output_path)
    )


def links_to_events_offline(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return one event per link that has a complete page, enriched from dictionaries instead of a model."""
    return _select_results(
        _run_all_links(spark, data_dir, build_offline_job(spark, data_dir), output_path)
    )


def track_run_progress(
    spark: SparkSession, data_dir: str, output_path: str | None = None, slices: int = 4
) -> DataFrame:
    """Process all links in slices and return the cumulative link count, usage and accuracy after each slice."""
    links, ground_truth = read_tables(spark, data_dir, "link_rows", "category_rows")
    job = build_replay_job(spark, data_dir)
    output_dir = output_path or new_scratch_path(spark, "run")
    progress = RunProgress(run_in_slices(job, links, output_dir, slices, ground_truth))
    return progress.table.read().drop("model_s", "correct", "finished_at")


def link_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed seconds per event, summed over its fetch attempts and four model calls."""
    events = select_events(
        build_replay_job(spark, data_dir).outcomes(
            read_table(spark, data_dir, "link_rows")
        )
    )
    return events.select(*ROW_KEY, "url", "attempts", "elapsed_s")


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Stop and resume a run after both the fetch and summary stages, then return its events."""
    job = build_replay_job(spark, data_dir)
    links = read_table(spark, data_dir, "link_rows")
    output_path = output_path or new_scratch_path(spark, "run")
    work_path = new_scratch_path(spark, "work")
    for stage in ("pages", "summaries"):
        with suppress(RunStopped):
            job.run(links, output_path, WorkFolder(spark, work_path, stop_after=stage))
    return _select_results(job.run(links, output_path, WorkFolder(spark, work_path)))


def retry_rejected_links(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the job, retry links with failed pages up to three more times, and return each retried link's outcome."""
    output = _run_all_links(
        spark, data_dir, build_replay_job(spark, data_dir), output_path
    )
    retry_outcomes = build_replay_job(
        spark, data_dir, used_tries=MAX_ATTEMPTS
    ).retry_rejects(output)
    recovered_event_cols = (
        F.when(F.col("reject_reason").isNull(), F.col(name)).alias(name)
        for name in EVENT_FIELDS
    )
    return retry_outcomes.select(
        *ROW_KEY,
        "url",
        "first_reason",
        "attempts",
        "reject_reason",
        *recovered_event_cols,
    )


def upsert_event_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Upsert a new run into the archive, keeping the latest event per URL."""
    links = read_table(spark, data_dir, "link_rows")
    events = select_events(build_replay_job(spark, data_dir).outcomes(links))
    output_dir = output_path or new_scratch_path(spark, "event-store")
    store = EventStore(spark, f"{output_dir}/events")
    store.add(read_table(spark, data_dir, "past_events"), "written_at", run=0)
    store.add(
        events.join(links.select(*ROW_KEY, "listed_at"), ROW_KEY), "listed_at", run=1
    )
    return store.read(run=1)


def compare_backends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model and lexicon on the same pages by true category, to show where the model justifies its cost."""
    job = build_replay_job(spark, data_dir)
    links = read_table(spark, data_dir, "link_rows")
    work_folder = WorkFolder(spark)
    articles = job.pages(links, work_folder).filter(F.col("reject_reason").isNull())
    model_predictions = (
        job.enricher.enrich(articles, work_folder)
        .filter(F.col("reject_reason").isNull())
        .select("url", "category")
    )
    summaries = articles.select("url", lead_summary("body").alias("summary"))
    offline_predictions = classify(
        summaries, ["url"], read_table(spark, data_dir, "lexicon")
    )
    predictions = model_predictions.join(
        offline_predictions.select("url", F.col("category").alias("offline_category")),
        "url",
    )
    events = skew_safe_join(links, predictions, ["url"], ROW_KEY, how="inner")
    return scoring.compare_backends(
        events, read_table(spark, data_dir, "category_rows")
    )
