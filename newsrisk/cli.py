"""Turn news links into classified supply-chain events."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from newsrisk import schemas
from newsrisk.functions.selectors import PROFILES
from newsrisk.functions.urls import url_host
from newsrisk.operators.completion import (
    HostedModel,
    Model,
    RecordedModel,
    CachedModel,
    reply_store,
)
from newsrisk.operators.extract import is_http_ok
from newsrisk.operators.fetch import (
    MODEL_ERROR,
    PAGE_FAILURES,
    Crawl,
    RecordedCrawl,
    get_distinct_urls,
)
from newsrisk.operators.host_turns import LiveResponses
from newsrisk.operators.live_crawl import LiveCrawl
from newsrisk.operators.rule_learning import learn_rules
from newsrisk.plans.briefs import (
    write_brief_workbooks,
    build_recorded_brief_model,
    get_supply_chains,
    write_briefs,
)
from newsrisk.plans.enrichers import (
    Enricher,
    MainEventEnricher,
    ModelEnricher,
    OfflineEnricher,
)
from newsrisk.plans.evaluated_run import (
    RunOptions,
    publish_run,
    refresh_reports,
    run_named_workbooks,
    run_table,
    run_workbooks,
)
from newsrisk.plans.fetch_queue import FetchQueue
from newsrisk.plans.link_run import LinkJob, RunOutput
from newsrisk.plans.progress import RunProgress
from newsrisk.plans.work import RunStopped, WorkFolder
from newsrisk.queries.catalog import discover_queries
from newsrisk.session import build_session
from newsrisk.sources.clients import MODEL_KEY_ENV_VAR, HttpModelClient
from newsrisk.sources.folders import Folder
from newsrisk.sources.link_files import read_link_files
from newsrisk.sources.result_workbooks import manifest_table
from newsrisk.sources.tables import VersionedTable, read_parquet, read_tables


def _build_crawler(spark: SparkSession, options: argparse.Namespace) -> Crawl:
    if options.fetch_log:
        return RecordedCrawl(
            read_parquet(spark, options.fetch_log, schemas.FETCH_LOG_SCHEMA),
            options.used_tries,
        )
    if options.queue:
        return RecordedCrawl(FetchQueue(spark, options.queue).fetch_log())
    return LiveCrawl(
        lanes_per_host=options.lanes_per_host,
        log_path=f"{options.output}/fetch_log.parquet",
    )


def _model(spark: SparkSession, options: argparse.Namespace) -> Model:
    if options.model_calls:
        model = RecordedModel(
            read_parquet(spark, options.model_calls, schemas.MODEL_CALLS_SCHEMA)
        )
    elif options.brief_calls:
        model = build_recorded_brief_model(
            read_parquet(spark, options.brief_calls, schemas.BRIEF_CALLS_SCHEMA)
        )
    else:
        model = HostedModel(
            partial(HttpModelClient, *options.model),
            requests_per_second=options.requests_per_second,
            log_path=f"{options.output}/model_calls.parquet",
        )
    return (
        CachedModel(model, reply_store(spark, options.reply_store))
        if options.reply_store
        else model
    )


def _build_enricher(spark: SparkSession, options: argparse.Namespace) -> Enricher:
    if options.dictionaries:
        enricher = OfflineEnricher.load(spark, options.dictionaries)
    else:
        enricher = ModelEnricher(
            _model(spark, options), max_input_words=options.max_input_words
        )
    if options.main_event:
        return MainEventEnricher(
            enricher,
            *read_tables(spark, options.main_event, "lexicon", "impact_priors"),
        )
    return enricher


def _build_link_job(spark: SparkSession, options: argparse.Namespace) -> LinkJob:
    profile = PROFILES[options.profile]._replace(
        close_paragraphs=options.close_paragraphs
    )
    site_rules = (
        read_parquet(spark, options.site_rules, schemas.SITE_RULES_SCHEMA)
        if options.site_rules
        else None
    )
    return LinkJob(
        _build_crawler(spark, options),
        _build_enricher(spark, options),
        profile,
        site_rules=site_rules,
    )


def _build_work_folder(spark: SparkSession, options: argparse.Namespace) -> WorkFolder:
    work = WorkFolder(spark, options.work, options.stop_after)
    print("Work folder:", work.path)
    return work


def _build_run_options(options: argparse.Namespace) -> RunOptions:
    return RunOptions(options.slices, options.realign_truth)


def _print_accuracy(output: RunOutput) -> None:
    totals = output.table("accuracy").read().first()
    print(
        f"{totals.events} events, {totals.scored} scored, category accuracy {totals.accuracy_pct:.2f}%"
    )


def _print_file_summary(output: RunOutput) -> None:
    counts = dict(
        manifest_table(output.spark, output.path)
        .read()
        .groupBy("current")
        .count()
        .collect()
    )
    print(
        f"{counts.get(True, 0)} workbooks written and {counts.get(False, 0)} left from earlier runs: see manifest"
    )
    if quarantined_count := output.table("quarantine").read().count():
        print(f"{quarantined_count} input workbooks could not be used: see quarantine")


def _is_workbook(path: str | None) -> bool:
    return path is None or path.lower().endswith(".xlsx")


def _cmd_run(options: argparse.Namespace) -> None:
    """Process link and ground-truth workbooks and write scored result workbooks."""
    spark = build_session()
    job = _build_link_job(spark, options)
    work = _build_work_folder(spark, options)
    output = RunOutput(spark, options.output)
    if _is_workbook(options.links) and _is_workbook(options.truth):
        result_path = (
            Folder(spark, options.result).absolute()
            if options.result
            else "workbooks/result.xlsx"
        )
        runs = spark.createDataFrame(
            [(0, options.links, options.truth, result_path)], schemas.NAMED_RUNS_SCHEMA
        )
        run_named_workbooks(runs, job, output.path, work, _build_run_options(options))
    elif options.result:
        raise schemas.SchemaError(
            "--result names one workbook, so --links and --truth must be single workbooks"
        )
    else:
        run_workbooks(
            spark,
            job,
            options.links,
            options.truth,
            output.path,
            work,
            _build_run_options(options),
        )
    _print_accuracy(output)
    _print_file_summary(output)


def _cmd_run_list(options: argparse.Namespace) -> None:
    """Like run, but read each batch's link, ground-truth and result workbook paths from a CSV file."""
    spark = build_session()
    runs = spark.read.csv(
        options.runs,
        schemas.NAMED_RUNS_SCHEMA,
        header=True,
        enforceSchema=False,
        escape='"',
    )
    output = RunOutput(spark, options.output)
    run_named_workbooks(
        runs,
        _build_link_job(spark, options),
        output.path,
        _build_work_folder(spark, options),
        _build_run_options(options),
    )
    _print_accuracy(output)
    _print_file_summary(output)


def _cmd_run_table(options: argparse.Namespace) -> None:
    """Process a table of links into a table of events, for inputs too large for workbooks."""
    spark = build_session()
    links = (
        read_link_files(spark, options.links)
        if options.csv
        else read_parquet(spark, options.links, schemas.LINKS_SCHEMA)
    )
    empty_truth = spark.createDataFrame([], schemas.CATEGORY_ROWS_SCHEMA)
    truth = (
        read_parquet(spark, options.truth, schemas.CATEGORY_ROWS_SCHEMA)
        if options.truth
        else empty_truth
    )
    run_table(
        _build_link_job(spark, options),
        links,
        truth,
        options.output,
        _build_work_folder(spark, options),
        _build_run_options(options),
    )
    _print_accuracy(RunOutput(spark, options.output))


def _cmd_progress(options: argparse.Namespace) -> None:
    """Show the progress of a sliced or streaming run, even while it is running."""
    print(RunProgress(RunOutput(build_session(), options.output)).describe())


def _cmd_fetch(options: argparse.Namespace) -> None:
    """Enqueue links and fetch those that are due, backing off from failing sites. Rerun until none are waiting."""
    spark = build_session()
    queue = FetchQueue(spark, options.queue)
    if options.links:
        urls = get_distinct_urls(
            read_parquet(spark, options.links, schemas.LINKS_SCHEMA)
        )
        queue.add(
            urls.withColumns({"host": url_host("url"), "due_at": F.current_timestamp()})
        )
    queue.work_off(LiveResponses())
    print(
        f"{queue.waiting().count()} URLs waiting, {queue.given_up.read().count()} given up"
    )


def _cmd_learn_rules(options: argparse.Namespace) -> None:
    """Learn selector rules for sites in a fetch log that the standard rules cannot parse."""
    spark = build_session()
    table = VersionedTable(spark, options.output)
    fetch_log = read_parquet(spark, options.fetch_log, schemas.FETCH_LOG_SCHEMA)
    rule_count = table.replace(
        learn_rules(fetch_log.filter(is_http_ok()), PROFILES[options.profile])
    ).count()
    print(
        f"{rule_count} rules learned; use them with --site-rules",
        *table.versions.current(),
    )


def _cmd_retry(options: argparse.Namespace) -> None:
    """Retry the failed pages of a completed run and refresh its events, workbooks and scores."""
    spark = build_session()
    output = RunOutput(spark, options.output)
    work = _build_work_folder(spark, options)
    outcomes = _build_link_job(spark, options).retry_rejects(
        output, work, options.reasons
    )
    print(
        f"{outcomes.filter('reject_reason IS NULL').count()} of {outcomes.count()} links recovered"
    )
    if refresh_reports(output):
        _print_accuracy(output)


def _cmd_publish(options: argparse.Namespace) -> None:
    """Atomically replace the workbooks published at a destination with those of a completed run."""
    print(
        "Published:",
        publish_run(
            RunOutput(build_session(), options.output), options.to, options.min_rows
        ),
    )


def _cmd_briefs(options: argparse.Namespace) -> None:
    """Write a brief on the affected businesses for each event and supply chain, from a completed run or a workbook."""
    spark = build_session()
    output = RunOutput(spark, options.output)
    lexicon = read_parquet(spark, options.lexicon, schemas.LEXICON_SCHEMA)
    model = _model(spark, options)
    work = WorkFolder(spark, options.work).part("briefs")
    if options.workbook:
        source_path, result_path = (
            Folder(spark, path).absolute() for path in options.workbook
        )
        sources = spark.createDataFrame(
            [(0, 0, source_path)], "batch_id long, first long, path string"
        )
        targets = spark.createDataFrame(
            [(0, result_path)], "batch_id long, path string"
        )
        brief_output = RunOutput(spark, f"{output.path}/brief_workbooks")
        write_brief_workbooks(
            sources, targets, get_supply_chains(lexicon), model, brief_output.path, work
        )
        _print_file_summary(brief_output)
    else:
        briefs = write_briefs(
            output.events(), lexicon, model, f"{output.path}/briefs", work
        )
        print(
            f"{briefs.filter('brief IS NOT NULL').count()} of {briefs.count()} briefs written"
        )


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of the standard tables."""
    spark = build_session()
    query = discover_queries()[options.name]
    if not options.output:
        query(spark, options.data).show()
    elif "output_path" in inspect.signature(query).parameters:
        VersionedTable(spark, f"{options.output}/result").replace(
            query(spark, options.data, options.output)
        )
    else:
        VersionedTable(spark, options.output).replace(query(spark, options.data))


def _cmd_where(options: argparse.Namespace) -> None:
    """Print the Parquet folders of a table's current version, for other tools to read."""
    print(*VersionedTable(build_session(), options.table).versions.required(), sep="\n")


def _cmd_list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_model_parser(offline: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", required=True, help="the run's output folder")
    parser.add_argument(
        "--work",
        help="folder for finished stages; give the same one to continue a stopped run",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--model",
        nargs=2,
        metavar=("URL", "NAME"),
        help=f"ask a hosted model, with the key in ${MODEL_KEY_ENV_VAR}",
    )
    source_group.add_argument("--model-calls", help="replay this call log")
    if offline:
        source_group.add_argument(
            "--dictionaries",
            help="use no model, but this folder's gazetteer, lexicon and priors",
        )
        parser.set_defaults(brief_calls=None)
    else:
        source_group.add_argument(
            "--brief-calls", help="replay this log of requests for briefs"
        )
    parser.add_argument("--reply-store", help="table of replies to reuse and add to")
    parser.add_argument(
        "--requests-per-second",
        type=float,
        help="limit for the hosted model, over all tasks",
    )
    return parser


def _build_job_parser() -> argparse.ArgumentParser:
    parser = _build_model_parser(offline=True)
    parser.add_argument(
        "--fetch-log", help="replay this fetch log instead of fetching from the sites"
    )
    parser.add_argument(
        "--queue",
        help="take the pages that the command fetch has stored in this folder",
    )
    parser.add_argument(
        "--used-tries",
        type=int,
        default=0,
        help="responses per URL to skip in the fetch log",
    )
    parser.add_argument(
        "--lanes-per-host",
        type=int,
        default=LiveCrawl.lanes_per_host,
        help="parallel requests",
    )
    parser.add_argument(
        "--profile", choices=PROFILES, default="extended", help="selector rules"
    )
    parser.add_argument(
        "--site-rules",
        help="table of rules per site, which are tried before the profile",
    )
    parser.add_argument(
        "--close-paragraphs",
        action="store_true",
        help="end an unclosed paragraph at the next one",
    )
    parser.add_argument(
        "--max-input-words",
        type=int,
        help="condense longer bodies before asking the model about them",
    )
    parser.add_argument(
        "--main-event",
        metavar="DIR",
        help="describe only the main event, by this folder's lexicon",
    )
    parser.add_argument(
        "--stop-after",
        choices=["pages", "summaries", "enriched"],
        help="stage to halt at",
    )
    return parser


def _build_run_parser() -> argparse.ArgumentParser:
    parser = _build_job_parser()
    parser.add_argument(
        "--slices",
        type=int,
        help="work in so many slices, and record the progress after each",
    )
    parser.add_argument(
        "--realign-truth",
        action="store_true",
        help="mend truth sheets that gained or lost rows",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsrisk", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    run = add_command("run", _cmd_run, _build_run_parser())
    run.add_argument(
        "--links",
        required=True,
        help="workbook with a Links column, or a folder of them",
    )
    run.add_argument(
        "--truth", help="workbook with a Category column, or a folder of them"
    )
    run.add_argument(
        "--result", help="where to write the result workbook of a single batch"
    )

    run_list = add_command("run-list", _cmd_run_list, _build_run_parser())
    run_list.add_argument(
        "--runs",
        required=True,
        help="CSV file with batch_id, links_path, truth_path, result_path",
    )

    table = add_command("run-table", _cmd_run_table, _build_run_parser())
    table.add_argument(
        "--links", required=True, help="Parquet table with batch_id, row_idx and url"
    )
    table.add_argument(
        "--csv",
        action="store_true",
        help="the links are CSV files, which also have listed_at",
    )
    table.add_argument(
        "--truth", help="Parquet table with batch_id, row_idx and true_category"
    )

    add_command("progress", _cmd_progress).add_argument(
        "--output", required=True, help="the run's output folder"
    )

    fetch = add_command("fetch", _cmd_fetch)
    fetch.add_argument(
        "--queue", required=True, help="folder of the queue and its pages"
    )
    fetch.add_argument(
        "--links",
        help="Parquet table with batch_id, row_idx and url, to add to the queue",
    )

    learn = add_command("learn-rules", _cmd_learn_rules)
    learn.add_argument("--fetch-log", required=True, help="the fetch log to learn from")
    learn.add_argument(
        "--profile",
        choices=PROFILES,
        default="extended",
        help="the rules that are known already",
    )
    learn.add_argument("--output", required=True, help="table for the learned rules")

    retry = add_command("retry", _cmd_retry, _build_job_parser())
    reasons = [*PAGE_FAILURES, MODEL_ERROR]
    retry.add_argument(
        "--reasons",
        nargs="+",
        choices=reasons,
        default=PAGE_FAILURES,
        help="the rejects to retry",
    )

    publish = add_command("publish", _cmd_publish)
    publish.add_argument("--output", required=True, help="the run's output folder")
    publish.add_argument("--to", required=True, help="the destination")
    publish.add_argument(
        "--min-rows",
        type=int,
        default=0,
        help="fail instead of publishing fewer events",
    )

    briefs = add_command("briefs", _cmd_briefs, _build_model_parser(offline=False))
    briefs.add_argument(
        "--lexicon", required=True, help="the lexicon, which names the supply chains"
    )
    briefs.add_argument(
        "--workbook",
        nargs=2,
        metavar=("EVENTS", "RESULT"),
        help="read and write these workbooks",
    )

    query = add_command("query", _cmd_query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of those that list shows",
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="folder for the rows and all else that the job writes, instead of showing some",
    )

    add_command("where", _cmd_where).add_argument(
        "table", help="a table in an output folder, such as out/links"
    )
    add_command("list", _cmd_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("newsrisk").setLevel(logging.INFO)
    try:
        options.action(options)
    except RunStopped as exc:
        print(exc)
    except (schemas.SchemaError, FileNotFoundError, AnalysisException) as exc:
        print(f"newsrisk: {exc}", file=sys.stderr)
        return 1
    return 0
