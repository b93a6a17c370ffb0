"""Generate briefs on the businesses affected by each event, for every supply chain in the lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.functions.prompts import (
    BRIEF_FIELDS,
    TEMPLATES,
    build_brief_input,
    brief_cache_key,
)
from newsrisk.functions.text import fill_template
from newsrisk.operators.classify import CHAIN_KIND, tag_supply_chains
from newsrisk.operators.completion import PROMPT_KEY, Model, RecordedModel
from newsrisk.operators.groups import fits_in_broadcast, skew_safe_join
from newsrisk.plans.work import WorkFolder
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.result_workbooks import (
    ExportResult,
    read_workbooks,
    write_workbooks,
)
from newsrisk.sources.tables import FULL, VersionedTable, VersionStore
from newsrisk.sources.uploads import OK

# Batch APIs limit the size of a request file.
REQUESTS_PER_FILE = 50_000
BRIEF_COLUMNS = ["source_position", *BRIEF_FIELDS, "chain", "brief"]


def get_supply_chains(lexicon: DataFrame) -> DataFrame:
    """Return the distinct supply chain names in the lexicon as a ``chain`` column."""
    return (
        lexicon.filter(F.col("kind") == CHAIN_KIND)
        .select(F.col("label").alias("chain"))
        .distinct()
    )


def build_recorded_brief_model(brief_calls: DataFrame) -> Model:
    """Build a model that replays a log of brief requests."""
    call_log_columns = {
        "task": brief_cache_key()["task"],
        "elapsed_s": F.lit(None).cast("double"),
    }
    return RecordedModel(brief_calls.withColumns(call_log_columns))


def _filter_summarized_events(events: DataFrame) -> DataFrame:
    return events.filter((F.col("category") != "") & (F.col("content") != ""))


def _broadcast_if_small(chains: DataFrame) -> DataFrame:
    return F.broadcast(chains) if fits_in_broadcast(chains) else chains


def build_chain_prompts(events: DataFrame, chains: DataFrame) -> DataFrame:
    """Cross join events that have a category and summary with ``chains``, adding the cache key and ``prompt``."""
    pairs = _filter_summarized_events(events).crossJoin(_broadcast_if_small(chains))
    return pairs.withColumns(
        {
            **brief_cache_key(),
            "prompt": fill_template(TEMPLATES["brief"], input=build_brief_input()),
        }
    )


def with_briefs(
    events: DataFrame, chains: DataFrame, model: Model, work: WorkFolder
) -> DataFrame:
    """Return the event-chain pairs of ``build_chain_prompts`` with the model's ``brief`` or ``error``.

    Requests for identical events are deduplicated. Replies for all chains are attached in a single join, so each
    event's text is shuffled once rather than once per chain.
    """
    cache_key = brief_cache_key()
    prompts = build_chain_prompts(events, chains).select(*PROMPT_KEY, "prompt")
    responses = model.answer(prompts.dropDuplicates(PROMPT_KEY), work.journal("brief"))
    replies = (
        responses.select(*PROMPT_KEY, F.col("reply").alias("brief"), "error")
        .join(_broadcast_if_small(chains), F.col("task").eqNullSafe(cache_key["task"]))
        .select("input_sha256", *chains.columns, "brief", "error")
    )
    keyed_events = _filter_summarized_events(events).withColumn(
        "input_sha256", cache_key["input_sha256"]
    )
    return skew_safe_join(
        keyed_events, replies, ["input_sha256"], ROW_KEY, "inner"
    ).drop("input_sha256")


def write_request_files(prompts: DataFrame, path: str) -> DataFrame:
    """Write prompts as JSON Lines files for batch inference and return a DataFrame that reads those files."""
    spark = prompts.sparkSession
    folder = VersionStore(spark, path).add(
        FULL, prompts.write.option("maxRecordsPerFile", REQUESTS_PER_FILE).json
    )
    return spark.read.schema(prompts.schema).json(folder)


def write_briefs(
    events: DataFrame,
    lexicon: DataFrame,
    model: Model,
    output_path: str,
    work: WorkFolder | None = None,
) -> DataFrame:
    """Generate a ``brief`` per event and supply chain with ``model``, and overwrite the table at ``output_path``.

    ``named_in_summary`` flags chains whose goods the event mentions, so readers can prioritize those briefs. Rows
    for failed requests are kept, with a null brief and the ``error``.
    """
    spark = events.sparkSession
    briefs = with_briefs(
        events, get_supply_chains(lexicon), model, work or WorkFolder(spark)
    )
    mentions = tag_supply_chains(events, lexicon).select(
        *ROW_KEY, "chain", F.lit(True).alias("named_in_summary")
    )
    flagged = briefs.join(mentions, [*ROW_KEY, "chain"], "left").fillna(
        False, ["named_in_summary"]
    )
    columns = [
        *ROW_KEY,
        "chain",
        "url",
        "title",
        "location",
        "category",
        "named_in_summary",
        "brief",
        "error",
    ]
    return VersionedTable(spark, output_path).replace(flagged.select(*columns))


def write_brief_workbooks(
    sources: DataFrame,
    targets: DataFrame,
    chains: DataFrame,
    model: Model,
    output_path: str,
    work: WorkFolder | None = None,
) -> ExportResult:
    """Read event workbooks, write workbooks with one brief per event and supply chain, and return the files written.

    ``sources`` has each workbook's ``batch_id``, ``path`` and ``first`` row offset, which is 0 unless it continues
    another workbook. ``targets`` has each batch's output ``path``; relative paths resolve against the output folder.
    Only the title, content, location and category headers are required. If a workbook is unreadable or missing one
    of them, its batch produces no output and the workbook is listed in the ``quarantine`` table.
    """
    spark = sources.sparkSession
    work = work or WorkFolder(spark)
    rows = work.keep("events", lambda: read_workbooks(sources, ".", BRIEF_FIELDS))
    invalid_files = rows.filter(F.col("state") != OK).select(
        "batch_id", "path", "state"
    )
    valid_targets = targets.join(
        VersionedTable(spark, f"{output_path}/quarantine").replace(invalid_files),
        "batch_id",
        "left_anti",
    )
    events = rows.select("batch_id", F.col("position").alias("row_idx"), *BRIEF_FIELDS)
    briefs = work.keep("briefs", lambda: with_briefs(events, chains, model, work))
    output_rows = briefs.withColumn("source_position", F.col("row_idx").cast("string"))
    return write_workbooks(
        output_rows, valid_targets, output_path, BRIEF_COLUMNS, ["row_idx", "chain"]
    )
