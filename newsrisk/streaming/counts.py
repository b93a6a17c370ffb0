"""Streaming jobs that maintain daily counts. Each row is counted exactly once, however late it arrives."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsrisk.functions.dates import utc_day
from newsrisk.functions.labels import category_score, percent
from newsrisk.functions.text import clean, has_text, lead_summary
from newsrisk.operators.classify import classify
from newsrisk.operators.evaluate import score_count_aggs
from newsrisk.operators.extract import is_complete
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import materialize
from newsrisk.sources.tables import VersionedTable
from newsrisk.streaming.history import DailyHistory, collect_distinct_days
from newsrisk.streaming.runner import AVAILABLE_NOW, Trigger, start

# Number of consecutive row indices per state group, which buffers unmatched events and labels.
_POSITIONS_PER_GROUP = 1024
_PENDING_STATE_SCHEMA = "row_idx array<long>, day array<string>, text array<string>"
_MATCHED_SCHEMA = "day string, category string, true_category string"


def category_count_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the output table of ``start_category_counts``: ``articles`` per ``day`` and ``category``.

    Counts never decrease, so upserts keep the maximum.
    """

    def keep_max_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("day", "category").agg(
            F.max("articles").alias("articles")
        )

    return VersionedTable(spark, f"{output_path}/category_counts", keep_max_counts)


def start_category_counts(
    raw_articles: DataFrame,
    lexicon: DataFrame,
    output_path: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count complete articles by fetch date and lexicon category.

    A narrow history table stores each article's category and is used to recount the days affected by a micro-batch.
    Deduplicating in the stream instead would shuffle all copies of an article to a single task.
    """
    spark = raw_articles.sparkSession
    table = category_count_table(spark, output_path)
    history = DailyHistory(
        spark, f"{output_path}/seen", "article_id long, category string"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        summaries = batch_df.dropDuplicates(["article_id"]).select(
            "article_id",
            utc_day("fetched_at").alias("day"),
            lead_summary(clean("raw_body")).alias("summary"),
        )
        classified = classify(summaries, ["article_id"], lexicon).select(
            "article_id", "category", "day"
        )
        new_articles = materialize(classified, "delivery")
        history.add(new_articles)
        articles_to_recount = history.read(
            collect_distinct_days(new_articles)
        ).dropDuplicates(["day", "article_id"])
        table.upsert(
            articles_to_recount.groupBy("day", "category").agg(
                F.count("*").alias("articles")
            )
        )

    return start(raw_articles.where(is_complete()), process_batch, output_path, trigger)


def accuracy_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the output table of ``start_running_accuracy``: daily and cumulative accuracy per ``day``."""
    return VersionedTable(spark, f"{output_path}/accuracy")


def _update_running_totals(
    table: VersionedTable, scores: DataFrame, micro_batch_id: int
) -> DataFrame:
    """Return the stored daily totals with a micro-batch's counts added.

    The ``delivery`` column records the last micro-batch ID applied to each day, which makes replays idempotent.
    """
    daily_counts = (
        scores.groupBy("day")
        .agg(*score_count_aggs())
        .withColumn("delivery", F.lit(micro_batch_id).cast("long"))
    )
    if table.exists():
        stored_counts = table.read().select(*daily_counts.columns)
        daily_counts = stored_counts.unionByName(
            daily_counts.join(stored_counts, ["day", "delivery"], "left_anti")
        )
    sum_aggs = (F.sum(name).alias(name) for name in ("scored", "correct"))
    return daily_counts.groupBy("day").agg(
        *sum_aggs, F.max("delivery").alias("delivery")
    )


def _match_events_to_labels(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Join events to labels on ``row_idx``, buffering unmatched rows in state. Label rows have a null ``day``."""
    pending = (
        {row_idx: (day, text) for row_idx, day, text in zip(*state.get)}
        if state.exists
        else {}
    )
    matched = []
    for pdf in arrivals:
        for row_idx, day, text in zip(pdf["row_idx"].tolist(), pdf["day"], pdf["text"]):
            if row_idx in pending and (pending[row_idx][0] is None) != (day is None):
                pending_day, pending_text = pending.pop(row_idx)
                matched.append(
                    (day, text, pending_text)
                    if day
                    else (pending_day, pending_text, text)
                )
            else:
                pending[row_idx] = day, text
    if pending:
        state.update((list(pending), *map(list, zip(*pending.values()))))
    else:
        state.remove()
    yield pd.DataFrame(
        matched, columns=["day", "category", "true_category"], dtype=object
    )


def start_running_accuracy(
    events: DataFrame,
    truth: DataFrame,
    output_path: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score each event once both it and its label have arrived, regardless of arrival order or delay.

    The state store holds only unmatched rows, bucketed by row index to distribute them evenly.
    """
    table = accuracy_table(events.sparkSession, output_path)
    day = utc_day("written_at").cast("string").alias("day")
    predictions = events.select(*ROW_KEY, day, F.col("category").alias("text"))
    labels = truth.where(has_text("true_category")).select(
        *ROW_KEY, F.col("true_category").alias("text")
    )
    scores = (
        predictions.unionByName(labels, allowMissingColumns=True)
        .withColumn("group", F.floor(F.col("row_idx") / _POSITIONS_PER_GROUP))
        .groupBy("batch_id", "group")
        .applyInPandasWithState(
            _match_events_to_labels,
            _MATCHED_SCHEMA,
            _PENDING_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            F.col("day").cast("date"),
            category_score("category", "true_category").alias("score"),
        )
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        daily_totals = _update_running_totals(table, batch_df, micro_batch_id)
        # An unpartitioned window is safe because there is only one row per calendar day.
        cumulative_window = Window.orderBy("day")
        accuracy_columns = {
            "accuracy_pct": percent(F.col("correct"), F.col("scored")),
            "cumulative_pct": percent(
                F.sum("correct").over(cumulative_window),
                F.sum("scored").over(cumulative_window),
            ),
        }
        table.replace(daily_totals.withColumns(accuracy_columns))

    return start(scores, process_batch, output_path, trigger)
