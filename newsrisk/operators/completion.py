"""Batch prompt completion from a recorded call log or a hosted model, with an optional reply cache."""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.prompts import TEMPLATES, input_cache_key
from newsrisk.functions.replies import is_truncated, is_usable_call, reply_text
from newsrisk.functions.text import fill_template, lead_summary
from newsrisk.operators import outside
from newsrisk.operators.groups import first_row_per_key, prefilter_by_keys
from newsrisk.operators.outside import MAX_ATTEMPTS, Handler, RateLimiter
from newsrisk.schemas import MODEL_CALLS_SCHEMA
from newsrisk.sources.clients import ModelClient, ModelRequest, SamplingParams
from newsrisk.sources.folders import materialize
from newsrisk.sources.tables import VersionedTable

PROMPT_KEY = ["task", "input_sha256"]
CALL_ORDER = ["called_at", "call_id"]

_STORED_COLUMNS = [*PROMPT_KEY, *CALL_ORDER, "reply", "truncated"]


def render_prompts(
    df: DataFrame, text: Column, *tasks: str, templates: Mapping[str, str] = TEMPLATES
) -> DataFrame:
    """Render one prompt per task and distinct non-null ``text``, as task, input_sha256, uses, input and prompt.

    Inputs are deduplicated, so text shared by many rows, such as a paywall notice, is sent only once per task.
    """
    inputs = (
        df.select(text.alias("input"))
        .groupBy(input_cache_key("input").alias("input_sha256"))
        .agg(F.count("input").alias("uses"), F.first("input").alias("input"))
        .filter("uses > 0")
    )
    task = F.lit(tasks[0]) if len(tasks) == 1 else F.explode(F.lit(list(tasks)))
    prompt = F.coalesce(
        *(
            F.when(
                F.col("task") == name,
                fill_template(templates[name], input=F.col("input")),
            )
            for name in tasks
        )
    )
    return inputs.select(task.alias("task"), "*").withColumn("prompt", prompt)


def parse_call_outcomes(calls: DataFrame) -> DataFrame:
    """Parse each call log row into either a ``reply`` with its ``truncated`` flag, or an ``error``."""
    is_usable = is_usable_call()
    return calls.select(
        *PROMPT_KEY,
        *CALL_ORDER,
        F.when(is_usable, reply_text()).alias("reply"),
        F.when(is_usable, is_truncated()).alias("truncated"),
        F.when(~is_usable, F.coalesce("error", F.lit("no_reply"))).alias("error"),
        "elapsed_s",
    )


def reply_store(spark: SparkSession, path: str) -> VersionedTable:
    """Return the reply table, keyed by task and input. The earliest reply is kept, so reruns are reproducible."""
    return VersionedTable(
        spark, path, lambda replies: first_row_per_key(replies, PROMPT_KEY, CALL_ORDER)
    )


def upsert_replies(store: VersionedTable, outcomes: DataFrame) -> None:
    """Upsert the outcomes with a non-null reply into a ``reply_store``."""
    store.upsert(outcomes.filter(F.col("reply").isNotNull()).select(*_STORED_COLUMNS))


def _filter_by_tasks(df: DataFrame, tasks: Sequence[str]) -> DataFrame:
    return df.filter(F.col("task").isin(*tasks)) if tasks else df


class Model(Protocol):
    """Interface for backends that answer prompts."""

    def answer(
        self, prompts: DataFrame, journal: str | None = None, tasks: Sequence[str] = ()
    ) -> DataFrame:
        """Add the ``parse_call_outcomes`` columns to ``render_prompts`` rows. ``reply`` is null if unanswered.

        Backends with costly requests persist responses in the ``journal`` directory and never repeat those requests.
        Passing the ``tasks`` present in ``prompts`` lets a backend filter out replies to other tasks at read time.
        """


@dataclass(frozen=True)
class RecordedModel:
    """Replays a call log, answering each prompt with the earliest usable reply for its task and input."""

    calls: DataFrame

    def answer(
        self, prompts: DataFrame, journal: str | None = None, tasks: Sequence[str] = ()
    ) -> DataFrame:
        """See ``Model.answer``."""
        calls = prefilter_by_keys(
            _filter_by_tasks(self.calls, tasks), prompts.select(*PROMPT_KEY)
        )
        outcomes = first_row_per_key(
            parse_call_outcomes(calls),
            PROMPT_KEY,
            [F.col("reply").isNull(), *CALL_ORDER],
        )
        return prompts.join(outcomes, PROMPT_KEY, "left")


class LeadSentenceModel:
    """Offline model that answers summary prompts with the input's leading sentences. Other tasks are unsupported."""

    def answer(
        self, prompts: DataFrame, journal: str | None = None, tasks: Sequence[str] = ()
    ) -> DataFrame:
        """See ``Model.answer``."""
        is_summary = F.col("task") == "summary"
        outcome_cols = {
            "reply": F.when(is_summary, lead_summary("input")),
            "truncated": F.when(is_summary, False),
            "error": F.when(~is_summary, "unknown_task"),
        }
        null_call_cols = {
            name: F.lit(None).cast(MODEL_CALLS_SCHEMA[name].dataType)
            for name in (*CALL_ORDER, "elapsed_s")
        }
        return prompts.withColumns(outcome_cols | null_call_cols)


def _try_completion(
    client: ModelClient, request: ModelRequest
) -> tuple[str | None, list[dict] | None, dict | None]:
    """Call the model and return the error, choices and token usage in call log format.

    Exceptions are returned as errors so that a single prompt cannot fail the job.
    """
    try:
        response = client(request)
        choices = [
            {"text": outside.replace_surrogates(text), "finish_reason": reason}
            for text, reason in response.choices
        ]
    except Exception as exc:
        return outside.replace_surrogates(str(exc) or type(exc).__name__), None, None
    return (
        None,
        choices,
        {
            "prompt_tokens": response.prompt_tokens,
            "completion_tokens": response.completion_tokens,
        },
    )


@dataclass(frozen=True)
class HostedModel:
    """Sends prompts to a hosted model, with up to three attempts per prompt and one client per Spark task.

    Concurrency is limited to ``tasks * threads_per_task`` requests, and the overall rate to ``requests_per_second``.
    """

    open_client: Callable[[], ModelClient]
    sampling: SamplingParams = SamplingParams()
    tasks: int | None = None
    threads_per_task: int = 4
    requests_per_second: float | None = None
    prompts_per_task: int = outside.REQUESTS_PER_TASK
    pause: Callable[[], None] = outside.random_pause
    log_path: str | None = None

    def answer(
        self, prompts: DataFrame, journal: str | None = None, tasks: Sequence[str] = ()
    ) -> DataFrame:
        """See ``Model.answer``. Requests run eagerly and are appended to the call log at ``log_path``, if set."""
        prompts = materialize(prompts, "prompts")
        num_partitions = (
            self.tasks or prompts.sparkSession.sparkContext.defaultParallelism
        )
        interval_s = (
            num_partitions / self.requests_per_second
            if self.requests_per_second
            else 0.0
        )

        def send_batch(batch: DataFrame) -> DataFrame:
            requests = batch.repartition(num_partitions, *PROMPT_KEY)
            open_handler = partial(self._open_handler, interval_s)
            return outside.handle_rows(
                requests, open_handler, MODEL_CALLS_SCHEMA, self.threads_per_task
            )

        batch_size = num_partitions * self.prompts_per_task
        prepare = partial(self._handler_rows, tasks=tasks)
        calls = outside.call_with_journal(
            prompts,
            PROMPT_KEY,
            send_batch,
            batch_size,
            journal,
            self.log_path,
            prepare=prepare,
        )
        return RecordedModel(calls).answer(prompts)

    def _handler_rows(self, prompts: DataFrame, tasks: Sequence[str] = ()) -> DataFrame:
        """Select the columns passed to the request handler. See ``Model.answer`` for ``tasks``."""
        return prompts.select(*PROMPT_KEY, "prompt")

    def _open_handler(self, interval_s: float) -> Handler:
        client = self.open_client()
        rate_limiter = RateLimiter(interval_s)

        def call_with_retries(row: tuple) -> list[tuple]:
            task, key, prompt = row
            calls = []
            for attempt, call_id in enumerate(
                outside.generate_log_ids(MAX_ATTEMPTS), start=1
            ):
                with rate_limiter:
                    called_at, start_time = datetime.now(UTC), time.perf_counter()
                error, choices, usage = _try_completion(
                    client, ModelRequest(task, prompt, self.sampling)
                )
                calls.append(
                    (
                        call_id,
                        task,
                        key,
                        called_at,
                        time.perf_counter() - start_time,
                        error,
                        choices,
                        usage,
                    )
                )
                if choices and choices[0]["text"] is not None:
                    break
                if attempt < MAX_ATTEMPTS:
                    self.pause()
            return calls

        return call_with_retries


@dataclass(frozen=True)
class CachedModel:
    """Read-through cache over a ``reply_store``: misses are sent to ``model`` and its replies are upserted."""

    model: Model
    store: VersionedTable

    def answer(
        self, prompts: DataFrame, journal: str | None = None, tasks: Sequence[str] = ()
    ) -> DataFrame:
        """See ``Model.answer``. Also adds ``source``: "stored" for cache hits and "called" for misses."""
        if not self.store.exists():
            return self._ask(prompts, journal, tasks)
        joined = materialize(
            prompts.join(
                _filter_by_tasks(self.store.read(), tasks), PROMPT_KEY, "left"
            ),
            "prompts",
        )
        is_cached = F.col("reply").isNotNull()
        new_answers = self._ask(
            joined.filter(~is_cached).select(*prompts.columns), journal, tasks
        )
        cached_answers = joined.filter(is_cached).withColumn("source", F.lit("stored"))
        return new_answers.unionByName(cached_answers, allowMissingColumns=True)

    def _ask(
        self, prompts: DataFrame, journal: str | None, tasks: Sequence[str]
    ) -> DataFrame:
        answers = self.model.answer(prompts, journal, tasks)
        upsert_replies(self.store, answers)
        return answers.withColumn("source", F.lit("called"))
