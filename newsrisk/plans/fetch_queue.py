"""A persistent URL queue that can be processed over multiple runs and backs off from repeatedly failing hosts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.operators.groups import latest, skew_safe_join
from newsrisk.operators.host_turns import (
    ENTRY_KEY,
    ATTEMPTS_SCHEMA,
    ResponseSource,
    RetryPolicy,
    get_due_entries,
    run_host_turns,
)
from newsrisk.schemas import (
    FETCH_LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    require_schema,
    build_schema,
)
from newsrisk.sources.folders import materialize
from newsrisk.sources.tables import VersionedTable, keep_all

NEW_ENTRIES_SCHEMA = build_schema(host=STRING, url=STRING, due_at=TIMESTAMP)

_LAST_ATTEMPT_COLUMNS = ["tried_at", "fetch_id", "status", "error", "failed"]
_HOST_STATE_COLUMNS = ["host", "host_tries", "failures", "paused_until"]


class FetchQueue:
    """Fetch queue backed by the ``tries``, ``queue``, ``hosts`` and ``given_up`` tables in one folder.

    ``queue`` stores each URL's ``attempts``, latest attempt and next ``due_at``, which is null once it is finished.
    ``hosts`` stores each host's consecutive failures and pause. Both are derived from ``tries``, which acts as a
    write-ahead log, so a run interrupted between writes can recover without repeating any logged attempt.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        dedup_order = ["attempts", -F.unix_micros("due_at")]
        self.tries = VersionedTable(spark, f"{path}/tries", keep_all, ATTEMPTS_SCHEMA)
        self.queue = VersionedTable(
            spark, f"{path}/queue", partial(latest, keys=ENTRY_KEY, order=dedup_order)
        )
        self.hosts = VersionedTable(
            spark, f"{path}/hosts", partial(latest, keys=["host"], order=["host_tries"])
        )
        self.given_up = VersionedTable(spark, f"{path}/given_up")

    def add(self, entries: DataFrame) -> None:
        """Enqueue ``NEW_ENTRIES_SCHEMA`` rows, dropping any that contain nulls.

        URLs are deduplicated, and those already attempted are left unchanged.
        """
        new_entries = (
            require_schema(entries, NEW_ENTRIES_SCHEMA, "entries")
            .dropna()
            .withColumn("attempts", F.lit(0))
        )
        self.queue.upsert(
            _to_queue_entries(self._no_tries()).unionByName(
                new_entries, allowMissingColumns=True
            )
        )

    def work_off(
        self,
        source: ResponseSource,
        policy: RetryPolicy = RetryPolicy(),
        until: datetime | None = None,
    ) -> DataFrame:
        """Run every attempt that ``source`` can serve now, no later than ``until``, and return the full attempt log.

        Each round gives every host a turn and logs the attempts, until a round produces none. No URL is lost: each
        is finished, still pending, or listed in ``given_up`` with its last failure.
        """
        if self.tries.exists():
            applied_offsets = self._read_hosts().select(
                "host", F.col("host_tries").alias("applied")
            )
            attempts = skew_safe_join(
                self.tries.read(), applied_offsets, ["host"], ["url"]
            ).fillna(0, ["applied"])
            self._advance(attempts.filter(F.col("host_tries") > F.col("applied")))
        while self._take_turns(source, policy, until):
            pass
        finished = self.queue.read().filter(F.col("due_at").isNull())
        self.given_up.replace(finished.filter("failed").drop("due_at", "failed"))
        return self._read_tries()

    def waiting(self) -> DataFrame:
        """Return the URLs with a pending attempt."""
        return (
            self.queue.read()
            .filter(F.col("due_at").isNotNull())
            .select(*ENTRY_KEY, "attempts", "due_at")
        )

    def fetch_log(self) -> DataFrame:
        """Return the attempts from live runs as a fetch log that ``RecordedCrawl`` can replay for a job."""
        renamed = self._read_tries().withColumnRenamed("tried_at", "fetched_at")
        return renamed.withColumn("redirect_to", F.lit(None).cast(STRING)).select(
            *FETCH_LOG_SCHEMA.names
        )

    def _take_turns(
        self, source: ResponseSource, policy: RetryPolicy, until: datetime | None
    ) -> bool:
        entries = materialize(
            get_due_entries(self.waiting(), self._read_hosts(), source.urls_per_turn),
            "due-urls",
        )
        return not entries.isEmpty() and self._advance(
            self.tries.upsert(run_host_turns(entries, source, policy, until))
        )

    def _advance(self, attempts: DataFrame) -> bool:
        """Apply logged attempts to ``queue`` and ``hosts``, and return whether there were any.

        ``hosts`` is written last because it tracks which attempts have been applied.
        """
        if attempts.isEmpty():
            return False
        self.queue.upsert(_to_queue_entries(attempts))
        self.hosts.upsert(attempts.select(*_HOST_STATE_COLUMNS))
        return True

    def _read_tries(self) -> DataFrame:
        return self.tries.read() if self.tries.exists() else self._no_tries()

    def _read_hosts(self) -> DataFrame:
        return (
            self.hosts.read()
            if self.hosts.exists()
            else self._no_tries().select(*_HOST_STATE_COLUMNS)
        )

    def _no_tries(self) -> DataFrame:
        return self.spark.createDataFrame([], ATTEMPTS_SCHEMA).limit(0)


def _to_queue_entries(attempts: DataFrame) -> DataFrame:
    state_columns = F.col("attempt").alias("attempts"), F.col("next_due_at").alias(
        "due_at"
    )
    return attempts.select(*ENTRY_KEY, *state_columns, *_LAST_ATTEMPT_COLUMNS)
