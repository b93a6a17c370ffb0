"""Hierarchical summarization of arbitrarily long texts using a model with an input limit.

A text over the limit is split into chunks at sentence boundaries and replaced by the concatenated chunk summaries,
repeating until it fits. Every sentence is sent to the model. Each round processes the chunks of all texts together,
so even a single huge text is distributed across the cluster, and the number of rounds is logarithmic in the length
of the longest text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.functions.prompts import TEMPLATES, input_cache_key
from newsrisk.functions.text import split_into_chunks, normalize_whitespace, word_count
from newsrisk.operators.completion import Model, render_prompts
from newsrisk.operators.groups import skew_safe_join
from newsrisk.plans.work import WorkFolder

# Error codes for texts that could not be summarized even though every request succeeded.
NOT_SHORTER = "not_shorter"
EMPTY_REPLIES = "empty_replies"

_REQUEST_COLUMNS = [
    "round_no",
    "chunk_idx",
    "words",
    "reply",
    "error",
    "elapsed_s",
    "is_final",
]


class CondensedTexts(NamedTuple):
    """Result of ``Summarizer.condense``.

    Attributes:
        texts: One row per input, with the condensed ``text`` or an ``error``, the round count and elapsed seconds.
        rounds: The chunk-level replies from each round.
    """

    texts: DataFrame
    rounds: list[DataFrame]


class Summaries(NamedTuple):
    """Result of ``Summarizer.summarize``.

    Attributes:
        texts: One row per text, with its ``summary`` or an ``error``, the round count and elapsed seconds.
        requests: One row per chunk sent to the model.
    """

    texts: DataFrame
    requests: DataFrame


@dataclass(frozen=True)
class Summarizer:
    """Summarizes texts while limiting each ``model`` input to ``max_words``.

    Identical chunks share one request, and each round is checkpointed in the work folder so it is not repeated on
    restart. Partial summaries are never returned: a text fails if any of its requests fails, if a round does not
    shorten it, or if it becomes empty. Inputs must have a ``text`` column and ``keys`` that uniquely identify each row.
    """

    model: Model
    max_words: int
    templates: Mapping[str, str] = field(default_factory=TEMPLATES.copy)

    def __post_init__(self) -> None:
        if self.max_words < 1:
            raise ValueError("The model must take at least one word.")

    def summarize(
        self, texts: DataFrame, keys: list[str], work: WorkFolder
    ) -> Summaries:
        """Summarize every text with at least one word. The summary is the reply to the request flagged ``is_final``."""
        condensed, rounds = self.condense(texts, keys, work)
        valid = condensed.filter(F.col("error").isNull() & (F.col("words") > 0))
        final_chunks = valid.withColumns(
            {"round_no": F.col("rounds") + 1, "chunk_idx": F.lit(0)}
        ).drop("error")
        final = work.keep(
            "final", lambda: self._ask(final_chunks, keys, work.journal("final"))
        )

        summaries = final.select(
            *keys,
            F.col("reply").alias("summary"),
            "error",
            F.col("round_no").alias("rounds"),
            (F.col("total_s") + F.col("elapsed_s")).alias("total_s"),
        )
        failed = condensed.filter(F.col("error").isNotNull()).select(
            *keys, "text", "error", "rounds", "total_s"
        )
        flagged_rounds = (
            df.withColumn("is_final", F.lit(df is final)) for df in [*rounds, final]
        )
        requests = reduce(
            DataFrame.union,
            (df.select(*keys, *_REQUEST_COLUMNS) for df in flagged_rounds),
        )
        return Summaries(summaries.union(failed), requests)

    def condense(
        self, texts: DataFrame, keys: list[str], work: WorkFolder
    ) -> CondensedTexts:
        """Normalize whitespace and shorten each text to at most ``max_words`` so it can be used in any prompt."""
        initial_cols = {
            "words": word_count("text"),
            "error": F.lit(None).cast("string"),
            "total_s": F.lit(0.0),
        }
        normalized = texts.select(
            *keys, normalize_whitespace("text").alias("text")
        ).withColumns(initial_cols)
        current = work.keep("texts-0", lambda: normalized)
        finished = []
        rounds = []
        exceeds_limit = F.col("error").isNull() & (F.col("words") > self.max_words)
        for round_no in count(1):
            finished.append(
                current.filter(~exceeds_limit).withColumn("rounds", F.lit(round_no - 1))
            )
            if current.filter(exceeds_limit).isEmpty():
                return CondensedTexts(reduce(DataFrame.unionByName, finished), rounds)
            replies, current = self._round(
                current.filter(exceeds_limit), keys, round_no, work
            )
            rounds.append(replies)

    def _round(
        self, texts: DataFrame, keys: list[str], round_no: int, work: WorkFolder
    ) -> tuple[DataFrame, DataFrame]:
        """Run one summarization round and return the chunk-level replies and their concatenation for each text."""
        chunk = F.posexplode(split_into_chunks("text", self.max_words)).alias(
            "chunk_idx", "text"
        )
        chunks = texts.select(
            *keys,
            F.col("words").alias("whole"),
            "total_s",
            F.lit(round_no).alias("round_no"),
            chunk,
        )
        replies = work.keep(
            f"replies-{round_no}",
            lambda: self._ask(chunks, keys, work.journal(f"round-{round_no}")),
        )

        sorted_replies = F.sort_array(F.collect_list(F.struct("chunk_idx", "reply")))[
            "reply"
        ]
        combined = replies.groupBy(*keys, "whole").agg(
            normalize_whitespace(F.array_join(sorted_replies, " ")).alias("text"),
            F.min("error").alias("error"),
            (F.max("total_s") + F.sum("elapsed_s")).alias("total_s"),
        )
        length_error = F.when(F.col("words") >= F.col("whole"), NOT_SHORTER).when(
            F.col("words") == 0, EMPTY_REPLIES
        )
        validated = combined.withColumn("words", word_count("text")).withColumn(
            "error", F.coalesce("error", length_error)
        )
        condensed = validated.withColumn(
            "text", F.when(F.col("error").isNull(), F.col("text"))
        ).drop("whole")
        return replies, work.keep(f"texts-{round_no}", lambda: condensed)

    def _ask(self, chunks: DataFrame, keys: list[str], journal_path: str) -> DataFrame:
        prompts = render_prompts(
            chunks, F.col("text"), "summary", templates=self.templates
        )
        replies = self.model.answer(prompts, journal_path, ["summary"]).select(
            "input_sha256",
            "reply",
            F.when(
                F.col("reply").isNull(), F.coalesce("error", F.lit("no_reply"))
            ).alias("error"),
            F.coalesce("elapsed_s", F.lit(0.0)).alias("elapsed_s"),
        )
        keyed = chunks.withColumns(
            {"input_sha256": input_cache_key("text"), "words": word_count("text")}
        ).drop("text")
        return skew_safe_join(
            keyed, replies, ["input_sha256"], [*keys, "chunk_idx"]
        ).drop("input_sha256")
