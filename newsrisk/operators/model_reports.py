"""Cost and consistency reports built from the model call log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.functions.dates import utc_day
from newsrisk.functions.replies import (
    parse_impact_fields,
    is_truncated,
    is_usable_call,
    reply_text,
)
from newsrisk.operators.completion import CALL_ORDER, PROMPT_KEY
from newsrisk.operators.groups import majority_vote


def parse_impact_replies(calls: DataFrame) -> DataFrame:
    """Extract the supply-chain area and the reason from every usable impact reply."""
    replies = calls.filter((F.col("task") == "impact") & is_usable_call()).select(
        "call_id", reply_text().alias("reply")
    )
    return replies.distinct().withColumns(parse_impact_fields("reply")).drop("reply")


def compute_model_usage(calls: DataFrame) -> DataFrame:
    """Count calls, failures, truncated replies and tokens per day and task, and what a reply cache would have saved.

    Every usable call is avoidable except the first for its task and input.
    """

    def token_count(name: str) -> Column:
        return F.coalesce(F.col("token_usage")[name].cast("long"), F.lit(0)).alias(name)

    distinct_calls = calls.select(
        *PROMPT_KEY,
        *CALL_ORDER,
        is_usable_call().alias("usable"),
        is_truncated().alias("cut_off"),
        token_count("prompt_tokens"),
        token_count("completion_tokens"),
    ).distinct()
    usable = F.col("usable")
    total_tokens = F.col("prompt_tokens") + F.col("completion_tokens")
    additive_aggs = {
        "calls": F.count("*"),
        "failed": F.count_if(~usable),
        "truncated": F.count_if(usable & F.col("cut_off")),
        "prompt_tokens": F.sum("prompt_tokens"),
        "completion_tokens": F.sum("completion_tokens"),
    }
    # Pre-aggregate to one row per input and day before the window function finds each input's first call.
    per_input = distinct_calls.groupBy(
        *PROMPT_KEY, utc_day("called_at").alias("day")
    ).agg(
        *(agg.alias(name) for name, agg in additive_aggs.items()),
        F.sum(F.when(usable, total_tokens).otherwise(0)).alias("usable_tokens"),
        F.min_by(total_tokens, F.when(usable, F.struct(*CALL_ORDER))).alias(
            "first_tokens"
        ),
    )
    first_day = F.min(F.when(F.col("first_tokens").isNotNull(), F.col("day"))).over(
        Window.partitionBy(*PROMPT_KEY)
    )
    return (
        per_input.withColumn(
            "needed_tokens", F.when(F.col("day") == first_day, F.col("first_tokens"))
        )
        .groupBy("day", "task")
        .agg(
            *(F.sum(name).alias(name) for name in additive_aggs),
            (F.sum("calls") - F.sum("failed") - F.count("needed_tokens")).alias(
                "avoidable_calls"
            ),
            F.sum(F.col("usable_tokens") - F.coalesce("needed_tokens", F.lit(0))).alias(
                "avoidable_tokens"
            ),
        )
    )


def estimate_request_budget(prompts: DataFrame, calls: DataFrame) -> DataFrame:
    """Count, per task, the ``rows`` that need a reply, their distinct ``prompts``, and the prompts still ``to_send``.

    ``characters`` is the total length of the pending prompts, from which their cost can be estimated.
    """
    answered = (
        calls.filter(is_usable_call())
        .select(*PROMPT_KEY)
        .distinct()
        .withColumn("answered", F.lit(True))
    )
    is_pending = F.col("answered").isNull()
    return (
        prompts.select(*PROMPT_KEY, "uses", F.length("prompt").alias("length"))
        .join(answered, PROMPT_KEY, "left")
        .groupBy("task")
        .agg(
            F.sum("uses").alias("rows"),
            F.count("*").alias("prompts"),
            F.count_if(is_pending).alias("to_send"),
            F.sum(F.when(is_pending, F.col("length")).otherwise(0)).alias("characters"),
        )
    )


def compute_reply_agreement(
    calls: DataFrame, tasks: Sequence[str] = ("location", "category")
) -> DataFrame:
    """Return the number of distinct answers and the majority answer for each input with more than one usable call."""
    answers = calls.filter(F.col("task").isin(*tasks) & is_usable_call()).select(
        "call_id", *PROMPT_KEY, F.lower(reply_text()).alias("answer")
    )
    vote_counts = majority_vote(
        answers.distinct(), PROMPT_KEY, "answer", tie_break=F.col("answer")
    )
    return vote_counts.filter("votes > 1").select(
        *PROMPT_KEY,
        F.col("votes").alias("calls"),
        F.col("choices").alias("answers"),
        F.col("winner").alias("majority_answer"),
        (F.col("winner_votes") / F.col("votes")).alias("majority_share"),
    )
