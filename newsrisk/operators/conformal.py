"""Category prediction sets with a coverage guarantee, using class-conditional split conformal prediction.

A category is in an article's prediction set if its share of the lexicon scores reaches a threshold. The threshold is a
low quantile of that share among hand-labelled articles of the category. New articles that are exchangeable with this
calibration data are covered at the requested level or above, regardless of lexicon quality. A poor lexicon produces
larger sets instead of lower coverage.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.functions.labels import CATEGORIES, label_array, label_rank
from newsrisk.operators.classify import with_category_totals
from newsrisk.operators.evaluate import fill_missing_categories
from newsrisk.operators.groups import with_running_aggregates

COVERAGE_LEVEL = Fraction(9, 10)

# Number of range buckets for each category's shares, so that they can be sorted in parallel.
_NUM_RANGES = 1024


def with_category_shares(
    df: DataFrame, keys: list[str], lexicon: DataFrame, text: Column | str = "summary"
) -> DataFrame:
    """Add ``shares``: the category scores clipped at 0, add-one smoothed and normalized to sum to 1."""
    smoothed = F.transform("totals", lambda total: F.greatest(total, F.lit(0)) + 1)
    score_sum = F.aggregate(
        smoothed, F.lit(0).cast("long"), lambda acc, score: acc + score
    )
    shares = F.zip_with(
        smoothed,
        F.array_repeat(score_sum, len(CATEGORIES)),
        lambda score, total: score / total,
    )
    return with_category_totals(df, keys, lexicon, text).select(
        *df.columns, shares.alias("shares")
    )


def calibrate(labelled: DataFrame, level: Fraction = COVERAGE_LEVEL) -> DataFrame:
    """Compute each category's ``threshold`` and its number of ``articles``, grouping by the canonical ``label``.

    The threshold is the exact kth smallest of the ``n`` shares, where ``k = floor((n + 1) * (1 - level))``. If there
    are too few articles for ``k`` to reach 1, the threshold is 0 and the category is in every prediction set.
    """
    alpha = 1 - Fraction(str(level))
    if not 0 <= alpha < 1:
        raise ValueError(f"The level must be above 0 and at most 1, not {level}.")
    label_shares = labelled.select(
        F.col("label").alias("category"), _element_for_label("shares").alias("share")
    ).dropna()
    # Most articles have one of a few share values, so pre-aggregate before sorting.
    counts = label_shares.groupBy("category", "share").count()
    ranked = with_running_aggregates(
        counts,
        ["category"],
        F.floor(F.col("share") * _NUM_RANGES),
        ["share"],
        smaller=(F.sum, F.col("count")),
    ).fillna(0, ["smaller"])
    category_sizes = counts.groupBy("category").agg(F.sum("count").alias("articles"))
    k_numerator = (F.col("articles") + 1).cast("decimal(19,0)") * alpha.numerator
    within_k = F.col("smaller") < F.call_function(
        "div", k_numerator, F.lit(alpha.denominator)
    )
    by_category = ranked.join(F.broadcast(category_sizes), "category").groupBy(
        "category", "articles"
    )
    return fill_missing_categories(
        by_category.agg(F.max(F.when(within_k, F.col("share"))).alias("threshold"))
    )


def predict_sets(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``verdicts``: one struct per ``category`` with its ``share``, ``threshold`` and ``included`` flag.

    Categories missing from ``thresholds`` are always included in the prediction set.
    """
    threshold_aggs = (
        F.max(F.when(F.col("category") == name, F.col("threshold")))
        for name in CATEGORIES
    )
    threshold_array = thresholds.agg(
        F.array(*(F.coalesce(threshold, F.lit(0.0)) for threshold in threshold_aggs))
    ).scalar()

    def build_verdict(category: Column, index: Column) -> Column:
        share = F.col("shares")[index]
        threshold = F.col("_limits")[index]
        fields = (
            category.alias("category"),
            share.alias("share"),
            threshold.alias("threshold"),
        )
        return F.struct(*fields, (share >= threshold).alias("included"))

    verdicts = F.transform(label_array(CATEGORIES), build_verdict)
    return df.withColumn("_limits", threshold_array).select(
        *df.columns, verdicts.alias("verdicts")
    )


def compute_set_coverage(predictions: DataFrame) -> DataFrame:
    """Compute the empirical coverage and mean prediction set size for each true ``label``."""
    included = F.col("verdicts.included")
    counts = predictions.groupBy(F.col("label").alias("category")).agg(
        F.count("*").alias("articles"),
        F.count_if(_element_for_label(included)).alias("covered"),
        F.sum(F.size(F.array_remove(included, False))).alias("members"),
    )
    metrics = {
        "coverage": F.try_divide("covered", "articles"),
        "mean_set_size": F.try_divide("members", "articles"),
    }
    return fill_missing_categories(counts).withColumns(metrics).drop("members")


def _element_for_label(per_category: Column | str) -> Column:
    """Return the array element for the row's ``label``, or null if the label is not one of the six categories."""
    return F.get(per_category, (label_rank(F.col("label"), CATEGORIES) - 1).cast("int"))
