"""Supervised learning on labelled rows: discriminative terms, impact priors and a text classifier.

Inputs named ``examples`` have a ``label`` column and a ``features`` column, an array of distinct strings.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.functions.labels import IMPACT_AREAS, argmax_label, label_array, percent
from newsrisk.functions.text import tokenize
from newsrisk.operators.evaluate import fill_missing_categories, with_standard_labels
from newsrisk.operators.groups import join_reference_table, top_n_per_key

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Weights are stored as integer millionths. Integer sums don't depend on row order, so predictions are deterministic.
_WEIGHT_UNITS = 1_000_000


def word_features(text: Column | str) -> Column:
    """Return the distinct tokens of a text."""
    return F.array_distinct(tokenize(text))


def train_test_split_by_time(time_col: str, test_from: datetime) -> Column:
    """Assign labelled rows before ``test_from`` to the training split and the rest to test, to mirror production."""
    return (
        F.when(F.col("label").isNull(), UNLABELLED)
        .when(F.col(time_col) < test_from, TRAIN)
        .otherwise(TEST)
    )


def _count_per_label(labels: Sequence) -> Column:
    """Aggregate rows into an array with one count per label."""
    return F.array(*(F.count_if(F.col("label") == label) for label in labels))


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _count_features(examples: DataFrame, labels: Sequence) -> DataFrame:
    """Count the examples that contain each feature, by label."""
    features = examples.select(
        "label", F.explode(F.array_compact("features")).alias("term")
    )
    return features.groupBy("term").agg(_count_per_label(labels).alias("counts"))


def compute_term_weights(
    examples: DataFrame, labels: Sequence, min_examples: int = 3
) -> DataFrame:
    """Return the features that are more frequent within a label than outside it: label, term, articles and ``weight``.

    The weight is the log ratio of the two smoothed frequencies. ``odds`` sorts a label's terms in the same order as
    the weight, but equal fractions produce exactly equal values.
    """
    counts = _count_features(examples, labels).withColumn(
        "sizes", examples.agg(_count_per_label(labels)).scalar()
    )
    exploded = counts.select("*", F.posexplode("counts").alias("index", "articles"))
    label_size = F.get("sizes", "index")
    in_label = F.col("articles") + 1
    out_of_label = _array_sum("counts") - F.col("articles") + 1
    odds = in_label / out_of_label
    prior_odds = (label_size + 2) / (_array_sum("sizes") - label_size + 2)
    return exploded.filter(
        (F.col("articles") >= min_examples) & (odds > prior_odds)
    ).select(
        F.get(label_array(labels), "index").alias("label"),
        "term",
        "articles",
        F.log(odds / prior_odds).alias("weight"),
        odds.alias("odds"),
    )


def get_top_terms(
    examples: DataFrame, labels: Sequence[str], top_n: int = 25
) -> DataFrame:
    """Return each label's ``top_n`` features by ``compute_term_weights``, ranked in ``term_rank``."""
    top = top_n_per_key(
        compute_term_weights(examples, labels),
        ["label"],
        [F.desc("odds"), "term"],
        top_n,
        "term_rank",
    )
    return top.select("label", "term_rank", "term", "articles", "weight")


def impact_priors(events: DataFrame) -> DataFrame:
    """Return the event count for each category and area, and the area's add-one smoothed conditional probability."""
    valid = with_standard_labels(events).filter("valid")
    examples = valid.select(
        F.col("category_label").alias("category"), F.col("area_label").alias("label")
    )
    counts = fill_missing_categories(
        examples.groupBy("category").agg(_count_per_label(IMPACT_AREAS).alias("counts"))
    )
    filled = counts.withColumn(
        "counts",
        F.coalesce("counts", F.array_repeat(F.lit(0).cast("long"), len(IMPACT_AREAS))),
    )
    return filled.select("*", F.posexplode("counts").alias("index", "events")).select(
        "category",
        F.get(label_array(IMPACT_AREAS), "index").alias("area"),
        "events",
        ((F.col("events") + 1) / (_array_sum("counts") + len(IMPACT_AREAS))).alias(
            "probability"
        ),
    )


@dataclass(frozen=True)
class ComplementNaiveBayes:
    """Complement naive Bayes classifier (Rennie et al., 2003), which is robust to class imbalance.

    Training is one aggregation and the model is an ordinary table with a row per feature, so the vocabulary is
    neither capped nor hashed. ``default`` is predicted if there was no training data.
    """

    labels: Sequence[str]
    default: str

    def train(self, examples: DataFrame) -> DataFrame:
        """Return the model table: each ``term`` with its per-label ``weights``, null for a label without examples."""
        counts = _count_features(self._with_constant(examples), self.labels)
        totals = counts.agg(
            F.struct(
                F.array(
                    *(
                        F.sum(F.col("counts")[index])
                        for index in range(len(self.labels))
                    )
                ).alias("counts"),
                F.count("*").alias("terms"),
            )
        )

        def compute_weight(count: Column, total: Column) -> Column:
            complement = _array_sum("counts") - count + 1
            complement_total = (
                _array_sum("totals.counts") - total + F.col("totals.terms")
            )
            return F.when(
                total > 0,
                F.round(_WEIGHT_UNITS * F.log(complement_total / complement)).cast(
                    "long"
                ),
            )

        weights = F.zip_with("counts", "totals.counts", compute_weight)
        return counts.withColumn("totals", totals.scalar()).select(
            "term", weights.alias("weights")
        )

    def predict(self, df: DataFrame, keys: list[str], model: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``prediction`` and its ``confidence``, the softmax of the label's score."""
        columns = df.drop("features").columns
        features = self._with_constant(df).select(
            *columns, F.explode_outer("features").alias("term")
        )
        # Words are not independent evidence; without this damping nearly every confidence would be 1.
        scale = _WEIGHT_UNITS * F.sqrt(F.count("weights")) / 2
        scores = F.array(
            *(
                F.try_divide(F.sum(F.col("weights")[index]), scale)
                for index in range(len(self.labels))
            )
        )
        scored = (
            join_reference_table(features, model, ["term"], keys)
            .groupBy(*columns)
            .agg(scores.alias("scores"))
        )
        exp_scores = F.transform(
            F.array_compact("scores"),
            lambda score: F.exp(score - F.array_max("scores")),
        )
        confidence = F.try_divide(
            F.lit(1.0), F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x)
        )
        return scored.select(
            *columns,
            F.coalesce(argmax_label("scores", self.labels), F.lit(self.default)).alias(
                "prediction"
            ),
            F.coalesce(confidence, F.lit(0.0)).alias("confidence"),
        )

    @staticmethod
    def _with_constant(df: DataFrame) -> DataFrame:
        """Add a constant bias feature to every row, so that a text with no known words gets a frequent label."""
        return df.withColumn(
            "features", F.array_append(F.coalesce("features", F.array()), "")
        )


def compute_split_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy over the labelled rows of each ``split``."""
    return (
        predictions.filter(F.col("label").isNotNull())
        .groupBy("split")
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        )
        .withColumn("accuracy_pct", percent(F.col("correct"), F.col("examples")))
    )
