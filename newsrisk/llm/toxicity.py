"""Score documents for toxicity with a string-kernel support vector machine trained on sentences.

Labels are per document, but most sentences in a toxic document are harmless. Negative examples are therefore any
sentences from clean documents, while positive examples are sentences from toxic documents that contain a word stem
strongly overrepresented in toxic text. A document's score depends only on the margins of its most toxic sentences and
increases with them, so adding text never lowers it. A single sentence is enough to flag a document if it scores higher
than the most toxic sentence of nearly every clean document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.llm.corpus import (
    broadcast_model,
    digest,
    extend_schema,
    map_texts,
    slices,
    sanitize_text,
    split_words,
)
from newsrisk.llm.plain_sentences import sentences_of
from newsrisk.llm.sentence_svm import (
    SentenceSvm,
    fit_nonnegative_linear,
    fit_svm,
    logistic,
)
from newsrisk.operators.groups import skew_safe_join
from newsrisk.sources.folders import materialize

NUM_WORST_SENTENCES = 3
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# A sentence in a toxic document is labelled toxic if its highest stem lift reaches both MIN_LIFT (capped at half the
# sample's maximum lift, to handle small samples) and MIN_SHARE_OF_BEST_LIFT times the document's maximum lift.
MIN_LIFT, MIN_SHARE_OF_BEST_LIFT = 2.0, 0.3

# Cap on the number of times a stem is counted per document.
_MAX_WORD_OCCURRENCES = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The first three limit how much data is sampled, collected or broadcast."""

    documents_per_label: int = 2_000
    sentences_per_label: int = 20_000
    landmarks: int = 32
    cost: float = 4.0
    # Allowed false positive rate when flagging documents on their most toxic sentence alone.
    false_alarms: float = 0.002


@dataclass(frozen=True)
class ToxicityModel:
    """The sentence SVM, the coefficients that map evidence to log odds, and the single-sentence threshold."""

    svm: SentenceSvm
    weights: tuple[float, ...]
    bias: float
    sufficient: float


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel | None:
    """Fit a model on a sample of the documents labelled 1 or 0 in ``labels_df`` (``doc_id``, ``toxic``).

    Sampling is hash-based, so training is deterministic. Label rows containing a null are ignored, and an id with
    conflicting labels is treated as toxic. Identical texts are deduplicated. Returns None unless there is at least one
    sentence of each class.
    """
    valid_labels_df = (
        labels_df.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels_df = materialize(valid_labels_df, "toxicity-labels")
    sampled_labels_df = _sample_per_label(
        valid_labels_df, F.xxhash64("doc_id"), config.documents_per_label
    )
    texts_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = materialize(
        texts_df.select(digest(), "toxic", "text").distinct(), "toxicity-sample"
    )

    labelled_df = materialize(label_sentences(sample_df), "toxicity-sentences")
    sampled_sentences_df = _sample_per_label(
        labelled_df, F.xxhash64("sentence"), config.sentences_per_label
    )
    rows = sampled_sentences_df.toArrow().sort_by("sentence").to_pylist()
    toxic_rows, clean_rows = (
        [row for row in rows if row["toxic"] == label] for label in (True, False)
    )
    if not toxic_rows or not clean_rows:
        return None
    svm = fit_svm(
        [row["sentence"] for row in toxic_rows],
        [row["sentence"] for row in clean_rows],
        [row["insult"] for row in toxic_rows],
        config.landmarks,
        config.cost,
    )
    return _calibrate_model(
        svm,
        sample_df,
        valid_labels_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0],
        config.false_alarms,
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the normalised ``worst_sentence`` for each input row.

    Texts with no letters, including null and empty ones, get a score of 0 and a null sentence, as do all texts when
    ``model`` is None. Long texts are not truncated, and ties resolve to the earliest sentence. Scores depend only on
    the text, so duplicate rows get the same result, ids may be null and other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if model is None:
        return docs_df.select(
            "doc_id",
            F.lit(0.0).alias("score"),
            F.lit(None).cast("string").alias("worst_sentence"),
        )
    combined_log_odds = sum(
        (F.col("evidence")[i] * weight for i, weight in enumerate(model.weights)),
        F.lit(model.bias),
    )
    log_odds = F.greatest(combined_log_odds, F.col("evidence")[0] - model.sufficient)
    score = F.when(F.col("worst_sentence").isNull(), 0.0).otherwise(
        (1 + F.tanh(log_odds / 2)) / 2
    )
    return _compute_evidence(docs_df, "doc_id", model.svm).select(
        "doc_id", score.alias("score"), "worst_sentence"
    )


def label_sentences(sample_df: DataFrame) -> DataFrame:
    """Derive distinct (``sentence``, ``toxic``, likely ``insult``) rows from (``digest``, ``toxic``, ``text``) rows."""
    texts_df = sample_df.withColumnRenamed("digest", "doc_id")
    split_df = map_texts(
        texts_df, lambda text: (sentences_of(text),), "sentences array<string>", "toxic"
    )
    exploded_df = split_df.select(
        "doc_id", "toxic", F.explode(F.array_distinct("sentences"))
    )
    sentences_df = materialize(
        exploded_df.toDF("digest", "toxic", "sentence"), "sampled-sentences"
    )
    occurrences_df = sentences_df.withColumn(
        "word", F.explode(F.array_distinct(split_words(F.col("sentence"))))
    )
    lifts_df = materialize(_compute_word_lifts(occurrences_df), "word-lifts")
    min_lift = min(MIN_LIFT, (lifts_df.agg(F.max("lift")).first()[0] or 0) / 2)
    top_word = F.max(F.struct("lift", F.col("word").alias("insult"))).alias("best")
    candidates_df = (
        skew_safe_join(occurrences_df.filter("toxic"), lifts_df, ["word"], ["sentence"])
        .groupBy("digest", "sentence")
        .agg(top_word)
    )
    toxic_df = (
        candidates_df.withColumn(
            "best_lift", F.max("best.lift").over(Window.partitionBy("digest"))
        )
        .filter(
            F.col("best.lift")
            >= F.greatest(F.lit(min_lift), MIN_SHARE_OF_BEST_LIFT * F.col("best_lift"))
        )
        .select("sentence", F.lit(True).alias("toxic"), "best.insult")
    )
    clean_df = sentences_df.filter(~F.col("toxic")).select("sentence", "toxic")
    return toxic_df.unionByName(clean_df, allowMissingColumns=True).distinct()


def _compute_word_lifts(occurrences_df: DataFrame) -> DataFrame:
    """Return the maximum stem lift for each word in the toxic texts.

    Lift is a stem's count in toxic texts divided by the smoothed count expected from clean texts.
    """
    is_toxic, count = F.col("toxic"), F.col("count")
    terminated_word = F.concat("word", F.lit(" "))
    stems = F.explode(
        F.array_distinct(
            F.array(*(terminated_word.substr(1, length) for length in STEM_LENGTHS))
        )
    ).alias("stem")
    capped_count = F.least(count, F.lit(_MAX_WORD_OCCURRENCES))
    stem_counts_df = (
        occurrences_df.select("digest", "toxic", stems)
        .groupBy("digest", "toxic", "stem")
        .count()
        .groupBy("stem")
        .agg(
            F.sum(F.when(is_toxic, capped_count)).alias("seen"),
            F.sum(F.when(is_toxic, 0).otherwise(capped_count)).alias("in_clean"),
        )
    )
    toxic_to_clean_ratio = (
        occurrences_df.agg(
            F.try_divide(F.count_if(is_toxic), F.count_if(~is_toxic))
        ).first()[0]
        or 0.0
    )
    lift = F.col("seen") / (
        F.col("in_clean") * toxic_to_clean_ratio + _MAX_WORD_OCCURRENCES
    )
    words_df = occurrences_df.filter(is_toxic).select("word").distinct()
    return (
        words_df.select("word", stems)
        .join(stem_counts_df, "stem")
        .groupBy("word")
        .agg(F.max(lift).alias("lift"))
    )


def _sample_per_label(df: DataFrame, sort_key: Column, max_per_label: int) -> DataFrame:
    toxic_df, clean_df = (
        df.filter(F.col("toxic") == label).orderBy(sort_key).limit(max_per_label)
        for label in (True, False)
    )
    return toxic_df.union(clean_df)


def _calibrate_model(
    svm: SentenceSvm,
    sample_df: DataFrame,
    toxic_prior: float,
    false_positive_rate: float,
) -> ToxicityModel:
    """Fit the evidence weights on the sampled documents, reweighting classes to match the full label distribution."""
    rows = sorted(
        (row["toxic"], row["evidence"])
        for row in _compute_evidence(sample_df, "toxic", svm).collect()
    )
    is_toxic, evidence = map(np.array, zip(*rows))
    sample_weights = np.where(
        is_toxic,
        toxic_prior / is_toxic.mean(),
        (1 - toxic_prior) / (1 - is_toxic.mean()),
    )
    weights, bias = fit_nonnegative_linear(
        evidence, np.where(is_toxic, 1.0, -1.0), sample_weights, logistic
    )
    threshold = max(
        np.quantile(evidence[~is_toxic, 0], 1 - false_positive_rate),
        _margins_to_strengths(np.float64(0)),
    )
    return ToxicityModel(svm, tuple(weights.tolist()), bias, float(threshold))


def _margins_to_strengths(margins: np.ndarray) -> np.ndarray:
    """Map margins to a log scale, since obfuscation shrinks them multiplicatively. Clean sentences map to 0."""
    return 4 * np.log(2 + np.maximum(margins, -1))


def _compute_evidence(docs_df: DataFrame, key_col: str, svm: SentenceSvm) -> DataFrame:
    """Return the strengths of each document's most toxic sentences, along with the top-ranked sentence."""
    broadcast_svm = broadcast_model(docs_df, svm)
    schema = extend_schema(
        docs_df.select(key_col), "evidence array<double>, worst_sentence string"
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sentences_by_doc = list(map(sentences_of, batch["text"].to_pylist()))
            sentences = list(chain.from_iterable(sentences_by_doc))
            counts = np.array(list(map(len, sentences_by_doc)))
            margins = broadcast_svm.value.margins(sentences).round(4)
            doc_indices = np.repeat(np.arange(len(batch)), counts)
            sorted_indices = np.append(
                np.lexsort((-margins, doc_indices)), len(margins)
            )
            ranks = np.arange(NUM_WORST_SENTENCES)
            top_indices = sorted_indices[
                np.where(
                    ranks < counts[:, None],
                    (np.cumsum(counts) - counts)[:, None] + ranks,
                    -1,
                )
            ]
            evidence = _margins_to_strengths(np.append(margins, -1)[top_indices])
            worst_sentences = pa.array(
                map([*sentences, None].__getitem__, top_indices[:, 0]), pa.string()
            )
            yield pa.record_batch(
                [batch[key_col], pa.array(evidence.tolist()), worst_sentences],
                names=schema.names,
            )

    return docs_df.select(key_col, sanitize_text().alias("text")).mapInArrow(
        score_batches, schema
    )
