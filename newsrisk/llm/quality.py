"""Filter out documents whose character or common-word distributions match no language.

Prose in a given language has stable proportions of letters, capitals, digits, punctuation and common words. Tables,
all-caps text, symbol-heavy noise and keyword lists do not. Reference profiles are learned from the corpus itself, and
documents are compared with them by Jensen-Shannon distance. All logic uses native Spark expressions.

Texts are split into two folds (``half``) by hash, and each fold is evaluated against the other's profiles. A text is
therefore never scored against itself or its duplicates, and its own ``lang`` does not affect its result.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.llm.corpus import (
    IDENTITY_COLUMNS,
    UNDETERMINED_LANG,
    WORD_PATTERN,
    bind_once,
    digest,
    join_by_identity,
    sanitize_text,
    split_words,
)
from newsrisk.operators.groups import first_row_per_key, top_n_per_key, skew_safe_join
from newsrisk.sources.folders import materialize

SYMBOLS = "#*$%&|<>"
# Uppercase letters; digits; periods, commas and the like; exclamation and question marks; quotes, brackets and dashes.
# The histogram has three more classes: whitespace, all other letters, and everything else.
CHAR_CLASS_PATTERNS = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    ".,;:、。，",
    "!?¡¿",
    r"'\"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}",
)
NUM_CHAR_CLASSES = len(CHAR_CLASS_PATTERNS) + 3
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Java regex matches a class of single ASCII characters with one lookup, but tests ranges and properties sequentially.
_PLAIN_ASCII_PATTERN = f"[ {string.ascii_lowercase}]+"
_PLAIN_TEXT_PATTERN = r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# There is one reference profile per fold, language and script. Its id is the hash of these keys.
_REFERENCE_KEYS = ["half", "lang", "script"]
# Scripts are identified by blocks of 128 code points. East Asian scripts, which are mixed within a text, start here.
_EAST_ASIAN_BLOCK = 0x60
# Words are hashed into this many buckets and counted only if they share a bucket with a common word.
_NUM_WORD_BUCKETS = 2**16


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet. Distances use base-2 logarithms, so they range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    max_word_distance: float = 0.22
    # Shorter texts skip the corresponding histogram check because the sample is too small.
    min_words_for_classes: int = 30
    min_words_for_words: int = 80
    # Each limit is widened by this multiple of the divergence expected from sampling noise in the text and the profile.
    chance_allowance: float = 1.5
    # Number of words per language in the word histogram, ranked by document frequency and then by total count.
    common_words: int = 20
    # A profile whose common words have a lower total share is not natural language and is not used for the word check.
    min_common_share: float = 0.1


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return counts, distances and the filter result for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed`` flags documents with too few words, or too many words in repeated trigrams. Any other document is
    ``kept`` unless a histogram is too far from that of ``reference_lang``: the nearest language by common words, among
    those it shares a common word with and the largest ones. ``reject_reason`` names the first failed rule.

    Null text is treated as empty, has zero counts and fails the base rules; long text is not truncated. A wrong or null
    ``lang`` is not penalized, and a rare one is not exempt: a language missing from the other fold gets ``odd_words``.
    Text in a script with no profile is evaluated on character classes only. With no profile at all, distances are null
    and only the base rules apply. Ties between words or languages are broken by code point order. Duplicate rows get
    the same result, other columns are ignored, and empty input produces empty output.
    """
    texts = (
        docs.select(
            "doc_id",
            digest(),
            _language_or_default().alias("lang"),
            sanitize_text().alias("text"),
        )
        .withColumns(
            {"half": F.col("digest") < 0, "script": _detect_script(F.col("text"))}
        )
        .withColumn("reference", F.xxhash64(*_REFERENCE_KEYS))
    )
    word_lists = materialize(_find_common_words(texts, thresholds), "common-words")
    buckets = (
        word_lists.select(F.explode(F.transform("words", _word_bucket)))
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )
    indexed = _compute_text_metrics(texts, sorted(buckets), thresholds).withColumn(
        "row", F.monotonically_increasing_id()
    )
    metrics = materialize(indexed, "quality-measures")
    profiles = materialize(
        _build_reference_profiles(
            metrics.filter(~F.col("base_failed")), word_lists, thresholds
        ),
        "references",
    )

    is_class_outlier, is_word_outlier = _outlier_flags(thresholds)
    reject_reason = (
        F.when(F.col("n_words") < thresholds.min_words, "too_short")
        .when(F.col("base_failed"), "repetitive")
        .when(is_class_outlier, "odd_characters")
        .when(is_word_outlier, "odd_words")
    )
    joined = metrics.join(
        _find_nearest_reference(metrics, profiles, thresholds), "row", "left"
    )
    class_distance = jensen_shannon_distance(
        F.col("class_shares"), F.col("usual_classes")
    )
    return joined.withColumn("class_distance", class_distance).select(
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        reject_reason.isNull().alias("kept"),
        reject_reason.alias("reject_reason"),
        "reference_lang",
        "class_distance",
        "word_distance",
        "digest",
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all columns unchanged."""
    return join_by_identity(
        docs,
        evaluate_quality(docs, thresholds)
        .filter(~F.col("kept"))
        .select(*IDENTITY_COLUMNS),
        "left_anti",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1."""
    return _divergence_to_distance(
        _array_sum(F.zip_with(left, right, _js_divergence_term))
    )


def _js_divergence_term(p: Column, q: Column) -> Column:
    """Return the contribution of one bin with probabilities ``p`` and ``q`` to the Jensen-Shannon divergence."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    return (kl_term(p, q) + kl_term(q, p)) / 2


def _divergence_to_distance(divergence: Column) -> Column:
    """Return the square root of the divergence, which rounding can make slightly negative for equal distributions."""
    return F.sqrt(F.abs(divergence))


def _language_or_default() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))


def _detect_script(text: Column) -> Column:
    """Return the block of the middle non-Latin letter if such letters are over a third of the text, otherwise 0."""
    one_third = F.length(text) / 3
    non_latin = F.regexp_replace(text, r"[\P{L}\p{IsLatin}]+", "")
    block = F.shiftright(
        F.ascii(F.substring(non_latin, F.shiftright(F.length(non_latin), 1) + 1, 1)), 7
    )
    # Non-Latin letters are multibyte, so checking the byte length first skips the regex for most texts.
    is_non_latin = (F.octet_length(text) - F.length(text) > one_third) & (
        F.length(non_latin) > one_third
    )
    return F.when(is_non_latin, F.least(block, F.lit(_EAST_ASIAN_BLOCK))).otherwise(0)


def _word_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(_NUM_WORD_BUCKETS - 1)


def _find_common_words(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the common ``words`` of each reference profile, with no length filter or normalization.

    Document frequency is approximated with a 64-bit bitmap in which each distinct text sets one bit. This keeps a
    heavily duplicated text from pushing its own words onto the list.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("digest").bitwiseAND(63).cast("int")
    ).alias("bit")
    tokens = texts.select("reference", bit, "text").withColumn(
        "word", F.explode(split_words(F.col("text")))
    )
    counts = tokens.groupBy("reference", "word").agg(
        F.bit_count(F.bit_or("bit")).alias("bits"), F.count("*").alias("n")
    )
    order = [F.desc("bits"), F.desc("n"), "word"]
    top_words = top_n_per_key(
        counts.filter(F.col("bits") > 1),
        ["reference"],
        order,
        thresholds.common_words,
        "rank",
    )
    return top_words.groupBy("reference").agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )


def _compute_text_metrics(
    texts: DataFrame, buckets: list[int], thresholds: QualityThresholds
) -> DataFrame:
    """Compute each text's counts and histograms using only row-level expressions."""
    text = F.col("text")
    words = F.col("words")
    marks = F.col("marks")
    # Plain letters and spaces make up most of a text, so strip them before counting the other classes.
    tokenized = texts.withColumns(
        {
            "words": split_words(text),
            "marks": F.regexp_replace(
                F.regexp_replace(text, _PLAIN_ASCII_PATTERN, ""),
                _PLAIN_TEXT_PATTERN,
                "",
            ),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    # Spark only applies codegen to sorts outside a lambda, so the sorted arrays get their own columns.
    sorted_cols = {
        "keys": F.sort_array(
            bind_once(F.transform(words, lambda word: F.xxhash64(word)), _trigram_keys)
        ),
        "common": F.sort_array(
            F.filter(words, lambda word: _word_bucket(word).isin(buckets))
        ),
    }
    trigrams = F.sort_array(_candidate_duplicate_trigrams(words, F.col("keys")))
    counts = (
        tokenized.withColumns(sorted_cols)
        .withColumn("windows", trigrams)
        .select(
            *IDENTITY_COLUMNS,
            *_REFERENCE_KEYS,
            "reference",
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            _count_chars(SYMBOLS, marks).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines")))
            .cast("long")
            .alias("n_dup_lines"),
            _count_repeated_words(F.col("windows"))
            .cast("long")
            .alias("n_repeat_words"),
            F.length(text).alias("chars"),
            F.length(marks).alias("mark_chars"),
            F.array(
                *(_count_chars(char_class, marks) for char_class in CHAR_CLASS_PATTERNS)
            ).alias("marked"),
            _value_counts(F.col("common")).alias("word_counts"),
        )
    )
    chars, word_chars, mark_chars, n_words = map(
        F.col, ("chars", "word_chars", "mark_chars", "n_words")
    )
    other_counts = F.array(
        chars - word_chars,
        word_chars - mark_chars,
        mark_chars - _array_sum(F.col("marked")),
    )
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return counts.withColumns(
        {
            "class_shares": F.transform(
                F.concat("marked", other_counts),
                lambda n: n / F.greatest(chars, F.lit(1)),
            ),
            "base_failed": (n_words < thresholds.min_words) | is_repetitive,
        }
    ).drop("chars", "marked", "mark_chars")


def _count_chars(char_class: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _trigram_keys(hashes: Column) -> Column:
    """Build one key per trigram from word hashes: its hash in the high 32 bits and its start index in the low 32."""
    first_hashes = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    return F.transform(
        first_hashes,
        lambda first, i: F.shiftleft(
            F.xxhash64(first, hashes[i + 1], hashes[i + 2]), 32
        )
        + i,
    )


def _candidate_duplicate_trigrams(words: Column, sorted_keys: Column) -> Column:
    """Return the ``text`` and ``start`` of the few trigrams whose hash occurs more than once."""

    def to_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        text = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(text.alias("text"), start.alias("start"))

    return F.transform(
        _filter_adjacent_duplicates(sorted_keys, lambda key: F.shiftright(key, 32)),
        to_trigram,
    )


def _count_repeated_words(sorted_trigrams: Column) -> Column:
    """Count the words covered by a repeated trigram."""
    starts = _filter_adjacent_duplicates(
        sorted_trigrams, lambda trigram: trigram["text"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _filter_adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    def matches_neighbor(value: Column, i: Column) -> Column:
        return (key(value) == key(F.get(sorted_values, i - 1))) | (
            key(value) == key(F.get(sorted_values, i + 1))
        )

    return F.filter(sorted_values, matches_neighbor)


def _value_counts(sorted_values: Column) -> Column:
    """Return a map from each value of a sorted array to its count."""

    def runs_to_map(run_ends: Column) -> Column:
        run_lengths = F.transform(
            run_ends, lambda end, i: end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
        )
        return F.map_from_arrays(
            F.transform(run_ends, lambda end: sorted_values[end]), run_lengths
        )

    run_ends = F.transform(
        sorted_values,
        lambda value, i: F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i),
    )
    return bind_once(F.array_compact(run_ends), runs_to_map)


def _word_distribution(words: Column) -> Column:
    """Return a text's out-of-vocabulary share, followed by the relative frequency of each of ``words``."""
    total = F.greatest("n_words", F.lit(1))
    shares = F.transform(
        words,
        lambda word: F.coalesce(F.try_element_at("word_counts", word), F.lit(0))
        / total,
    )
    return bind_once(
        shares,
        lambda in_vocab: F.array_prepend(
            in_vocab, F.greatest(1 - _array_sum(in_vocab), F.lit(0.0))
        ),
    )


def _build_reference_profiles(
    metrics: DataFrame, word_lists: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Average the histograms of each profile's distinct texts, so duplicates and long texts get no extra weight."""

    def mean_histogram(col_name: str, num_bins: int) -> Column:
        return F.array_compact(
            F.array(*(F.round(F.avg(F.get(col_name, i)), 8) for i in range(num_bins)))
        )

    profile_aggs = [
        mean_histogram("class_shares", NUM_CHAR_CLASSES).alias("usual_classes"),
        mean_histogram("word_shares", thresholds.common_words + 1).alias("usual_words"),
        F.sum("n_words").alias("reference_words"),
    ]
    doc_histograms = skew_safe_join(
        metrics, word_lists, ["reference"], ["row"], "inner"
    ).select(
        "reference",
        *_REFERENCE_KEYS,
        "digest",
        "n_words",
        "class_shares",
        _word_distribution(F.col("words")).alias("word_shares"),
    )
    histograms = materialize(doc_histograms.distinct(), "quality-histograms")
    # Low-quality texts bias the first-pass means, so the final profiles are recomputed without the outliers.
    initial_profiles = materialize(
        histograms.groupBy("reference").agg(*profile_aggs), "rough-references"
    )
    distances = {
        "class_distance": jensen_shannon_distance(
            F.col("class_shares"), F.col("usual_classes")
        ),
        "word_distance": jensen_shannon_distance(
            F.col("word_shares"), F.col("usual_words")
        ),
    }
    is_class_outlier, is_word_outlier = _outlier_flags(thresholds)
    scored = skew_safe_join(
        histograms, initial_profiles, ["reference"], ["digest"], "inner"
    ).withColumns(distances)
    refined_profiles = (
        scored.filter(~is_class_outlier & ~is_word_outlier)
        .groupBy("reference", *_REFERENCE_KEYS)
        .agg(*profile_aggs)
    )
    return refined_profiles.join(word_lists, "reference")


def _find_nearest_reference(
    metrics: DataFrame, profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the nearest profile from the other fold for each ``row``, with ``word_distance`` where applicable.

    A common word missing from a text adds exactly half its share to the divergence, so joining on shared words gives
    the exact distance. Two sentinel join keys also match each text to the largest profile in its script and overall.
    """
    doc_share = F.col("count") / F.greatest("n_words", F.lit(1))
    ref_share = F.col("usual")
    ref_oov_share = F.col("usual_words")[0]
    sentinels = F.format_string(" %s", "script"), F.lit(" ")
    by_size = Window.orderBy(F.desc("reference_words"), *_REFERENCE_KEYS)
    windows = by_size.partitionBy("half", "script"), by_size.partitionBy("half")
    fallback_keys = F.array_compact(
        F.array(
            *(
                F.when(F.row_number().over(w) == 1, key)
                for w, key in zip(windows, sentinels)
            )
        )
    )
    profile_words = (
        profiles.withColumn("held", fallback_keys)
        .select("*", F.posexplode(F.concat("words", "held")).alias("at", "word"))
        .withColumns(
            {"half": ~F.col("half"), "usual": F.get("usual_words", F.col("at") + 1)}
        )
        .select("half", "word", "reference", "usual")
        .fillna(0, ["usual"])
    )
    word_counts = F.map_concat(
        "word_counts", F.create_map(sentinels[0], F.lit(0), sentinels[1], F.lit(0))
    )
    doc_words = metrics.select(
        "row",
        "half",
        "script",
        "n_words",
        F.explode(word_counts).alias("word", "count"),
    )
    grouped = skew_safe_join(
        doc_words, profile_words, ["half", "word"], ["row"], "inner"
    ).groupBy("row", "script", "reference")
    sums = grouped.agg(
        F.sum(doc_share).alias("own"),
        F.sum(_js_divergence_term(doc_share, ref_share) - ref_share / 2).alias(
            "shared"
        ),
    )

    divergence = (
        F.col("shared")
        + (1 - ref_oov_share) / 2
        + _js_divergence_term(F.greatest(1 - F.col("own"), F.lit(0.0)), ref_oov_share)
    )
    is_comparable = (F.col("script") == F.col("reference_script")) & (
        1 - ref_oov_share >= thresholds.min_common_share
    )
    prefixed_profiles = profiles.withColumnsRenamed(
        {name: f"reference_{name}" for name in _REFERENCE_KEYS}
    )
    distances = skew_safe_join(
        sums, prefixed_profiles, ["reference"], ["row"], "inner"
    ).select(
        "row",
        "reference_lang",
        "reference_script",
        "reference_words",
        "usual_classes",
        F.when(is_comparable, _divergence_to_distance(divergence)).alias(
            "word_distance"
        ),
        (F.col("script") != F.col("reference_script")).alias("is_foreign"),
    )
    excess = F.round(
        F.col("word_distance") ** 2
        - _sampling_tolerance(
            thresholds.common_words + 1, "reference_words", thresholds
        ),
        12,
    )
    return first_row_per_key(
        distances,
        ["row"],
        ["is_foreign", excess.isNull(), excess, "reference_lang", "reference_script"],
    )


def _sampling_tolerance(
    num_bins: int, word_count_col: str, thresholds: QualityThresholds
) -> Column:
    """Return the tolerance for divergence caused by sampling noise, given the sample size in ``word_count_col``."""
    return (
        thresholds.chance_allowance
        * (num_bins - 1)
        / (8 * math.log(2) * F.greatest(word_count_col, F.lit(1)))
    )


def _outlier_flags(thresholds: QualityThresholds) -> tuple[Column, Column]:
    """Return two flags: whether the character-class distance and the common-word distance exceed their limits."""

    def exceeds_limit(
        distance_col: str, limit: float, num_bins: int, min_words: int
    ) -> Column:
        tolerance = _sampling_tolerance(
            num_bins, "n_words", thresholds
        ) + _sampling_tolerance(num_bins, "reference_words", thresholds)
        return (F.col("n_words") >= min_words) & (
            F.col(distance_col) ** 2 > limit**2 + tolerance
        )

    return (
        exceeds_limit(
            "class_distance",
            thresholds.max_class_distance,
            NUM_CHAR_CLASSES,
            thresholds.min_words_for_classes,
        ),
        exceeds_limit(
            "word_distance",
            thresholds.max_word_distance,
            thresholds.common_words + 1,
            thresholds.min_words_for_words,
        ),
    )
