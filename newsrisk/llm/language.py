"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists a text's top n-grams in descending order of frequency. The distance from a document to a language is
the out-of-place measure: the sum of the rank differences of the document's n-grams between the two profiles.
"""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.corpus import (
    UNDETERMINED_LANG,
    broadcast_model,
    map_texts,
    per_language,
    concat_ranges,
    slices,
    sanitize_text,
)
from newsrisk.operators.groups import top_n_per_key
from newsrisk.sources.folders import materialize

PROFILE_SIZE = 1000

# An n-gram of up to three code points is packed into one integer, using 21 bits per code point.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_CHARS_AT_ONCE = 2**18

NgramCounts = tuple[np.ndarray, np.ndarray]


def learn_profiles(docs: DataFrame, profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Return one row per ``lang`` in ``docs``, with the ``profile_size`` most frequent ``ngrams`` across its texts.

    N-grams have one to three characters, and ties are broken by length, then by code point. Rows with a null language
    or no letters contribute nothing, and duplicate rows are counted each time. Other columns are ignored.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for batch in slices(batches, 8 * 2**20):
            grouped = (
                pa.table(batch)
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
            )
            for lang, texts in zip(grouped["lang"], grouped["text_list"]):
                ngrams, counts = counter.count(" ".join(texts.as_py()))
                yield pa.record_batch(
                    [pa.repeat(lang, len(ngrams)), ngrams, counts],
                    names=["lang", "ngram", "n"],
                )

    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, ngram long, n long"
    )
    totals = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked = top_n_per_key(
        totals, ["lang"], [F.desc("n"), "ngram"], profile_size, "rank"
    )
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    return materialize(
        ranked.groupBy("lang").agg(sorted_ngrams.alias("ngrams")), "language-profiles"
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Predict the nearest language for each row, returning ``doc_id``, ``lang_pred``, ``score`` and ``margin``.

    An n-gram missing from a language's profile has a penalty of ``profile_size``. The score is
    ``1 - distance / max_distance``, and the margin is the gap to the second-best score. Ties go to the language that
    sorts first by code point.

    The result is ``und`` with score 0 if the text is null or has no letters, or if there are no profiles. Long texts
    are not truncated. Predictions depend only on the text, so duplicate rows get the same result, IDs may be null and
    other columns are ignored. Empty input produces empty output.
    """
    model = broadcast_model(docs, ProfileIndex(per_language(profiles), profile_size))
    return map_texts(
        docs,
        lambda text: model.value.identify(text),
        "lang_pred string, score double, margin double",
    )


def spell(ngram: int) -> str:
    """Decode a packed n-gram into its characters. A space marks a word boundary."""
    codes = (
        ngram >> shift & 2**_CODE_POINT_BITS - 1
        for shift in (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
    )
    return "".join(chr(code) for code in codes if code)


class NgramCounter:
    """Counts character n-grams in words, which are lowercased, space-padded runs of letters and combining marks."""

    def __init__(self):
        self._folded = np.zeros(0, np.int32)

    def count(self, text: str) -> NgramCounts:
        """Return the text's distinct n-grams in ascending order, with their counts."""
        padded = f" {text}  "
        starts = range(0, len(text) + 1, _CHARS_AT_ONCE)
        chunk_results = (
            self._count_part(padded[start : start + _CHARS_AT_ONCE + 2])
            for start in starts
        )
        ngrams, counts = next(chunk_results)
        for chunk_ngrams, chunk_counts in chunk_results:
            ngrams, inverse = np.unique(
                np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, chunk_counts])
            ).astype(np.int64)
        return ngrams, counts

    def _count_part(self, chunk: str) -> NgramCounts:
        """Count the n-grams that start before the chunk's last two characters."""
        codes = self._fold(np.frombuffer(chunk.encode("utf-32-le"), np.uint32)).astype(
            np.int64
        )
        first = codes[:-2]
        second = codes[1:-1]
        third = codes[2:]
        bigrams = first << _CODE_POINT_BITS | second
        first_in_word = first != _SPACE_CODE_POINT
        second_in_word = second != _SPACE_CODE_POINT
        ngrams = [
            first[first_in_word],
            bigrams[first_in_word | second_in_word],
            (bigrams << _CODE_POINT_BITS | third)[second_in_word],
        ]
        return np.unique(np.concatenate(ngrams), return_counts=True)

    def _fold(self, codes: np.ndarray) -> np.ndarray:
        """Lowercase letters and marks and map other code points to spaces, using a lazily populated lookup table."""
        if (pad_width := int(codes.max()) + 1 - len(self._folded)) > 0:
            self._folded = np.pad(self._folded, (0, pad_width))
        folded = self._folded.take(codes)
        if folded.all():
            return folded
        for code in np.unique(codes[folded == 0]).tolist():
            self._folded[code] = (
                ord(chr(code).lower()[0])
                if unicodedata.category(chr(code))[0] in "LM"
                else _SPACE_CODE_POINT
            )
        return self._folded.take(codes)


class ProfileIndex:
    """An inverted index of all profiles, sorted by n-gram so that scoring a document reads only matching entries."""

    def __init__(self, profiles: list[dict], profile_size: int):
        self._languages = [profile["lang"] for profile in profiles]
        self._size = profile_size
        self._counter = NgramCounter()
        ngram_arrays = [
            np.array(profile["ngrams"][:profile_size], np.int64) for profile in profiles
        ]
        lengths = np.array([len(ngrams) for ngrams in ngram_arrays], np.int64)
        ngrams = np.concatenate([np.zeros(0, np.int64), *ngram_arrays])
        order = np.argsort(ngrams)
        self._ngrams = ngrams[order]
        self._owners = np.repeat(np.arange(len(ngram_arrays), dtype=np.int32), lengths)[
            order
        ]
        self._ranks = concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32)[
            order
        ]

    def identify(self, text: str) -> tuple[str, float, float]:
        """Return the text's predicted language, score and margin."""
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANG, 0.0, 0.0
        ngrams, counts = self._counter.count(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        match_starts = np.searchsorted(self._ngrams, profile)
        match_counts = np.searchsorted(self._ngrams, profile, "right") - match_starts
        match_indices = concat_ranges(match_starts, match_counts)
        rank_diffs = np.abs(
            self._ranks[match_indices]
            - np.repeat(np.arange(len(profile)), match_counts)
        )
        similarities = np.bincount(
            self._owners[match_indices],
            self._size - rank_diffs,
            len(self._languages) + 1,
        )
        second_score, best_score = np.sort(similarities)[-2:] / (
            self._size * len(profile)
        )
        return (
            self._languages[similarities.argmax()],
            float(best_score),
            float(best_score - second_score),
        )
