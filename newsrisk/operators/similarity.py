"""Exact edit-distance join using q-grams with prefix filtering (Xiao, Wang and Lin, 2008).

One edit changes at most ``q`` of a string's q-grams. So under a global q-gram ordering, two strings within ``d`` edits
share one of their first ``q * d + 1`` q-grams. Ordering the rarest first keeps false positives low, and the distance
is computed only for these candidate pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.operators.groups import top_n_per_key, skew_safe_join
from newsrisk.sources.folders import materialize

NGRAM_SIZE = 3
_PADDING = "#" * (NGRAM_SIZE - 1)


@dataclass(frozen=True)
class EditTolerance:
    """Allow one edit per ``characters_per_edit`` code points of a probe, up to ``max_edits``."""

    max_edits: int = 2
    characters_per_edit: int = 5

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.characters_per_edit < NGRAM_SIZE:
            raise ValueError(
                f"With more than one edit in {NGRAM_SIZE} characters, near texts need not share a gram."
            )

    def edits(self, probe: Column | str) -> Column:
        """Return the number of edits allowed for ``probe``."""
        return F.least(
            F.lit(self.max_edits), F.floor(F.length(probe) / self.characters_per_edit)
        ).cast("int")


def fuzzy_join(
    probes: DataFrame, names: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return every (``probe``, ``name``) pair within the tolerance, with its Levenshtein ``distance``.

    Both inputs must be deduplicated, and both are scanned more than once.
    """
    name_ngrams = _explode_ngrams(names.select("name"), "name")
    ngram_counts = name_ngrams.groupBy("gram").agg(F.count("*").alias("holders"))
    index = _select_prefix_ngrams(
        name_ngrams, "name", ngram_counts, tolerance
    ).withColumn("length", F.length("name"))

    # Filter out probes that are too long to match any name before exploding them into n-grams.
    max_name_length = names.agg(F.max(F.length("name"))).scalar()
    candidate_probes = probes.select("probe").filter(
        F.length("probe") <= max_name_length + tolerance.max_edits
    )
    allowed_edits = tolerance.edits("probe")
    length = F.length("probe")
    in_prefix = F.col("rank") <= NGRAM_SIZE * allowed_edits + 1
    probe_ngrams = _select_prefix_ngrams(
        _explode_ngrams(candidate_probes, "probe"), "probe", ngram_counts, tolerance
    ).filter(in_prefix & F.isnotnull("holders"))
    probe_keys = probe_ngrams.select(
        "probe",
        "gram",
        F.explode(F.sequence(length - allowed_edits, length + allowed_edits)).alias(
            "length"
        ),
    )
    return (
        skew_safe_join(
            probe_keys,
            materialize(index, "gram-index"),
            ["gram", "length"],
            ["probe"],
            "inner",
        )
        .filter(in_prefix)
        .select(
            "probe",
            "name",
            F.levenshtein("probe", "name", tolerance.max_edits).alias("distance"),
        )
        .filter(F.col("distance").between(0, allowed_edits))
        .distinct()
    )


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    padded = F.concat(F.lit(_PADDING), text_col, F.lit(_PADDING))
    ngrams = F.transform(
        F.sequence(F.lit(1), F.length(text_col) + NGRAM_SIZE - 1),
        lambda start: F.substring(padded, start, NGRAM_SIZE),
    )
    return df.withColumn("gram", F.explode(F.array_distinct(ngrams)))


def _select_prefix_ngrams(
    ngrams: DataFrame, text_col: str, ngram_counts: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return each string's rarest n-grams with their ``rank``. N-grams that occur in no name rank first."""
    with_counts = skew_safe_join(ngrams, ngram_counts, ["gram"], [text_col])
    return top_n_per_key(
        with_counts,
        [text_col],
        ["holders", "gram"],
        NGRAM_SIZE * tolerance.max_edits + 1,
        "rank",
    )
