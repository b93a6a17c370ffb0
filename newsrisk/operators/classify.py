"""Rule-based classification of categories, impact areas and supply chains using a weighted lexicon."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.functions.labels import (
    IMPACT_AREAS,
    CATEGORIES,
    OTHERS_CATEGORY,
    UNCLEAR_AREA,
    UNSPECIFIED_REASON,
    argmax_label,
    label_array,
)
from newsrisk.functions.text import (
    WORD_CHAR_CLASS,
    remove_symbols,
    sentences,
    normalize_whitespace,
    normalize_term,
)
from newsrisk.operators.groups import flag_top_fraction
from newsrisk.operators.terms import TermDictionary, passthrough_aggs
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import materialize

CATEGORY_KIND = "category"
AREA_KIND = "area"
CHAIN_KIND = "chain"


def build_term_dictionary(lexicon: DataFrame, *kinds: str) -> TermDictionary:
    """Build a dictionary of the lexicon terms of the given kinds."""
    return TermDictionary(
        lexicon.filter(F.col("kind").isin(*kinds)).select(
            "term", "kind", "label", "weight"
        )
    )


def _with_term_hits(
    df: DataFrame, keys: list[str], lexicon: DataFrame, text: Column | str, *kinds: str
) -> DataFrame:
    """Add a ``_<kind>_hits`` array per kind, with one lexicon entry for each term occurrence in the text."""
    entry = F.col("entry")
    hit_aggs = (
        F.collect_list(F.when(entry["kind"] == kind, entry)).alias(f"_{kind}_hits")
        for kind in kinds
    )
    return (
        build_term_dictionary(lexicon, *kinds)
        .hits(df, keys, text)
        .groupBy(*keys)
        .agg(*passthrough_aggs(df, keys), *hit_aggs)
    )


def _sum_weights_by_label(entries: Column | str, labels: Sequence[str]) -> Column:
    """Sum an array of (label, weight) entries into an array of totals, ordered like ``labels``."""

    def sum_weights(label: Column) -> Column:
        weights = F.filter(entries, lambda entry: entry["label"] == label)["weight"]
        return F.aggregate(
            F.array_compact(weights),
            F.lit(0).cast("long"),
            lambda acc, weight: acc + weight,
        )

    return F.transform(label_array(labels), sum_weights)


def winner(totals_col: str, labels: Sequence[str], default: str) -> Column:
    """Return the label with the highest total, or ``default`` if none is positive. Ties go to the earlier label."""
    return F.when(
        F.array_max(totals_col) > 0, argmax_label(totals_col, labels)
    ).otherwise(default)


def _with_category(hits: DataFrame) -> DataFrame:
    scored = hits.withColumn(
        "_category_totals", _sum_weights_by_label("_category_hits", CATEGORIES)
    )
    return scored.withColumn(
        "category", winner("_category_totals", CATEGORIES, OTHERS_CATEGORY)
    )


def with_category_totals(
    df: DataFrame, keys: list[str], lexicon: DataFrame, text: Column | str = "summary"
) -> DataFrame:
    """Add ``totals``, the sum of term weights in ``text`` per category. ``keys`` must uniquely identify rows."""
    hits = _with_term_hits(df, keys, lexicon, text, CATEGORY_KIND)
    return hits.select(
        *df.columns, _sum_weights_by_label("_category_hits", CATEGORIES).alias("totals")
    )


def classify(
    df: DataFrame, keys: list[str], lexicon: DataFrame, text: Column | str = "summary"
) -> DataFrame:
    """Add the highest-scoring ``category`` for ``text``, its ``score`` and its ``margin`` over the runner-up.

    Negative totals are clipped to 0, and text with no positive score is classified as Others. ``keys`` must uniquely
    identify rows.
    """
    best, second = (
        F.greatest(F.sort_array("_category_totals", asc=False)[index], F.lit(0))
        for index in (0, 1)
    )
    classified = _with_category(_with_term_hits(df, keys, lexicon, text, CATEGORY_KIND))
    return classified.select(
        *df.columns, "category", best.alias("score"), (best - second).alias("margin")
    )


def _build_prior_offsets(priors: DataFrame) -> DataFrame:
    """Build ``_given``, an array of prior weights by area, for each category. The taxonomy bounds this at six rows."""
    valid_priors = priors.filter(
        F.col("category").isin(*CATEGORIES) & F.col("area").isin(*IMPACT_AREAS)
    )
    weights = valid_priors.groupBy("category", F.col("area").alias("label")).agg(
        F.sum_distinct("weight").alias("weight")
    )
    return weights.groupBy("category").agg(
        _sum_weights_by_label(
            F.collect_list(F.struct("label", "weight")), IMPACT_AREAS
        ).alias("_given")
    )


def with_impact_area(df: DataFrame, totals_col: str, priors: DataFrame) -> DataFrame:
    """Offset the per-area totals by the prior weights of the row's ``category``, and add ``supply_chain_impact``."""
    offsets = F.coalesce("_given", F.array_repeat(F.lit(0), len(IMPACT_AREAS)))
    return (
        df.join(F.broadcast(_build_prior_offsets(priors)), "category", "left")
        .withColumn(
            totals_col,
            F.zip_with(totals_col, offsets, lambda total, offset: total + offset),
        )
        .select(
            *df.columns,
            winner(totals_col, IMPACT_AREAS, UNCLEAR_AREA).alias("supply_chain_impact"),
        )
    )


def _find_first_matching_sentence(summary: str, terms: Column) -> Column:
    """Return the first sentence that fully contains one of the terms, or null if none does."""
    # Put each sentence on its own line, so the number of newlines before a term is its sentence index.
    lines = F.concat(F.lit(" "), F.array_join(sentences(summary), " \n "), F.lit(" \n"))
    token_lines = F.lower(F.regexp_replace(lines, f"[^{WORD_CHAR_CLASS}\n]+", " "))

    def first_match_index(text: Column) -> Column:
        prefixes = F.transform(
            terms,
            lambda term: F.split_part(text, F.format_string(" %s ", term), F.lit(1)),
        )
        return F.regexp_count(F.array_min(prefixes), F.lit("\n"))

    # Wrap token_lines in a single-element array so it is evaluated once rather than once per term.
    return F.get(
        sentences(summary), F.transform(F.array(token_lines), first_match_index)[0]
    )


def assess_impact(
    df: DataFrame,
    keys: list[str],
    lexicon: DataFrame,
    priors: DataFrame,
    summary: str = "summary",
) -> DataFrame:
    """Add ``category``, ``supply_chain_impact`` and ``reason_for_impact`` in one pass over a single-spaced summary.

    The impact area is the one with the highest positive score: the sum of its term weights plus its weight in
    ``priors`` for the category. The reason is the first sentence of the summary that contains a term for that area.
    """
    terms = F.filter(
        "_area_hits", lambda entry: entry["label"] == F.col("supply_chain_impact")
    )["term"]
    reason = F.coalesce(
        _find_first_matching_sentence(summary, F.array_distinct(terms)),
        F.lit(UNSPECIFIED_REASON),
    )
    classified = _with_category(
        _with_term_hits(df, keys, lexicon, summary, CATEGORY_KIND, AREA_KIND)
    )
    assessed = with_impact_area(
        classified.withColumn(
            "_area_totals", _sum_weights_by_label("_area_hits", IMPACT_AREAS)
        ),
        "_area_totals",
        priors,
    )
    return assessed.select(
        *df.columns,
        "category",
        "supply_chain_impact",
        reason.alias("reason_for_impact"),
    )


def reclassify(events: DataFrame, lexicon: DataFrame, priors: DataFrame) -> DataFrame:
    """Recompute category and impact from each event's summary, adding ``old_category`` and a ``changed`` flag.

    Events without a summary keep their existing values.
    """
    recomputed_cols = ["category", "supply_chain_impact", "reason_for_impact"]
    events = events.drop("old_category", "changed")
    renamed = events.withColumnsRenamed(
        {name: f"old_{name}" for name in recomputed_cols}
    )
    summarized = renamed.withColumn(
        "summary", normalize_whitespace(remove_symbols("content"))
    )
    assessed = assess_impact(summarized, ROW_KEY, lexicon, priors)
    updated = assessed.withColumns(
        {name: F.nvl2("content", name, f"old_{name}") for name in recomputed_cols}
    )
    changed = ~F.col("category").eqNullSafe(F.col("old_category"))
    return updated.select(*events.columns, "old_category", changed.alias("changed"))


def tag_supply_chains(events: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per event and supply chain with a positive ``score`` in its summary, ranked by score from 1."""
    summaries = events.select(*ROW_KEY, "content")
    hits = build_term_dictionary(lexicon, CHAIN_KIND).hits(
        summaries, ROW_KEY, remove_symbols("content")
    )
    scores = hits.groupBy(*ROW_KEY, F.col("entry.label").alias("chain")).agg(
        F.sum("entry.weight").alias("score")
    )
    rank_window = Window.partitionBy(*ROW_KEY).orderBy(F.desc("score"), "chain")
    return scores.filter("score > 0").withColumn(
        "chain_rank", F.row_number().over(rank_window)
    )


def compute_term_quality(
    labelled: DataFrame,
    keys: list[str],
    lexicon: DataFrame,
    text: Column | str = "summary",
) -> DataFrame:
    """For each category term, count the labelled ``articles`` containing it and those ``agreeing`` with its category.

    Terms with the same normalized form are merged and their weights summed. ``precision`` is null for terms that never
    match.
    """
    term_keys = ["category", "term"]
    entries = lexicon.filter(F.col("kind") == CATEGORY_KIND).select(
        F.col("label").alias("category"), "term", "weight"
    )
    grouped_terms = (
        entries.distinct()
        .withColumn("term", normalize_term("term"))
        .groupBy(*term_keys)
    )
    weights = grouped_terms.agg(F.sum("weight").alias("weight"))
    hits = build_term_dictionary(lexicon, CATEGORY_KIND).hits(
        labelled.dropna(subset="label"), [*keys, "label"], text
    )
    counts = (
        hits.select(
            *keys, "label", F.col("entry.label").alias("category"), "entry.term"
        )
        .distinct()
        .groupBy(*term_keys)
        .agg(
            F.count("*").alias("articles"),
            F.count_if(F.col("label") == F.col("category")).alias("agreeing"),
        )
    )
    term_stats = weights.join(counts, term_keys, "left").fillna(0)
    return term_stats.withColumn("precision", F.try_divide("agreeing", "articles"))


def route_uncertain(
    classified: DataFrame, keys: list[str], fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Add ``route``: "model" for the given fraction of rows with the smallest ``margin``, "offline" for the rest."""
    # Materialize first: a sort reads its input twice, once to sample the range boundaries.
    flagged = flag_top_fraction(
        materialize(classified, "margins"), ["margin", *keys], fraction, "_uncertain"
    )
    return flagged.select(
        *classified.columns,
        F.when(F.col("_uncertain"), "model").otherwise("offline").alias("route"),
    )
