"""Discover themes among the articles classified as Others.

Terms, weights and cluster centroids are all DataFrames, so there is no limit on vocabulary or corpus size.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from newsrisk.functions.labels import OTHERS_CATEGORY
from newsrisk.functions.text import WORD_CHAR_CLASS, sentences, normalize_whitespace
from newsrisk.operators.groups import first_row_per_key, top_n_per_key, skew_safe_join
from newsrisk.operators.learning import compute_term_weights, word_features
from newsrisk.sources.folders import materialize

# Theme ID for articles with too few distinctive terms to cluster.
NO_THEME = 0
THEMES = 8
WORDS_PER_THEME = 10
SAME_THEME_COSINE = 0.4

# A term is distinctive if it is at least MIN_RATIO times as common in Others as elsewhere, at significance level
# CHANCE after a Bonferroni correction over the vocabulary.
MIN_RATIO, CHANCE = 3, 0.05
_WORD_PATTERN = r"\A\p{L}{3,}\z"
# A term gets full weight if stop words make up at least NATIVE_SHARE of its sentences. Below that, as in
# foreign-language text, the weight scales with the square of the share, down to a floor of FOREIGN_WORTH.
NATIVE_SHARE, FOREIGN_WORTH = 0.2, 0.1
# Minimum L2 norm of an article's term weights for it to be assigned a theme.
MIN_INFORMATIVENESS = 0.5

# Pseudo-count of lower-case occurrences added to every term, so that even proper nouns keep a positive weight.
_LOWER_CASE_PRIOR = 0.5
# Convergence tolerance: stop when the relative gain in total article-to-centroid similarity is no more than this.
_MIN_GAIN = 0.005


class Themes(NamedTuple):
    """``members`` maps each article to its ``theme``; ``summary`` has one row per theme with its size and top terms."""

    members: DataFrame
    summary: DataFrame


def compute_term_informativeness(articles: DataFrame) -> DataFrame:
    """Score each ``term`` in ``body`` by how informative it is about the event type, as ``worth`` in (0, 1].

    A term is down-weighted if it is often capitalized mid-sentence, as proper nouns are, or if its sentences contain
    few stop words, defined as the words that occur in more than half of the articles.
    """
    doc_freqs = (
        articles.select(F.explode(word_features("body")).alias("term"))
        .groupBy("term")
        .count()
    )
    # Safe to collect: there are at most twice as many stop words as distinct words in an average article.
    common_terms = doc_freqs.filter(
        2 * F.col("count") > articles.agg(F.count("*")).scalar()
    ).agg(F.collect_list("term"))
    stop_words = common_terms.first()[0]
    words = F.col("words")

    def build_occurrence(word: Column, index: Column) -> Column:
        # Capitalization of a sentence's first word is ignored unless the next word is capitalized too.
        is_name = F.when(index > 0, word.rlike(r"\A\p{Lu}")).when(
            F.get(words, 1).rlike(r"\A\p{Lu}"), True
        )
        return F.struct(F.lower(word).alias("term"), is_name.alias("is_name"))

    sentence_rows = articles.select(
        F.explode(sentences(normalize_whitespace("body"))).alias("sentence")
    )
    tokenized = sentence_rows.select(
        F.regexp_extract_all("sentence", F.lit(f"[{WORD_CHAR_CLASS}]+"), 0).alias(
            "words"
        )
    )
    stop_word_share = F.try_divide(
        F.size(F.filter(words, lambda word: F.lower(word).isin(stop_words))),
        F.size(words),
    )
    occurrences = tokenized.withColumn("company", stop_word_share).select(
        "company", F.inline(F.transform(words, build_occurrence))
    )
    language_weight = (
        F.least(F.avg("company") / NATIVE_SHARE, F.lit(1.0)) ** 2
        if stop_words
        else F.lit(1.0)
    )
    lower_case_share = 1 - F.count_if("is_name") / (
        F.count("is_name") + _LOWER_CASE_PRIOR
    )
    return occurrences.groupBy("term").agg(
        F.round(
            lower_case_share * F.greatest(language_weight, F.lit(FOREIGN_WORTH)), 9
        ).alias("worth")
    )


def _select_distinctive_terms(articles: DataFrame) -> DataFrame:
    """Return the terms significantly over-represented in Others, using a Chernoff bound on their share in Others."""
    occurrences = articles.select("label", F.explode("features").alias("term")).filter(
        F.col("term").rlike(_WORD_PATTERN)
    )
    is_other = F.col("label").cast("int")
    counts = occurrences.groupBy("term").agg(
        F.count("*").alias("holders"), F.avg(is_other).alias("share")
    )
    share = F.col("share")
    base_rate = F.lit(articles.agg(F.avg(is_other)).first()[0])
    kl_parts = (
        p * F.log(F.try_divide(p, q))
        for p, q in ((share, base_rate), (1 - share, 1 - base_rate))
    )
    log_likelihood_ratio = F.col("holders") * sum(
        F.coalesce(part, F.lit(0.0)) for part in kl_parts
    )
    is_significant = log_likelihood_ratio >= F.log(
        counts.agg(F.count("*")).scalar() / CHANCE
    )
    return counts.filter(
        is_significant
        & (share * (1 - base_rate) >= MIN_RATIO * base_rate * (1 - share))
    )


def _build_term_vectors(
    articles: DataFrame, vocabulary: DataFrame, key: str
) -> DataFrame:
    """Return one row per Others article and vocabulary ``term``, with ``value`` L2-normalized per article."""
    terms = articles.filter("label").select(key, F.explode("features").alias("term"))
    norm = F.sqrt(F.sum(F.col("worth") ** 2).over(Window.partitionBy(key)))
    weighted = skew_safe_join(terms, vocabulary, ["term"], [key], "inner").withColumn(
        "length", norm
    )
    return weighted.filter(F.col("length") >= MIN_INFORMATIVENESS).select(
        key, "term", F.expr("worth / length").alias("value")
    )


def _select_seed_terms(vectors: DataFrame, key: str, max_themes: int) -> list[str]:
    """Greedily pick seeds, each time taking the term with the highest total weight in articles that contain no seed yet."""
    seeds = []
    while len(seeds) < max_themes:
        uncovered = vectors.join(
            vectors.filter(F.col("term").isin(seeds)), key, "left_anti"
        )
        totals = uncovered.groupBy("term").agg(
            F.round(F.sum("value"), 6).alias("total")
        )
        if not (top_row := totals.orderBy(F.desc("total"), "term").first()):
            break
        seeds.append(top_row.term)
    return seeds


def _compute_centroids(
    vectors: DataFrame, assignments: DataFrame, key: str
) -> DataFrame:
    """Return the L2-normalized centroids, as one ``share`` per ``cluster`` and ``term``."""
    sums = (
        vectors.join(assignments, key)
        .groupBy("cluster", "term")
        .agg(F.sum("value").alias("total"))
    )
    norms = F.broadcast(
        sums.groupBy("cluster").agg(F.sqrt(F.sum(F.col("total") ** 2)).alias("length"))
    )
    return sums.join(norms, "cluster").select(
        "cluster", "term", F.expr("total / length").alias("share")
    )


def _run_spherical_kmeans(vectors: DataFrame, key: str, max_themes: int) -> DataFrame:
    """Run spherical k-means and return each article's 1-based theme ID as ``label``."""
    seeds = _select_seed_terms(vectors, key, max_themes)
    similarity = 0.0
    initial_centroids = [(cluster, term, 1.0) for cluster, term in enumerate(seeds)]
    centroids = vectors.sparkSession.createDataFrame(
        initial_centroids, "cluster int, term string, share double"
    )
    while True:
        products = skew_safe_join(vectors, centroids, ["term"], [key], "inner").groupBy(
            key, "cluster"
        )
        cosines = products.agg(
            F.round(F.sum(F.col("value") * F.col("share")), 9).alias("cosine")
        )
        nearest = first_row_per_key(cosines, [key], [-F.col("cosine"), "cluster"])
        observation = Observation()
        assignments = materialize(
            nearest.observe(observation, F.sum("cosine").alias("likeness")), "clusters"
        )
        centroids = materialize(
            _compute_centroids(vectors, assignments, key), "centres"
        )
        previous_similarity = similarity
        similarity = observation.get["likeness"] or 0.0
        if similarity <= (1 + _MIN_GAIN) * previous_similarity:
            theme = F.get(
                F.lit(_merge_similar_clusters(centroids, len(seeds))).cast(
                    "array<int>"
                ),
                "cluster",
            )
            return assignments.select(key, theme.alias("label"))


def _merge_similar_clusters(centroids: DataFrame, num_clusters: int) -> list[int]:
    """Return each cluster's 1-based theme ID, merging similar clusters because k-means splits a topic when k is too large."""
    products = centroids.join(
        centroids.toDF("other", "term", "other_share"), "term"
    ).groupBy("cluster", "other")
    is_similar = np.eye(num_clusters, dtype=bool)
    for cluster, other, cosine in products.agg(
        F.sum(F.col("share") * F.col("other_share"))
    ).collect():
        is_similar[cluster, other] = cosine >= SAME_THEME_COSINE
    component_ids = [
        row.argmax() for row in np.linalg.matrix_power(is_similar, num_clusters)
    ]
    return (np.unique(component_ids, return_inverse=True)[1] + 1).tolist()


def _summarize_themes(
    assignments: DataFrame, vocabulary: DataFrame, key: str, max_themes: int
) -> DataFrame:
    relevance_order = [
        (F.col("weight") * F.col("articles") * F.col("worth")).desc(),
        "term",
    ]
    weights = compute_term_weights(
        assignments, range(max_themes + 1), min_examples=1
    ).filter(F.col("label") != NO_THEME)
    top_terms = top_n_per_key(
        weights.join(vocabulary, "term"),
        ["label"],
        relevance_order,
        WORDS_PER_THEME,
        "rank",
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    theme_terms = top_terms.groupBy("label").agg(
        F.array_join(ranked_terms, ", ").alias("terms")
    )
    sizes = assignments.groupBy("label").agg(
        F.count("*").alias("articles"), F.min(key).alias(f"first_{key}")
    )
    return sizes.join(theme_terms, "label", "left").select(
        F.col("label").alias("theme"),
        "articles",
        (F.col("articles") / assignments.agg(F.count("*")).scalar()).alias("share"),
        F.coalesce("terms", F.lit("")).alias("terms"),
        f"first_{key}",
    )


def discover_themes(
    classified: DataFrame, key: str, max_themes: int = THEMES
) -> Themes:
    """Cluster the articles whose ``category`` is Others into at most ``max_themes`` themes, using the full ``body``.

    Most words in a news article are generic and say nothing about its topic. The other categories therefore serve as a
    background corpus, and articles are compared on all the terms that distinguish Others from it. Proper nouns and
    foreign-language words say little about the event type, so they are down-weighted.
    """
    label = (F.col("category") == OTHERS_CATEGORY).alias("label")
    features = word_features("body").alias("features")
    articles = materialize(
        classified.select(key, label, "body", features), "article-words"
    )
    vocabulary = materialize(
        compute_term_informativeness(articles).join(
            _select_distinctive_terms(articles), "term", "left_semi"
        ),
        "telling-words",
    )
    clustered = _run_spherical_kmeans(
        materialize(_build_term_vectors(articles, vocabulary, key), "article-vectors"),
        key,
        max_themes,
    )
    others = (
        articles.filter("label")
        .select(key, "features")
        .join(clustered, key, "left")
        .fillna(NO_THEME, ["label"])
    )
    assignments = materialize(others, "themes")
    return Themes(
        assignments.select(key, F.col("label").alias("theme")),
        _summarize_themes(assignments, vocabulary, key, max_themes),
    )
