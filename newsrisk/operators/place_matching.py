"""Fuzzy matching of misspelt or ambiguous locations against a gazetteer.

The gazetteer is searched once per distinct location, however many events share it. Places with the same name are
disambiguated by the countries of the other places that the event mentions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.functions.text import remove_symbols, normalize_term
from newsrisk.operators.groups import skew_safe_join
from newsrisk.operators.places import (
    AMBIGUOUS,
    RESOLVED,
    normalize_locations,
    format_place,
)
from newsrisk.operators.similarity import EditTolerance, fuzzy_join
from newsrisk.operators.terms import TermDictionary
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import materialize

# Outcomes for a location resolved by spelling correction, and for one chosen among places with the same name.
CORRECTED = "corrected"
DISAMBIGUATED = "disambiguated"

_PLACE_TEXT_COLUMNS = ("location", "title", "content")


def find_place_candidates(
    events: DataFrame, gazetteer: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return one row per event and ``place`` with a name that fuzzy-matches its ``location`` up to the first comma.

    Text is normalized like dictionary terms. ``distance`` is the edit distance to the place's closest name. ``support``
    counts the other place names from the same country in the location, title or summary. ``place_rank`` ranks an
    event's places from 1, by distance, then support, then name. Events without a match are omitted.
    """
    exploded = F.posexplode("candidates").alias("index", "candidate")
    return (
        _rank_candidates(events, gazetteer, tolerance)
        .select(*ROW_KEY, exploded)
        .select(*ROW_KEY, (F.col("index") + 1).alias("place_rank"), "candidate.*")
        .select(
            *ROW_KEY, "place_rank", "place", "distance", "support", "state", "country"
        )
    )


def repair_locations(
    events: DataFrame, gazetteer: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Apply ``normalize_locations``, then give unresolved locations the top match from ``find_place_candidates``.

    The top match must beat the runner-up on distance or support; otherwise the location is ambiguous.
    """
    exact = materialize(normalize_locations(events, gazetteer), "exact-places")
    ranked = _rank_candidates(
        exact.filter(F.col("outcome") != RESOLVED), gazetteer, tolerance
    )
    best, second = (F.get("candidates", rank) for rank in (0, 1))
    is_tie = (best["distance"] == second["distance"]) & (
        best["support"] == second["support"]
    )
    outcome = (
        F.when(is_tie, AMBIGUOUS)
        .when(best["distance"] > 0, CORRECTED)
        .otherwise(DISAMBIGUATED)
    )
    place_cols = (
        F.when(outcome != AMBIGUOUS, best[name]).alias(name)
        for name in ("state", "country", "place")
    )
    repairs = ranked.select(
        *ROW_KEY, F.struct(outcome.alias("outcome"), *place_cols).alias("_repair")
    )
    updates = {
        name: F.coalesce(F.col("_repair")[name], name)
        for name in ("outcome", "state", "country", "place")
    }
    return (
        exact.join(repairs, ROW_KEY, "left").withColumns(updates).select(*exact.columns)
    )


def _rank_candidates(
    events: DataFrame, gazetteer: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return a sorted ``candidates`` array for each event that has a fuzzy match."""
    places = gazetteer.select(
        normalize_term("place_name").alias("name"), "state", "country"
    ).filter(F.col("name") != "")
    probes = events.select(
        *ROW_KEY,
        *_PLACE_TEXT_COLUMNS,
        normalize_term(F.substring_index("location", ",", 1)).alias("probe")
    )
    pairs = fuzzy_join(
        probes.select("probe").distinct(), places.select("name").distinct(), tolerance
    )
    by_probe = (
        skew_safe_join(
            materialize(pairs, "near-names"),
            places.distinct(),
            ["name"],
            ["probe"],
            "inner",
        )
        .repartition("probe")
        .groupBy("probe", "state", "country")
        .agg(F.min("distance").alias("distance"), F.collect_set("name").alias("near"))
        .groupBy("probe")
        .agg(
            F.collect_list(F.struct("state", "country", "distance")).alias("places"),
            F.flatten(F.collect_set("near")).alias("near"),
        )
    )

    def build_candidate(place: Column) -> Column:
        same_country_terms = F.filter(
            "named", lambda mention: mention["country"] == place["country"]
        )["term"]
        support = F.size(F.array_except(same_country_terms, "near"))
        state = place["state"]
        country = place["country"]
        sort_fields = {
            "distance": place["distance"],
            "lack": -support,
            "place": format_place(state, country),
        }
        fields = sort_fields | {"support": support, "state": state, "country": country}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    matched = skew_safe_join(
        _collect_place_mentions(probes, gazetteer),
        by_probe,
        ["probe"],
        ROW_KEY,
        "inner",
    )
    return matched.select(
        *ROW_KEY,
        F.sort_array(F.transform("places", build_candidate)).alias("candidates")
    )


def _collect_place_mentions(probes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each event's ``probe`` and, in ``named``, the (name, country) pairs found in any of its text columns."""
    keys = [*ROW_KEY, "probe"]
    texts = probes.select(*keys, F.explode(F.array(*_PLACE_TEXT_COLUMNS)).alias("text"))
    dictionary = TermDictionary(
        gazetteer.select(F.col("place_name").alias("term"), "country")
    )
    mentions = (
        dictionary.hits(texts, keys, remove_symbols("text"))
        .groupBy(*keys)
        .agg(F.collect_set("entry").alias("named"))
    )
    return materialize(mentions, "named-places")
