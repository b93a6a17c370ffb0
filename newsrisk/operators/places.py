"""Resolve text to the states and countries of a gazetteer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.functions.text import has_text, normalize_term
from newsrisk.operators.groups import join_reference_table
from newsrisk.operators.terms import TermDictionary, passthrough_aggs
from newsrisk.schemas import ROW_KEY

RESOLVED = "resolved"
AMBIGUOUS = "ambiguous"
UNKNOWN = "unknown"


def format_place(state: Column, country: Column) -> Column:
    """Format a place as 'State, Country', or 'Country' if it has no state. Return null if it has no country."""
    return F.coalesce(F.concat(state, F.lit(", "), country), country)


def extract_location(
    df: DataFrame, keys: list[str], gazetteer: DataFrame, text: Column | str = "body"
) -> DataFrame:
    """Add each text's primary ``location`` and its number of ``mentions``, or null and 0 if it mentions no place.

    Cities roll up to their state. States rank above countries, and ties are broken by most mentions, then earliest
    mention, then name. ``keys`` must uniquely identify the rows.
    """
    hits = TermDictionary(
        gazetteer.select(F.col("place_name").alias("term"), "state", "country")
    ).hits(df, keys, text)
    mention_counts = hits.groupBy(
        *keys,
        F.col("entry.state").alias("_state"),
        F.col("entry.country").alias("_country"),
    ).agg(
        *passthrough_aggs(df, keys),
        F.size(F.collect_set("position")).alias("mentions"),
        F.min("position").alias("_first"),
    )
    state = F.col("_state")
    country = F.col("_country")
    location = format_place(state, country).alias("location")
    sort_key = F.struct(
        state.isNull(), -F.col("mentions"), "_first", location, "mentions"
    )
    best = mention_counts.groupBy(*keys).agg(
        *passthrough_aggs(df, keys),
        F.min(F.when(country.isNotNull(), sort_key)).alias("_best"),
    )
    return best.select(
        *df.columns,
        "_best.location",
        F.coalesce("_best.mentions", F.lit(0)).alias("mentions"),
    )


def normalize_locations(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each event's free-text ``location`` to a ``state``, ``country`` and formatted ``place``.

    Candidates are looked up by the text before the first comma. A country after the last comma filters them, and is
    the fallback if none of them is in that country. ``outcome`` records whether one, several or no candidates remain;
    the other three columns are populated only when exactly one does.
    """
    terms = gazetteer.select(
        normalize_term("place_name").alias("term"), "state", "country"
    ).filter(F.col("term") != "")

    def with_places(
        df: DataFrame, text: Column, lookup_df: DataFrame, output_col: str
    ) -> DataFrame:
        place_set = F.collect_set(F.struct("state", "country")).alias(output_col)
        places = lookup_df.groupBy(F.col("term").alias("_term")).agg(place_set)
        return join_reference_table(
            df.withColumn("_term", normalize_term(text)), places, ["_term"], ROW_KEY
        ).drop("_term")

    first_part = F.substring_index("location", ",", 1)
    last_part = F.when(
        F.col("location").contains(","), F.substring_index("location", ",", -1)
    )
    joined = with_places(events, first_part, terms, "_named")
    joined = with_places(
        joined, last_part, terms.filter(F.col("state").isNull()), "_countries"
    )

    in_country = F.filter(
        "_named", lambda place: F.array_contains("_countries.country", place["country"])
    )
    candidates = F.when(F.col("_countries").isNull(), F.col("_named")).when(
        F.array_size(in_country) > 0, in_country
    )
    count = F.array_size("_candidates")
    unique_match = F.when(count == 1, F.get("_candidates", 0))
    return joined.withColumn(
        "_candidates", candidates.otherwise(F.col("_countries"))
    ).select(
        *events.columns,
        F.when(count == 1, RESOLVED)
        .when(count > 1, AMBIGUOUS)
        .otherwise(UNKNOWN)
        .alias("outcome"),
        unique_match["state"].alias("state"),
        unique_match["country"].alias("country"),
        format_place(unique_match["state"], unique_match["country"]).alias("place"),
    )


def find_unresolved_locations(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the locations that don't resolve to a single place, with their ``outcome`` and event and URL counts."""
    unresolved = normalize_locations(events, gazetteer).filter(
        (F.col("outcome") != RESOLVED) & has_text("location")
    )
    grouped = unresolved.groupBy("location", "outcome")
    return grouped.agg(
        F.count("*").alias("events"), F.count_distinct("url").alias("urls")
    )
