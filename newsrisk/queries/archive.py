"""Queries that validate, update and aggregate the event archive."""

from pyspark.sql import DataFrame, SparkSession

from newsrisk.operators import classify, place_matching, places, trends
from newsrisk.operators.evaluate import with_standard_labels
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import new_scratch_path
from newsrisk.sources.tables import VersionedTable, read_table, read_tables


def _load_standardized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.standardize_events(
        *read_tables(spark, data_dir, "past_events", "gazetteer")
    )


def validate_event_labels(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Standardize each event's category and area labels, and write events with invalid labels out for review."""
    validated = with_standard_labels(read_table(spark, data_dir, "past_events"))
    output_dir = output_path or new_scratch_path(spark, "labels")
    VersionedTable(spark, f"{output_dir}/review").replace(validated.filter("NOT valid"))
    return validated.select(*ROW_KEY, "category_label", "area_label", "valid")


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's free-text location to a gazetteer state and country, so events can be grouped by place."""
    events = read_table(spark, data_dir, "past_events").select(*ROW_KEY, "location")
    return places.normalize_locations(
        events, read_table(spark, data_dir, "gazetteer")
    ).drop("location")


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unresolved locations with their event counts, to identify gaps in the gazetteer."""
    return places.find_unresolved_locations(
        *read_tables(spark, data_dir, "past_events", "gazetteer")
    )


def match_place_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each event's location to candidate places, ranking the best match first."""
    events, gazetteer = read_tables(spark, data_dir, "past_events", "gazetteer")
    return place_matching.find_place_candidates(events, gazetteer).drop(
        "state", "country"
    )


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's place by exact match, falling back to fuzzy matching and the other places it mentions."""
    events, gazetteer = read_tables(spark, data_dir, "past_events", "gazetteer")
    event_texts = events.select(*ROW_KEY, "location", "title", "content")
    return place_matching.repair_locations(event_texts, gazetteer).drop(
        "location", "title", "content"
    )


def tag_supply_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with the supply chains it affects, based on the goods mentioned in its summary."""
    return classify.tag_supply_chains(
        *read_tables(spark, data_dir, "past_events", "lexicon")
    )


def reclassify_archive(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Reclassify a stored copy of the archive with the current lexicon, without refetching any pages."""
    lexicon, priors = read_tables(spark, data_dir, "lexicon", "impact_priors")
    output_dir = output_path or new_scratch_path(spark, "reclassified")
    table = VersionedTable(spark, f"{output_dir}/archive")
    stored = table.replace(read_table(spark, data_dir, "past_events"))
    updated = table.replace(classify.reclassify(stored, lexicon, priors))
    return updated.select(
        *ROW_KEY,
        "old_category",
        "category",
        "supply_chain_impact",
        "reason_for_impact",
        "changed",
    )


def disruption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by country, category and supply-chain area, with subtotals at every level."""
    return trends.rollup(_load_standardized_events(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reported places per week and category."""
    return trends.get_top_locations(_load_standardized_events(spark, data_dir))


def disruption_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily reports per country and category, flagging spikes relative to the previous seven days."""
    return trends.detect_spikes(_load_standardized_events(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports of the same disruption into one episode, with its start, end and main impact area."""
    return trends.group_into_episodes(_load_standardized_events(spark, data_dir))


def knock_on_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transport disruptions reported at the same place within a week after each disaster or labour event."""
    return trends.knock_on_events(_load_standardized_events(spark, data_dir))
