"""Category and impact-area taxonomies, label normalization and category scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrisk.functions.text import has_text, strip

OTHERS_CATEGORY = "Others"

# Disruption categories, in tie-breaking order.
CATEGORIES = (
    "Transport",
    "Natural Disaster",
    "Geo-politics",
    "Trade",
    "Labour",
    OTHERS_CATEGORY,
)

# Alternative category spellings used by people and models.
CATEGORY_ALIASES = {"Transportation": "Transport", "Labor": "Labour"}

# Supply-chain areas that an event can affect, in tie-breaking order.
IMPACT_AREAS = (
    "Procurement",
    "Production",
    "Logistics",
    "Inventory Management",
    "Demand Planning and Forecasting",
    "Customer Service and Returns Management (Reverse Logistics)",
    "Supplier Management",
    "Risk Management",
)

# Fallback values for events with no identified area or reason.
UNCLEAR_AREA = "Unclear Impact"
UNSPECIFIED_REASON = "The impact on supply chain is not specified."


def label_array(labels: Sequence[str]) -> Column:
    """Return the labels as an array literal."""
    return F.array(*map(F.lit, labels))


def label_rank(label: Column, labels: Sequence[str]) -> Column:
    """Return the 1-based position of ``label`` in ``labels``."""
    return F.array_position(label_array(labels), label)


def argmax_label(scores: Column | str, labels: Sequence[str]) -> Column:
    """Return the highest-scoring label, given a ``scores`` array ordered like ``labels``. Ties go to the earlier label."""
    return F.get(
        label_array(labels),
        (F.array_position(scores, F.array_max(scores)) - 1).cast("int"),
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(
            label_array(list(mapping)), label_array(list(mapping.values()))
        ),
        key,
    )


def _normalize_label(text: Column | str, label_by_alias: Mapping[str, str]) -> Column:
    return _map_lookup(
        F.lower(strip(text)),
        {alias.lower(): label for alias, label in label_by_alias.items()},
    )


def normalize_category(text: Column | str) -> Column:
    """Map a name or alias to its canonical category, ignoring case and surrounding whitespace. Null if unknown."""
    return _normalize_label(
        text, {label: label for label in CATEGORIES} | CATEGORY_ALIASES
    )


def normalize_area(text: Column | str) -> Column:
    """Map a name to its canonical supply-chain area, ignoring case and surrounding whitespace. Null if unknown."""
    return _normalize_label(text, {label: label for label in IMPACT_AREAS})


def category_score(
    predicted: Column | str,
    truth: Column | str,
    aliases: Mapping[str, str] | None = None,
) -> Column:
    """Return 100 if the labels match, ignoring case and resolving ``aliases``, else 0. Null without ground truth."""

    def normalize(text: Column | str) -> Column:
        lowered = F.lower(text)
        if not aliases:
            return lowered
        return F.coalesce(
            _map_lookup(
                lowered,
                {alias.lower(): label.lower() for alias, label in aliases.items()},
            ),
            lowered,
        )

    return F.when(
        has_text(truth),
        F.when(normalize(predicted) == normalize(truth), 100).otherwise(0),
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage rounded half up to two decimals, or 0 if ``denominator`` is 0."""
    unrounded = F.try_divide(
        (numerator * 100).cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.coalesce(F.round(unrounded, 2).cast("double"), F.lit(0.0))
