"""Prompt templates for the text model, and cache keys for its replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrisk.functions.labels import IMPACT_AREAS, CATEGORIES
from newsrisk.functions.text import fill_template

_CATEGORY_DESCRIPTIONS = (
    "goods or people being carried by sea, air, rail, road or pipeline, and the infrastructure that carries them",
    "earthquakes, cyclones, hurricanes, floods, high winds and wildfires, with their warnings and their damage",
    "relations between states, armed conflict, defence and diplomacy; never a storm",
    "deals, takeovers, output, stock markets, imports and exports, tariffs, sanctions, trade rules and agreements",
    "workers and unions, pay and wage tiers, strikes or the threat of them, layoffs and terms of employment",
    "whatever fits none of the above",
)
_AREA_DESCRIPTIONS = (
    "buying inputs, including tariffs or restrictions that make them dearer or cut off a source",
    "making and assembling products, with the staff and machines this takes",
    "moving and storing goods, by any mode, up to the customer",
    "how much stock is held",
    "anticipating what customers will want",
    "enquiries, returns and exchanges",
    "relations with suppliers, joint projects and the search for other sources",
    "threats to the chain as a whole, geopolitical ones above all",
)


def _format_label_options(
    labels: tuple[str, ...], descriptions: tuple[str, ...]
) -> str:
    return "".join(
        f"- {label}: {description}\n"
        for label, description in zip(labels, descriptions, strict=True)
    )


TEMPLATES = {
    "summary": "Retell the news report below as one paragraph of more than 100 words.\n\nReport:\n{input}\n\nSummary:",
    "location": (
        "Where does the news report below take place? Give the one most specific place that matters to it, "
        "written as 'State, Country', or as 'Country' if no state can be told. Never answer with a city; give its "
        "state instead, so Los Angeles becomes 'California, United States' and Hong Kong becomes 'Hong Kong, China'."
        "\n\nReport:\n{input}\n\nPlace:"
    ),
    "category": (
        "File the news summary below under exactly one of these categories.\n"
        + _format_label_options(CATEGORIES, _CATEGORY_DESCRIPTIONS)
        + "\nSummary:\n{input}\n\nWrite the category's name and nothing else."
    ),
    "impact": (
        "Which one of these supply-chain areas does the event below affect most?\n"
        + _format_label_options(IMPACT_AREAS, _AREA_DESCRIPTIONS)
        + "\nThe event's first line is its category and the rest is its summary. If it reports several things, "
        "take the one that bears most on a supply chain.\n\nEvent:\n{input}\n\n"
        "Answer on one line as 'supply_chain_impact: <area>, reason_for_impact: <reason>'."
    ),
    "brief": (
        "Below are a supply chain and a news event. In a short paragraph, explain how this supply chain is affected "
        "by the event and which businesses may be affected.\n\n{input}\n\nParagraph:"
    ),
}

# Event columns that go into the brief prompt along with the supply chain.
BRIEF_FIELDS = ("title", "content", "location", "category")

_BRIEF_INPUT_TEMPLATE = "Supply chain: {chain}\nCategory: {category}\nHeadline: {title}\nLocation: {location}\nSummary: {content}"


def input_cache_key(text: Column | str) -> Column:
    """Return the reply cache key for an input. It excludes the template, so prompt edits keep the cache valid."""
    return F.sha2(text, 256)


def build_impact_input(category: Column | str, summary: Column | str) -> Column:
    """Build the input for the impact task, or null if either argument is null."""
    return F.concat(category, F.lit("\n"), summary)


def brief_cache_key() -> dict[str, Column]:
    """Return the cache key columns for an event's brief: ``task`` (includes the supply chain) and ``input_sha256``."""
    event_text = F.concat_ws(
        "\n", *(F.coalesce(name, F.lit("")) for name in BRIEF_FIELDS)
    )
    return {
        "task": F.concat(F.lit("brief:"), "chain"),
        "input_sha256": input_cache_key(event_text),
    }


def build_brief_input() -> Column:
    """Build the input for the brief task from a row that pairs an event with a supply chain."""
    return fill_template(
        _BRIEF_INPUT_TEMPLATE,
        **{name: F.col(name) for name in ("chain", *BRIEF_FIELDS)},
    )
