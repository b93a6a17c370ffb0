"""Discovery of the built-in queries that the CLI runs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsrisk.queries import (
    accuracy,
    archive,
    articles,
    crawl,
    estimates,
    extraction,
    files,
    learning,
    prompting,
    runs,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    runs,
    files,
    crawl,
    extraction,
    articles,
    prompting,
    archive,
    accuracy,
    estimates,
    learning,
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, _is_query)
    }
