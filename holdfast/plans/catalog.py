"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.drift import queries as drift
from holdfast.plans.exploration import queries as exploration
from holdfast.plans.features import queries as features
from holdfast.plans.ingestion import queries as ingestion
from holdfast.plans.labels import queries as labels
from holdfast.plans.modelling import queries as modelling
from holdfast.plans.segments import queries as segments
from holdfast.plans.serving import queries as serving

TOPICS = (ingestion, features, labels, exploration, segments, modelling, serving, drift)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    return {
        name: function
        for topic in TOPICS
        for name, function in inspect.getmembers(topic, inspect.isfunction)
        if function.__module__ == topic.__name__ and not name.startswith("_")
    }
