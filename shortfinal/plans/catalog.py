"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shortfinal.plans import (
    airspace,
    ingestion,
    landings,
    learning,
    operations,
    paths,
    quality,
    steps,
    weather,
)

TOPICS = (
    ingestion,
    landings,
    quality,
    weather,
    operations,
    paths,
    airspace,
    learning,
    steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
