"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triagekit.plans import (
    analytics,
    enrichment,
    grading,
    intake,
    learning,
    live,
    operations,
    quality,
    storage,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        intake,
        enrichment,
        storage,
        warehouse,
        quality,
        grading,
        analytics,
        operations,
        live,
        learning,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
