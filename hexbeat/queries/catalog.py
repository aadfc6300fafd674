"""Catalog for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hexbeat.queries import (
    changes,
    charts,
    corrections,
    exports,
    ingest,
    locations,
    maps,
    models,
    neighbourhoods,
    quality,
    streams,
)

MODULES = (
    exports,
    ingest,
    maps,
    charts,
    changes,
    corrections,
    streams,
    quality,
    neighbourhoods,
    locations,
    models,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Return every public function in the query modules by name, with its reference SQL, if any."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
