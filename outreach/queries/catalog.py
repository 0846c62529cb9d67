"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from outreach.queries import (
    audits,
    campaign,
    effects,
    exclusions,
    models,
    planning,
    quality,
    reading,
    screening,
    streams,
    transfers,
)

QUERY_MODULES = (
    campaign,
    transfers,
    audits,
    exclusions,
    effects,
    screening,
    planning,
    quality,
    reading,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: obj
        for module in QUERY_MODULES
        for name, obj in vars(module).items()
        if inspect.isfunction(obj)
        and obj.__module__ == module.__name__
        and name[0] != "_"
    }
