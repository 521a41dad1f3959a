"""Query registry for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fixledger.queries import (
    assessment,
    audits,
    documents,
    forecasts,
    highlights,
    raw_layer,
    reports,
    snapshots,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    modules = (
        assessment,
        audits,
        documents,
        snapshots,
        reports,
        highlights,
        raw_layer,
        streams,
        forecasts,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
