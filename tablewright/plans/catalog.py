"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewright.plans.football import (
    attendance,
    audits,
    exchange,
    goal_study,
    rankings,
    squads,
)
from tablewright.plans.studies import (
    cars,
    housing,
    passengers,
    profiles,
    wine_structure,
    wines,
)
from tablewright.plans.verses import corpus, models

QUERY_MODULES = (
    rankings,
    audits,
    exchange,
    goal_study,
    squads,
    attendance,
    profiles,
    cars,
    passengers,
    housing,
    wines,
    wine_structure,
    corpus,
    models,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that require only `spark` and `data_dir` and return a DataFrame."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
