"""Query registry that maps names to the public functions of this package's query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderwake.queries import (
    couriers,
    deployments,
    dispatch,
    durations,
    history,
    models,
    monitors,
    recovery,
    reports,
    routes,
    services,
    state,
    topics,
)

MODULES = (
    *(services, reports, deployments, topics, recovery),
    *(state, history, monitors, durations, dispatch, couriers, routes, models),
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
