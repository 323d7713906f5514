"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import (
    analysts,
    cleaning,
    delivery,
    governance,
    insights,
    landing,
    learning,
    live,
    star,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (
        landing,
        governance,
        cleaning,
        star,
        delivery,
        analysts,
        insights,
        live,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
