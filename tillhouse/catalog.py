"""Registry of jobs by name, discovered from each package's ``jobs`` module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.baskets import jobs as baskets
from tillhouse.learning import jobs as learning
from tillhouse.plans import jobs as plans
from tillhouse.quality import jobs as quality
from tillhouse.reports import jobs as reports
from tillhouse.streaming import jobs as streaming


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(plans, reports, quality, baskets, streaming, learning)
