"""Registry of queries by name: the public functions of each `queries` module and of the plans."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reticent.access import queries as access
from reticent.aggregates import queries as aggregates
from reticent.anonymity import queries as anonymity
from reticent.dependencies import queries as dependencies
from reticent.learning import queries as learning
from reticent.linkage import queries as linkage
from reticent.personnel import queries as personnel
from reticent.plans import jobs, remediation, review
from reticent.streaming import queries as streaming

_MODULES = (
    personnel,
    aggregates,
    anonymity,
    linkage,
    access,
    dependencies,
    streaming,
    learning,
    jobs,
    review,
    remediation,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(*_MODULES)
