"""Registry of dataset queries by name. Each takes a SparkSession and a dataset folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from tallyhouse.analytics import queries as analytics
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.streaming import queries as streaming


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions of ``modules`` by name, in definition order, excluding imported functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = get_public_functions(plans, analytics, quality, streaming, models)
