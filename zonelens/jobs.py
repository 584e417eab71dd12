"""Discovery of batch and streaming jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from zonelens import plans, streaming

Job = Callable[..., DataFrame]


def discover_all_jobs() -> dict[str, Job]:
    """Find the public functions in `plans` and `streaming` whose first parameters are `spark` and `data_dir`."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return not function.__name__.startswith("_") and leading_params == [
        "spark",
        "data_dir",
    ]
