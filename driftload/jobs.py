"""Discover the built-in jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from driftload import models, plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions whose signature starts ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
