"""Discovery of built-in jobs: public functions that take ``(spark, data_dir)`` and return a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from aerolake import models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs in the plans, streaming and models packages, sorted by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(get_module_jobs(import_module(module.name)))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs in a module, sorted by name."""
    return dict(inspect.getmembers(module, _is_job))


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
