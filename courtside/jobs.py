"""Built-in job discovery. A job is a public function in ``courtside.plans`` requiring only ``(spark, data_dir)``."""

import datetime
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from courtside import plans

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for info in modules
        for name, job in find_module_jobs(importlib.import_module(info.name)).items()
    }


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return the optional parameters of a job."""
    return {
        name: p
        for name, p in inspect.signature(job).parameters.items()
        if p.default is not p.empty
    }


def parse_job_arguments(job: Job, settings: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` settings into job arguments: strings as is, dates as ISO 8601, other types as JSON."""
    parameters, arguments = job_parameters(job), {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has {list(parameters)}."
            )
        types = typing.get_args(parameters[name].annotation) or (
            parameters[name].annotation,
        )
        parse_value = (
            str
            if str in types
            else datetime.date.fromisoformat if datetime.date in types else json.loads
        )
        arguments[name] = parse_value(raw_value)
    return arguments


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
