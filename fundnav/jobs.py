"""Job discovery. A job is a public function that takes a SparkSession and a location and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = [
    "plans",
    "quality",
    "reports",
    "history",
    "network",
    "learning",
    "streaming",
]

# Allowed names for a job's second parameter (its input location), mapped to their CLI help text.
LOCATIONS = {
    "data_dir": "the folder that holds the input tables",
    "landing_dir": "the folder that holds the delivered files",
    "csv_file": "the delivered file",
    "warehouse_dir": "the folder of an existing warehouse",
}


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    valid_prefixes = [["spark", location] for location in LOCATIONS]
    return (
        list(signature.parameters)[:2] in valid_prefixes
        and signature.return_annotation is DataFrame
    )


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (
        importlib.import_module(f"fundnav.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs
