"""Discover jobs and queries and index them by name for the CLI.

A public function in this package is a job if its first parameters are `(inputs, store)` and it
returns a `Outcome`, a raw-file job if they are `(folder, store)`, and a query if it takes
`(spark, data_dir)`. New jobs and queries do not need to be registered here.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from cifrario import plans
from cifrario.plans.job import Job, Outcome
from cifrario.sinks.store import Store

FolderJob = Callable[[str, Store], Outcome]
Query = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    return dict(_find_functions_by_signature(["inputs", "store"], Outcome))


def discover_folder_jobs() -> dict[str, FolderJob]:
    return dict(_find_functions_by_signature(["folder", "store"], Outcome))


def discover_queries() -> dict[str, Query]:
    return dict(_find_functions_by_signature(["spark", "data_dir"], DataFrame))


def get_summary(function: Callable) -> str:
    """Return the first line of the function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _find_functions_by_signature(
    leading_params: list[str], return_type: type
) -> Iterator[tuple[str, Callable]]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or function.__module__ != module_info.name:
                continue
            signature = inspect.signature(function, eval_str=True)
            signature_key = list(signature.parameters)[:2], signature.return_annotation
            if signature_key == (leading_params, return_type):
                yield name, function
