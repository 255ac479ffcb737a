"""Discovery of jobs that can be run by name on a directory of tables."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from releasewake import plans, streaming

_PREFIX = "run_"


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming ``run_<name>(spark, data_dir)`` functions, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name.removeprefix(_PREFIX): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith(_PREFIX) and function.__module__ == module.__name__
    }
