"""Discovery of the jobs that run on a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall import models, plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    jobs_by_name = {}
    for package in (streaming, plans, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                parameters = list(inspect.signature(func).parameters)
                if is_public_definition and parameters[:2] == ["spark", "data_dir"]:
                    jobs_by_name[name] = func
    return dict(sorted(jobs_by_name.items()))
