"""Discovery of the jobs and reports that run on a folder of extracts."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "metrics", "reports", "models", "drilldowns")


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark`` and ``source_dir``, keyed by name."""
    registry = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"boxtally.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for function_name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if not inspect.isfunction(function) or function_name.startswith("_"):
                    continue
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source_dir",
                ]:
                    registry[function_name] = function
    return registry
