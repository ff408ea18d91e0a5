"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from moorline import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return, by name, the public job functions that build a DataFrame from only ``spark`` and ``source``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            for name, function in vars(module).items():
                if not name.startswith("_") and _is_job(function, module.__name__):
                    jobs[name] = function
    return jobs


def _is_job(function: object, module_name: str) -> bool:
    if not inspect.isfunction(function) or function.__module__ != module_name:
        return False
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_reader = function.__name__.startswith("read_")
    return (
        required == ["spark", "source"]
        and signature.return_annotation is DataFrame
        and not is_reader
    )
