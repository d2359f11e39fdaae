"""Job discovery by name, for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from lapsewise import plans


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions of the ``jobs`` modules whose first parameters are (spark, source), keyed by name."""
    subpackages = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{package}.jobs")
        for package in (*subpackages, "lapsewise.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
