"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from aerolag import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in `aerolag.plans` and `aerolag.streaming`, keyed by name.

    A job is any public function whose first two parameters are ``spark`` and ``data_dir``.
    """
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
