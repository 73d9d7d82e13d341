"""Registry of the jobs and reports exposed as CLI commands."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Function = TypeVar("Function", bound=Callable[..., DataFrame])

_PACKAGES = "marts models monitoring plans quality registry securities sources streaming".split()

_commands: dict[str, Callable[..., DataFrame]] = {}


def command(function: Function) -> Function:
    """Register a function that takes ``(spark, input directory, ...)`` as a CLI command of the same name."""
    _commands[function.__name__] = function
    return function


def all_commands() -> dict[str, Callable[..., DataFrame]]:
    """Import all command modules and return the registered commands, keyed by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"fundmill.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_commands)
