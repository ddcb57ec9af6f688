"""Job discovery for the CLI and for schedulers that look up jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "ingest",
    "warehouse",
    "dashboard",
    "history",
    "quality",
    "market",
    "enquiries",
    "models",
    "streaming",
)


def discover_jobs(package: str) -> dict[str, Job]:
    """Return the jobs in a package, keyed by name.

    A job is a public function, other than a reader, that requires only ``spark`` and ``data_dir``.
    """
    parent = import_module(f"flatledger.{package}")
    modules = pkgutil.iter_modules(parent.__path__, prefix=f"{parent.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith(("_", "read_"))
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def discover_all_jobs() -> dict[str, Job]:
    """Return the jobs in all job packages, keyed by name."""
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in discover_jobs(package).items()
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
