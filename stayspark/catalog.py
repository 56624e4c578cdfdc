"""Job registry. A job is a public function in a ``jobs`` module that takes ``(spark, data_dir)``."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

AREAS = (
    "reports",
    "derived",
    "quality",
    "history",
    "loads",
    "plans",
    "streaming",
    "learning",
)

Job = Callable[..., DataFrame]


def get_jobs(area: str) -> dict[str, Job]:
    """Return one package's jobs by name, in definition order."""
    module = import_module(f"stayspark.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs of all packages by name."""
    return {name: job for area in AREAS for name, job in get_jobs(area).items()}
