"""Job discovery. A job is a public function whose first two parameters are `spark` and `input_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from marketwake import analysis, models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in (plans, streaming, analysis, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member, module.__name__)
    }


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
