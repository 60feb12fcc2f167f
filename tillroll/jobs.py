"""Job discovery. A job is any function that a job module exports in ``__all__``."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(
                {name: getattr(module, name) for name in getattr(module, "__all__", ())}
            )
    return jobs
