"""Registry of the jobs that can run from just an input directory, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from fridayrank import plans
from fridayrank.plans.registry import JOB_REGISTRY


def _discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    for module in iter_modules(plans.__path__, f"{plans.__name__}."):
        import_module(module.name)
    return dict(sorted(JOB_REGISTRY.items()))


JOBS = _discover_jobs()
