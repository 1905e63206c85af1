"""The decorator that makes a function a job."""

from collections.abc import Callable
from functools import partial, wraps
from inspect import signature
from typing import ParamSpec

from pyspark.sql import DataFrame

from fridayrank.settings import get_default_run_date
from fridayrank.storage.scratch import run_with_cleanup

Arguments = ParamSpec("Arguments")

JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Offer a function on the command line, and free its intermediate tables when it returns.

    A job that takes a ``run_date`` and is called without one gets ``default_run_date()``.
    """
    is_dated = "run_date" in signature(function).parameters

    @wraps(function)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        if is_dated and kwargs.get("run_date") is None:
            kwargs["run_date"] = get_default_run_date()
        return run_with_cleanup(partial(function, *args, **kwargs))

    JOB_REGISTRY[function.__name__] = run
    return run
