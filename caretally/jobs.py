"""Registry of jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from caretally import streaming
from caretally.plans import (
    cases,
    claims,
    forecasting,
    landing,
    payments,
    payroll,
    scheduling,
    staff,
)

JOB_MODULES = (
    payroll,
    scheduling,
    cases,
    claims,
    forecasting,
    payments,
    staff,
    landing,
    streaming,
)


def collect_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by the given modules, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


JOBS = collect_jobs(JOB_MODULES)
