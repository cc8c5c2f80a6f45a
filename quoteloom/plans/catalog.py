"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from quoteloom import plans

Job = Callable[..., DataFrame]


def jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Return the public functions of each subject's ``jobs`` module, in definition order."""
    subjects = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    )
    modules = {
        name: importlib.import_module(f"{plans.__name__}.{name}.jobs")
        for name in subjects
    }
    return {
        subject: {
            name: job
            for name, job in vars(module).items()
            if inspect.isfunction(job)
            and job.__module__ == module.__name__
            and name[0] != "_"
        }
        for subject, module in modules.items()
    }


def all_jobs() -> dict[str, Job]:
    return {
        name: job for jobs in jobs_by_subject().values() for name, job in jobs.items()
    }
