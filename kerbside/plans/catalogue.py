"""Job registry, used by the CLI and other callers that look up a job by name at runtime."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_DOMAINS = (
    "operations",
    "drivers",
    "carbon",
    "places",
    "riders",
    "outliers",
    "integrity",
    "planning",
    "exports",
    "streams",
)


def get_domain_jobs(domain: str) -> dict[str, Job]:
    module = import_module(f"{__package__}.{domain}.jobs")
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for domain in JOB_DOMAINS
        for name, job in get_domain_jobs(domain).items()
    }
