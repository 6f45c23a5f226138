"""Registry of the library's jobs, keyed by name.

A job is a function that takes DataFrames and options. Its module also defines
`<name>_query(spark, data_dir)`, which runs it with its defaults on the stored tables and writes
any output to a scratch directory. Defining both functions automatically registers the job in this
catalog and in the CLI.
"""

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadgate.streaming.runtime import LiveJob

_PACKAGES = ("plans", "sources", "operators", "analytics", "models", "streaming")
_QUERY_SUFFIX = "_query"


class Job(NamedTuple):
    run: Callable[..., DataFrame | LiveJob]
    query: Callable[[SparkSession, str], DataFrame]


@cache
def jobs() -> dict[str, Job]:
    registry = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"loadgate.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            for member_name, query in members.items():
                if member_name.endswith(_QUERY_SUFFIX):
                    job_name = member_name.removesuffix(_QUERY_SUFFIX)
                    registry[job_name] = Job(members[job_name], query)
    return registry
