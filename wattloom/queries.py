"""Discover the built-in queries: public functions whose required parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattloom import plans, streaming


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            queries.update(
                {
                    name: member
                    for name, member in members.items()
                    if _is_query(name, member)
                }
            )
    return queries


def _is_query(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]
