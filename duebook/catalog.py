"""Discovery of the library's queries and the reference SQL that some are tested against.

A query is a function in a package's ``queries`` module that takes a session and a data folder. The
package's ``sql`` folder may contain a reference statement of the same name. It defines the expected
result, is not optimized for scale, and is written for DuckDB, where the tests run it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE_ROOT = Path(__file__).parent

# Packages whose queries read the premium payment tables.
PACKAGES = (
    "analytics",
    "fees",
    "identity",
    "incremental",
    "models",
    "plans",
    "quality",
    "staging",
    "streaming",
    "warehouse",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions of all packages, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"{__package__}.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_sql_queries() -> dict[str, str]:
    """Load the reference SQL statements, keyed by query name."""
    paths = sorted(
        path
        for package in PACKAGES
        for path in _PACKAGE_ROOT.glob(f"{package}/sql/*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
