"""Catalog of the available queries and their reference SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

SUBJECTS = ("monetisation", "housing", "plans", "streaming", "models")


def queries(*subjects: str) -> dict[str, Callable[..., DataFrame]]:
    """Return queries by name for `subjects` (default: all). Each takes a session and a folder."""
    modules = [
        import_module(f"tallyhouse.{subject}.queries")
        for subject in subjects or SUBJECTS
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the reference DuckDB SQL for each query that has an exact result.

    The SQL reads from views named after the source tables. Tests compare the Spark results
    against it, so it is kept as simple as possible and uses none of the Spark code's
    optimizations. A `{name}` placeholder expands to the contents of `name.sql`.
    """
    sql_dirs = (
        resources.files(f"tallyhouse.{subject}") / "sql" for subject in SUBJECTS
    )
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{(\w+)\}", lambda match: f"(\n{expand(match[1])}\n)", templates[name]
        )

    return {name: expand(name) for name in queries() if name in templates}
