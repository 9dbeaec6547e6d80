"""DuckDB SQL definitions for the corpus queries that can be expressed in SQL."""

from importlib import resources


def load_sql_definition(name: str) -> str:
    """Load a query's SQL, which expects views named after the source tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
