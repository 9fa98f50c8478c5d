"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named after the tables.

Tests run each statement with DuckDB over the same Parquet tables and compare the
rows with the Spark job's.  ``reference_sql(name)`` returns the statement.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
