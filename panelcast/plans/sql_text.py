"""Reference SQL, one file per query, stating each result over the raw tables.

The files in ``sql/`` are written for DuckDB with the tables registered as
views under their own names. They are independent restatements used to test
the Spark jobs; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL for query ``name``."""
    return resources.files("panelcast.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("panelcast.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
