"""DuckDB SQL that states what a named job returns over a table folder.

Each ``sql/<name>.sql`` file is a single query over views named after the
tables, with the job's default parameters written in. They serve as an
independent statement of the expected rows in tests.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("upperair.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL text for job ``name``."""
    return (resources.files("upperair.plans") / "sql" / f"{name}.sql").read_text()
