"""Reference SQL for the list queries, one file per query.

Each file states in plain SQL (DuckDB dialect) what the query of the same
name returns, reading views named after the extracts.  The tests run it on
small extracts and compare it with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
