"""Statements (DuckDB dialect) that state what some jobs return.

Each ``NAME.sql`` computes the result of the job ``NAME`` directly over the
landed tables registered as views under their table names.  They are
independent, single-machine statements used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
