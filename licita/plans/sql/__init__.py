"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the tables as views
under their own names. The tests run it with DuckDB and compare with the job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of a job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
