"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over views named after the
tables; it computes the job's result the plain way (expanding joins, ranking
modes per account) and serves as an independent check of the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``; raises ``FileNotFoundError`` if it has none."""
    return resources.files("encore.plans").joinpath("sql", f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("encore.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
