"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns, from
the raw tables registered as views under their own names, written from the
job's definition rather than from its Spark code. Tests run these statements in
DuckDB and compare the rows with the Spark job.
"""
from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("growthframe.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".sql")}
