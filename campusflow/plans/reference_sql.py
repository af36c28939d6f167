"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job name>.sql`` file is a DuckDB query over the input tables
registered as views under their table names (``student_store``,
``cohort_rows_prior``, ...).  Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    folder = resources.files("campusflow.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
