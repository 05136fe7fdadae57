"""Reference SQL for the jobs whose result plain SQL can state.

Each ``operators/sql/<job>.sql`` file computes the same rows as the job of that name
in :mod:`yieldlens.jobs`, with its default parameters, over tables registered as views
under their own names.  The files are written for DuckDB and serve as independent
checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("yieldlens.operators") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
