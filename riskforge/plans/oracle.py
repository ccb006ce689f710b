"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the job's result from the raw tables,
registered as views named after them; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has reference SQL."""
    folder = resources.files("riskforge.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
