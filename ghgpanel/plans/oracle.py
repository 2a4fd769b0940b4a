"""DuckDB SQL that states the expected result of some queries.

Each ``sql/<query>.sql`` file is a plain SQL statement over the landing
tables registered as views under their own names. The test suite runs it in
DuckDB and compares the rows with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every statement in ``sql/``."""
    folder = resources.files("ghgpanel.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
