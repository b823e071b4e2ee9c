"""Loading the SQL files that state, in plain SQL, what a query returns.

Each query with an exact answer has a ``sql/<query>.sql`` file beside its code.
The SQL runs over the raw tables registered as views under their names; tests
run it on DuckDB and compare its rows with the Spark job's. A file may include
another with ``{{name}}`` (for example a review query over the cost anomaly mart).
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_files() -> dict[str, Path]:
    """Every ``.sql`` file of the package, by query name."""
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def expected_sql(name: str) -> str:
    """The SQL text of ``name`` with its includes expanded."""
    files = sql_files()
    if name not in files:
        raise KeyError(f"no SQL file for {name!r}")
    text = files[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: expected_sql(m.group(1)), text).strip().rstrip(";")
