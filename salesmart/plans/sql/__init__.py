"""Reference SQL (DuckDB dialect) stating what each query returns.

One ``<query>.sql`` file per query, next to this module.  The SQL reads the
input tables by name and is used by the tests to check the DataFrame jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
