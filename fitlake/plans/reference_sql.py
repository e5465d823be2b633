"""Reference SQL for the jobs, used by the tests.

Each ``<name>.sql`` file beside this module states what the job of that
name returns, in plain SQL (DuckDB dialect) over the raw tables registered
as views under their own names.  The shared silver and gold definitions
live in ``gold_views.sql`` and are prepended to every query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def gold_views() -> str:
    """The shared definitions: a WITH list that lacks its SELECT."""
    return (_HERE / "gold_views.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full reference query for job ``name``."""
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return f"{gold_views()}\n{body}"


def available() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "gold_views")
