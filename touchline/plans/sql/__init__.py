"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named after the job it describes and reads the tables as
views named competitions, fixtures, provider_events, feed_messages and
event_history.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
