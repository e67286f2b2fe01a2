"""Plain-SQL statements of what several jobs return.

Each ``<name>.sql`` file beside this module states one job's result in SQL
over the input tables (by their table names), independently of the
DataFrame code. They serve as executable specifications for tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
