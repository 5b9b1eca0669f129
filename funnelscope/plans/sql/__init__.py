"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file sits beside the plan that computes the same result
with Spark; the tests run both over the same tables and compare them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
