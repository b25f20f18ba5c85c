"""Loads the reference SQL files that sit beside this module."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
COMMON = "landing_views"


def common_views() -> str:
    return (HERE / f"{COMMON}.sql").read_text()


def query(name: str) -> str:
    """One self-contained DuckDB statement: the shared views as CTEs, then the query."""
    body = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {common_views().strip().rstrip(',')}\n{body}"  # a body may go on with views of its own


def all_queries() -> dict[str, str]:
    return {p.stem: query(p.stem) for p in sorted(HERE.glob("*.sql")) if p.stem != COMMON}
