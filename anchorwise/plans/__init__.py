"""Composed jobs: raw tables in, result tables out, with their reference SQL."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns, over views named by table."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
