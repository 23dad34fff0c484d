"""The customer and order warehouse built from the library's operators."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what the job ``name`` returns, when it can be stated in SQL.

    The text reads the raw tables as views under their own names; tests
    compare each job with it.
    """
    path = resources.files("martkit.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files("martkit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
