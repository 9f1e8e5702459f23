"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file computes what the job of the same name returns, over the
input tables registered as views under their stored names.  The tests run both and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("cardwatch.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("cardwatch.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
