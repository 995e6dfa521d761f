"""Reference SQL (DuckDB dialect) kept beside the operators that compute the same result.

Each file states a result over the raw tables (``quote_ticks``, ``trade_ticks``,
``parent_orders``, ``child_fills``, ``exec_policies``) registered as views, so a
test can check the Spark job against an independent engine.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("tickscope.operators",)


def reference_sql(name: str) -> str:
    for pkg in SQL_PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    names = []
    for pkg in SQL_PACKAGES:
        names += [p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
