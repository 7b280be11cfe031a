"""Reference SQL (DuckDB dialect) for the named queries, used as independent tests.

Each query's SQL is the sales model's common table expressions (``sql/model.sql``)
followed by the query's own ``SELECT`` (``sql/<name>.sql``), over views named like
the raw tables.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("kirana.plans").joinpath("sql", f"{name}.sql").read_text()


def over_model(query: str) -> str:
    """A query on the sales model's tables; it may begin with a comma and further tables."""
    return _read("model").rstrip().rstrip(",") + "\n" + query


def reference_queries() -> dict[str, str]:
    folder = resources.files("kirana.plans").joinpath("sql")
    if not folder.is_dir():
        return {}
    out = {}
    for item in sorted(folder.iterdir()):
        name = item.name.removesuffix(".sql")
        if item.name.endswith(".sql") and name != "model":
            out[name] = over_model(item.read_text())
    return out
