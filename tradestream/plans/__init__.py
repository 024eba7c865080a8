"""Predefined pipelines (plans). Each is a function ``(spark, data_dir) -> DataFrame``.

Plans never modify the data directory. Those that write take an ``out_dir`` for their tables and
checkpoints. It defaults to a new work directory; reusing one resumes the run or overwrites its
output.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tradestream.plans import (
    alerts,
    anomalies,
    correlation,
    ingest,
    news,
    rebuild,
    sentiment,
    system,
    trades,
)

Plan = Callable[..., DataFrame]

_MODULES = (
    ingest,
    trades,
    anomalies,
    news,
    sentiment,
    correlation,
    alerts,
    rebuild,
    system,
)
_SQL_DIR = files(__name__) / "sql"


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def duckdb_sql(plan: Plan) -> str | None:
    """Return an independent DuckDB reference query for the plan, over the same input tables.

    Returns None for plans with approximate, model-based or iteratively computed results.
    """
    sql_file = _SQL_DIR / f"{plan.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the view definitions shared by the reference queries to a DuckDB query."""
    shared_views = (_SQL_DIR / "shared_views.sql").read_text("utf-8")
    return f"{shared_views}SELECT * FROM (\n{query})"
