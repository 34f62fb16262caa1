"""Registry of plans by name, and the reference SQL that defines their expected output."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from faretide.plans import (
    cleaning,
    live,
    loading,
    modelling,
    quality,
    revenue,
    riders,
    supply,
    surge,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    loading,
    quality,
    cleaning,
    warehouse,
    surge,
    revenue,
    riders,
    supply,
    modelling,
    live,
)
PLANS: dict[str, Plan] = {
    name: member
    for module in PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DIR = files(__package__) / "sql"
# CTEs shared by the reference queries, in dependency order.
_SHARED_SQL_NAMES = (
    "policy",
    "clean_rides",
    "strict_offenders",
    "merged_rides",
    "supply_panel",
    "cap_evidence",
    "delivered_files",
)


def expected_sql() -> dict[str, str]:
    """Return a DuckDB reference query over the input tables for each plan that can be expressed in SQL.

    The queries implement each definition as directly as possible, without regard for performance. They
    are independent of the Spark code, which the tests validate against them.
    """
    shared_ctes = ",\n".join(
        (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
        for name in _SHARED_SQL_NAMES
    )
    sql_files = {name: _SQL_DIR / f"{name}.sql" for name in PLANS}
    return {
        name: f"WITH RECURSIVE\n{shared_ctes}\nFROM (\n{file.read_text('utf-8')})"
        for name, file in sql_files.items()
        if file.is_file()
    }
