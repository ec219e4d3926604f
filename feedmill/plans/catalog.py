"""Look up plans and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans import archive, counts, feed, prices, staging, topic, warehouse

Plan = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = Path(__file__).parent / "sql"


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (feed, topic, archive, counts, prices, staging, warehouse)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_plan(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named plan against the tables in `data_dir`."""
    plans = all_plans()
    if name not in plans:
        raise ValueError(
            f"there is no plan {name!r}; choose from {', '.join(sorted(plans))}"
        )
    return plans[name](spark, data_dir)


def plans_with_sql() -> list[str]:
    """Return the names of the plans that have a reference SQL query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def plan_sql(name: str) -> str:
    """Return a single DuckDB query over the input tables that reproduces the plan's result."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend a CTE for each view in `sql/views` that `query` references."""
    ctes = [
        f"{path.stem} AS (\n{with_shared_views(path.read_text(encoding='utf-8'))})"
        for path in sorted((_SQL_DIR / "views").glob("*.sql"))
        if re.search(rf"\b(FROM|JOIN) {path.stem}\b", query)
    ]
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})\n"
