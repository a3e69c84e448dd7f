"""Registry of named queries and their DuckDB reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from fundflow.plans import funds, loading, master, securities, streams

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files(__package__) / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            master,
            loading,
            securities,
            funds,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and models have no exact expected result."""
    return _SQL_FOLDER.joinpath(f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Read ``sql/<name>.sql``, recursively expanding each ``${other}`` placeholder into a subquery."""
    template = _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        template,
    )
