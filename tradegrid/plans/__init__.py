"""Named queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that write data take an optional ``store_dir``, which defaults to a new directory under the shared
directory (``spark.checkpoint.dir``). Where a query can be expressed in plain SQL, ``sql/<name>.sql`` provides
an independent DuckDB reference implementation, which the tests compare with the Spark result.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_sql(*path_parts: str) -> str:
    return (
        files(__name__).joinpath("sql", *path_parts).read_text(encoding="utf-8").strip()
    )


def _read_shared_ctes(cte_names: str) -> str:
    return ",\n".join(
        _read_sql("shared", f"{name}.sql") for name in cte_names.split(", ")
    )


def expected_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the query ``name``.

    A file's first line, ``-- uses: ...``, lists the shared CTEs to prepend. Later directives of the same form
    are expanded in place, so that a nested ``WITH`` can run those CTEs against different input tables.
    """
    uses_directive, statement = _read_sql(f"{name}.sql").split("\n", 1)
    statement = re.sub(
        "-- uses: (.*)", lambda match: _read_shared_ctes(match[1]), statement
    )
    return f"WITH\n{_read_shared_ctes(uses_directive.removeprefix('-- uses: '))}\nSELECT * FROM (\n{statement}\n)"
