"""Built-in jobs. Each takes ``(spark, data_dir)``, reads its tables from that directory and returns a DataFrame.

Jobs that persist tables, checkpoints or models write them to a new directory under ``spark.checkpoint.dir``.
The ``.sql`` files in this package are independent reference implementations of some jobs, in DuckDB SQL.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference SQL, or None if it has none. The query expects views named after the input tables."""
    query_file, shared_sql_file = (
        files(__name__) / f"{stem}.sql" for stem in (job_name, "shared_terms")
    )
    if not query_file.is_file():
        return None
    return f"{shared_sql_file.read_text(encoding='utf-8')}SELECT * FROM (\n{query_file.read_text(encoding='utf-8')})"
