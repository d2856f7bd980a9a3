"""Reference SQL definitions of each job's default output, for validating results on another engine.

A job's definition is the ``<job name>.sql`` file next to its module, written in the DuckDB dialect. It may
use the CTEs in the ``shared_*.sql`` files of that package and its parent packages.
Definitions favour obvious correctness over scalability. They add 1e-10 before rounding so that
exact ties round up.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import accumulate


def load_sql_definition(job: Callable) -> str | None:
    """Return the job's reference query over the input tables, or None if the job has no SQL equivalent."""
    sql_file = _get_sql_directories(job)[-1] / f"{job.__name__}.sql"
    return (
        prepend_shared_ctes(job, sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(job: Callable, statement: str) -> str:
    """Prepend the shared CTEs available to the job's definition to a SQL statement."""
    cte_files = [
        file
        for folder in _get_sql_directories(job)
        for file in folder.iterdir()
        if file.name.startswith("shared_")
    ]
    ctes = ",\n".join(file.read_text(encoding="utf-8").strip() for file in cte_files)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if cte_files else statement


def _get_sql_directories(job: Callable) -> list[Traversable]:
    packages = accumulate(
        job.__module__.split(".")[:-1], lambda parent, name: f"{parent}.{name}"
    )
    return [resources.files(package) for package in packages]
