"""Reference SQL queries for the jobs, in DuckDB's dialect.

Each query is stored in the `sql` folder of its job's package. They favour clarity and correctness
over performance, and the tests compare the Spark jobs' output against them.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def has_plain_sql(job: Callable) -> bool:
    """Return whether the job has a reference query of the same name giving its exact result."""
    return _sql_file(_job_package(job), job.__name__).is_file()


def load_plain_sql(
    job: Callable, category_filter: str = "TRUE", name: str | None = None
) -> str:
    """Load the job's query, or query `name` from the same folder, and prepend shared definitions.

    `category_filter` is an SQL predicate on a category's `name`.
    """
    definitions = Template(
        _sql_file("aulastat.plans", "definitions").read_text("utf-8")
    )
    query = _sql_file(_job_package(job), name or job.__name__).read_text("utf-8")
    return f"{definitions.substitute(category_filter=category_filter)}SELECT * FROM (\n{query})"


def _job_package(job: Callable) -> str:
    return job.__module__.rpartition(".")[0]


def _sql_file(package: str, name: str) -> Traversable:
    return files(package).joinpath("sql", f"{name}.sql")
