"""Reference SQL for the queries, stored in each package's `sql` folder.

The statements target DuckDB and are not optimised for scale. Tests use them as an independent
reference implementation to validate the Spark jobs.
"""

from importlib import resources


def load(package: str, name: str) -> str:
    """Return the contents of `waybill/<package>/sql/<name>.sql`."""
    sql_file = resources.files(f"waybill.{package}") / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8")
