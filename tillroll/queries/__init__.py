"""Predefined queries over a folder of Parquet tables (see ``sources.tables``).

Each query is a function of ``(spark, tables_dir)``. Where the result can be expressed in SQL,
``sql/<name>.sql`` is an independent DuckDB reference implementation, and the tests compare the two.
"""

from datetime import date
from importlib import resources

# Default arrival date at which two-step queries split the data into a first and a second load.
SECOND_LOAD_DATE = date(2024, 3, 1)


def expected_sql(name: str) -> str:
    """Return a query's reference SQL, which reads from views named after the tables."""
    return with_shared_relations(
        (resources.files(__name__) / "sql" / f"{name}.sql").read_text()
    )


def with_shared_relations(select_sql: str) -> str:
    """Make the relations in ``sql/shared_relations.sql`` available to a SELECT statement."""
    shared_sql = (
        resources.files(__name__) / "sql" / "shared_relations.sql"
    ).read_text()
    return f"{shared_sql}\nSELECT * FROM (\n{select_sql}\n)"
