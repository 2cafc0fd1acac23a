"""Reference SQL: for queries whose result plain SQL can state, a DuckDB query
over the raw tables (registered as views under their names) that the tests
compare the Spark job with.  One ``<query>.sql`` file per query.  A query over the flight
master may begin with ``-- reads flight_master`` and use it as a table."""

from __future__ import annotations

from importlib import resources

READS_MASTER = "-- reads flight_master\n"


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    sql = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if sql.startswith(READS_MASTER):
        return f"WITH flight_master AS ({reference_sql('flight_master')}),\n{sql[len(READS_MASTER):]}"
    return sql


def reference_queries() -> dict[str, str]:
    """Every reference query, by query name."""
    files = sorted(entry.name for entry in resources.files(__package__).iterdir())
    return {name[:-4]: reference_sql(name[:-4]) for name in files if name.endswith(".sql")}
