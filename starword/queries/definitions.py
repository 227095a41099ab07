"""Reference implementations of the queries in DuckDB SQL, run against a dataset's tables.

The statements favor readability over scalability and share no code with the Spark plans. The tests
compare the results of the two. ``sql/views`` contains the views shared between statements.
"""

import re
from importlib.resources import files

_SQL_DIR = files("starword.queries") / "sql"
_VIEWS_DIR = _SQL_DIR / "views"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    file_names = [file.name for file in _SQL_DIR.iterdir() if file.is_file()]
    return sorted(name.removesuffix(".sql") for name in file_names)


def build_query_sql(name: str) -> str:
    """Build a query's executable SQL, including the views it depends on as CTEs."""
    views: dict[str, str] = {}

    def add_referenced_views(statement: str) -> None:
        for view in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
            view_file = _VIEWS_DIR / f"{view}.sql"
            if view not in views and view_file.is_file():
                view_sql = view_file.read_text("utf-8")
                add_referenced_views(view_sql)
                views[view] = view_sql

    statement = (_SQL_DIR / f"{name}.sql").read_text("utf-8")
    add_referenced_views(statement)
    ctes = [
        f"{view} AS (\n{sql})" for view, sql in (views | {"result": statement}).items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
