"""Reference SQL for the named queries, written for DuckDB.

Each query with an exactly stated result has a file ``sql/<query>.sql``: a
second, independent formulation of what the query returns, as plain SQL over
the nine raw exports registered as views under their names.  The shared star
schema (typed exports, rollups, dimensions, facts and the common delivered /
state-paired subsets) is ``sql/star_schema.sql``, a list of common table
expressions that every query file may use.  The test suite runs both engines
on the same tables and compares the rows.

Queries whose result is an estimate (the approximate variants) have no file.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "star_schema"
# Texts that are no queries; one in braces in a query file stands for the text itself.
FRAGMENTS = (PRELUDE, "view_rows")


def has_reference_sql(name: str) -> bool:
    """Whether query ``name`` has a reference SQL file."""
    return name not in FRAGMENTS and (SQL_DIR / f"{name}.sql").is_file()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    fragments = {f: (SQL_DIR / f"{f}.sql").read_text() for f in FRAGMENTS}
    body = (SQL_DIR / f"{name}.sql").read_text()
    for fragment, text in fragments.items():
        body = body.replace(f"{{{fragment}}}", text)
    return f"WITH\n{fragments[PRELUDE]}\n{body}"


def reference_sql_for(names: Iterable[str]) -> dict[str, str]:
    """Reference SQL of every name that has one."""
    return {n: reference_sql(n) for n in names if has_reference_sql(n)}
