"""Equivalent DuckDB SQL for each job, written independently of its Spark implementation.

A job's query is stored as `sql/<job name>.sql` in its package. It reads the input tables as views
and may use the shared CTEs in `operators/sql/layers.sql` and the macros below.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

# DuckDB has no `initcap`, and its `round` operates on the binary value of a double.
_SQL_MACROS = {
    r"clean_name\((\w+)\)": (
        r"array_to_string(list_transform(string_split(lower(trim(\1, ' ')), ' '), "
        r"lambda word: upper(word[1]) || word[2:]), ' ')"
    ),
    r"mean_to_cents\((\w+)\)": r"CAST((200 * sum(\1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100",
}


def build_equivalent_sql(job: Callable[..., object]) -> str | None:
    """Build a job's SQL as one statement over the input tables, or return None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            sql_file := resources.files(package) / "sql" / f"{job.__name__}.sql"
        ).is_file()
    ):
        return None
    sql = sql_file.read_text(encoding="utf-8")
    for cte in reversed(_load_shared_ctes()):
        cte_name = re.search(r"^(\w+) AS \(", cte, re.MULTILINE)[1]
        if re.search(rf"\b{cte_name}\b", sql):
            sql = f"WITH {cte}\nSELECT * FROM (\n{sql}\n)"
    for macro_pattern, expansion in _SQL_MACROS.items():
        sql = re.sub(macro_pattern, expansion, sql)
    return sql


def _load_shared_ctes() -> list[str]:
    """Load the shared CTEs, which are separated by blank lines. Each may reference earlier ones."""
    sql_file = resources.files("ticketlake.operators") / "sql" / "layers.sql"
    return sql_file.read_text(encoding="utf-8").strip().split("\n\n")
