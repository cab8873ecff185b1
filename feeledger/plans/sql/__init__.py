"""Reference implementations of the built-in jobs in plain DuckDB SQL.

`<job>.sql`, stored next to the job, defines its expected output over views named after the tables.
The tests compare each job with its query; the queries are not designed to scale. A first line of
`-- uses: a, b as c` prepends other queries, such as the shared ones in this package, as CTEs.
"""

import re
from functools import cache
from importlib.resources import files

from feeledger.plans.catalog import JOBS

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    return sorted(JOBS.keys() & _read_sql_files().keys())


def build_query(job_name: str) -> str:
    """Build a self-contained query for a job, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _load_with_dependencies(job_name, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in files("feeledger.plans").iterdir()
        if folder.is_dir()
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def _load_with_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Return the named file's query, recursively adding its dependencies to `ctes`."""
    sql = _read_sql_files()[name]
    uses_match = _USES_PATTERN.match(sql)
    for dependency in uses_match[1].split(", ") if uses_match else ():
        source, _, alias = dependency.partition(" as ")
        if (alias or source) not in ctes:
            ctes[alias or source] = _load_with_dependencies(source, ctes)
    return sql[uses_match.end() :] if uses_match else sql
