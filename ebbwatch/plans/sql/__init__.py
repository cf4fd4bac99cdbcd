"""DuckDB reference queries for the jobs, written for clarity rather than for scale.

They read the source tables as views of the same names, and the tests compare each job with its
reference query. A file declares its dependencies on other queries in a line `-- uses: a, b`.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statement(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load `<sql_dir>/<name>.sql` with its transitive dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def load_query(query_name: str) -> str:
        path = sql_dir / f"{query_name}.sql"
        sql = (path if path.exists() else SQL_DIR / path.name).read_text(
            encoding="utf-8"
        )
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    ctes[dependency] = load_query(dependency)
        return sql

    ctes["result"] = load_query(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"
