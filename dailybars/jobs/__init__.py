"""Jobs over a directory of tables.

Each public function takes ``(spark, tables_dir)``, reads the Parquet tables
it needs from ``tables_dir`` and returns the job's result as a lazy
DataFrame.  Parameters a scheduler would pass (cutoffs, first date, as-of
date, run time) are module constants here, chosen for the tables' span, and
every function also exists as a parameterised operator elsewhere in the
library.  Reference SQL for DuckDB, where a result can be stated in SQL,
sits beside the code as ``<job>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating a job's result, or None if the job has none."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
