"""Reference SQL: what jobs return, stated for DuckDB over the same tables.

Each ``.sql`` file beside this module is named for its job.  Common table expressions that
several of them need are files in ``shared_sql``, and ``{name}`` in a query stands for one.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """The complete SQL of every job that has one, by the job's name."""
    shared = {path.stem: path.read_text().rstrip() for path in (FOLDER / "shared_sql").glob("*.sql")}
    queries = {path.stem: path.read_text() for path in sorted(FOLDER.glob("*.sql"))}
    for name, text in shared.items():
        queries = {job: sql.replace("{" + name + "}", text) for job, sql in queries.items()}
    return queries
