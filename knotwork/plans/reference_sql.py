"""Reference SQL for the queries whose result SQL can state, one ``.sql`` file per query.

The files sit in ``sql/`` beside the jobs, are written for DuckDB over the same tables
(``graph_nodes``, ``graph_edges``, ``stop_nodes``, ``stop_links``, ``jurisdictions``) and
serve as independent checks of the Spark jobs in the tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``sql/<name>.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
