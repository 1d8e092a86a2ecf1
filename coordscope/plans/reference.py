"""Reference SQL (DuckDB dialect) stating what several jobs return, for checking them.

Each ``sql/<job>.sql`` file (and each statement of ``feature_sql``) reads the raw tables as views named ``posts``, ``incoming_texts`` and
``watchlist`` and returns the same rows as the job of the same name in ``coordscope.plans.jobs``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql() -> dict[str, str]:
    from coordscope.plans.feature_sql import FEATURE_TABLE_SQL
    from coordscope.plans.text_sql import TEXT_SQL

    found = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
    return {**found, **FEATURE_TABLE_SQL, **TEXT_SQL}
