"""Jobs over a folder of stored exports: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per export (businesses, reviews, users,
checkins, tips, feed_lines).  Jobs that write (cleaned tables, models, side
tables) do so under the session's shared folder (see ``reviewlens.workspace``).
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """SQL stating what job ``name`` returns, over views named after the stored tables.

    It serves as an independent statement of the job's result for tests; jobs
    themselves never run it.  ``None`` when the job has no such statement
    (model outputs, approximate sketches and JSON parsing).
    """
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
