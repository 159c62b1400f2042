"""Structured Streaming versions of the landing, upsert, alert and monitor jobs.

``sql/`` holds reference SQL of what each stream's final table holds once
the whole source has streamed, over the source tables under their own names.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """Reference SQL of the final table of stream ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
