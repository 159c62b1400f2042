"""The reports, analytics, quality checks and batch jobs, as DataFrame plans.

``sql/`` holds reference SQL for the plans whose result SQL can state: each
file is named for the plan it describes and runs over the source tables
registered under their own names. The tests compare each plan with it.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """Reference SQL of plan ``name`` over the source tables."""
    return (SQL_DIR / f"{name}.sql").read_text()
