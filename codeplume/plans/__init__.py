"""Reports: each function composes operators into one result table.

Functions named after a report take ``(spark, folder)`` and read the input
tables stored in ``folder``; the ``*_of`` functions take DataFrames.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what report ``name`` returns.

    Written independently of the Spark plans (for example, coverage counts
    enumerated token positions instead of merging intervals) and run over
    the same tables as views named after them, to test the reports.
    """
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
