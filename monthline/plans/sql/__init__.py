"""Reference SQL (DuckDB dialect) stating what each query returns.

``base.sql`` rebuilds the stored monthly tables from the landed tables as
common table expressions; each ``<query>.sql`` is one statement over those
names and the landed tables. Tests run them on DuckDB over the same Parquet
files and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The complete statement for ``name``: the base tables, then the query."""
    base = (HERE / "base.sql").read_text().strip().rstrip(",")
    query = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {base}\nSELECT * FROM (\n{query}\n) AS result"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "base")
