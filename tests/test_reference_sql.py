"""Each query with reference SQL returns exactly what the SQL returns (DuckDB over the same tables)."""

from __future__ import annotations

from pathlib import Path

import pytest

from postlens.plans import archive_jobs, exports, live_jobs
from tests.conftest import data_root, duckdb_rows, spark_rows

SQL_DIR = Path(archive_jobs.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, scale):
    data_dir = data_root() / scale
    job = next(getattr(m, name) for m in (archive_jobs, exports, live_jobs) if hasattr(m, name))
    columns, got = spark_rows(job(spark, str(data_dir)))
    expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), data_dir, columns)
    assert len(got) == len(expected)
    mismatches = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not mismatches, mismatches[:3]
