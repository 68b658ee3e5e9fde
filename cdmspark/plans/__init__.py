"""Jobs: named runs over a folder of input tables, each taking ``(spark, data_dir)``.

Reference SQL for DuckDB, stating what a job returns, lives in ``sql/<job>.sql`` beside them and
is read with :func:`reference_sql`.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL of a job, over its input tables registered as views."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
