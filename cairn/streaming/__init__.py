"""Incremental (Structured Streaming) versions of aggregate jobs.

Reference SQL (DuckDB dialect) of their final results lives beside the
modules as ``<job>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
