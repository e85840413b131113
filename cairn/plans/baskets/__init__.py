"""Next-basket jobs: history features, candidates, decisions and models.

Reference SQL (DuckDB dialect) for jobs whose result is exact lives beside
this module as ``<job>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
