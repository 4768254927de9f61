"""Reference SQL for the batch analyses, one DuckDB file per analysis.

Each file states what its analysis returns over the raw feeds, registered as
views under the feed names; the tests compare the Spark plans with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("eventide.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files("eventide.plans").iterdir() if p.name.endswith(".sql")
    )
