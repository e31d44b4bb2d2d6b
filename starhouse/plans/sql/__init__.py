"""Reference SQL (DuckDB dialect) stating what a job returns, over the input tables
registered as views under their names.  Tests compare each job with its SQL."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
