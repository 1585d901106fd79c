"""Reference SQL (DuckDB dialect) stating what each report job returns.

Each ``<name>.sql`` file reads the input tables registered as views under
their own names and computes the same rows as the job of that name; the test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
