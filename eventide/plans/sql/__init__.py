"""DuckDB SQL stating what each job returns.

Each file is named for the job it checks and reads the input tables as
views named after them.  Tests run the job and the SQL over the same tables
and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
