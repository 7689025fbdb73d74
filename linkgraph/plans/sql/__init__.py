"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file per query.

The SQL reads the dump tables as views under their own names.  Tests run it
next to the Spark query and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    """Every stored query SQL, by query name."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
