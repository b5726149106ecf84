"""DuckDB SQL stating what some queries return, used to test them.

Each ``<query>.sql`` file beside this module computes the result of the query
of the same name over views named after the raw tables.  File order, where a
query needs it, is taken from DuckDB's ``file_row_number``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All SQL files of this package by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
