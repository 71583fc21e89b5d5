"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file each.

The SQL reads the input tables registered as views under their own names. It
is the library's own check of the Spark jobs and is used by the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
