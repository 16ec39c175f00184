"""DuckDB reference SQL of the jobs, one ``<job>.sql`` file each.

Each statement reads the stored tables as views under their own names and
states what its job returns, independently of the Spark plan. Tests run
both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
