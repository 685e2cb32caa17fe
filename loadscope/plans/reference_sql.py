"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file beside this module is DuckDB SQL over the load-test
tables registered as views under their own names.  The tests run it next to
the Spark query and compare the rows; it is a statement of what the query
returns, not how the library computes it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``sql/*.sql`` file."""
    folder = resources.files(__package__).joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
