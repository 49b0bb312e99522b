"""Reference SQL, one ``sql/<query>.sql`` file per report that plain SQL can state exactly.

The files are written for DuckDB over the same tables registered as views
under their names; tests run them beside the Spark jobs as a second opinion.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
