"""Reference SQL: independent statements of what some queries return,
written for DuckDB over the input tables registered as views under their
names. Tests run them beside the Spark jobs and compare the rows.

Each statement is a ``<query>.sql`` file next to the module that
implements the query.
"""

from __future__ import annotations

import os

# Queries whose result is, by definition, another query's result.
SAME_RESULT_AS = {"daily_aum_incremental_run": "daily_fund_aum"}

_FOLDERS = [os.path.dirname(__file__), os.path.join(os.path.dirname(os.path.dirname(__file__)), "streaming")]


def statement(name: str) -> str | None:
    name = SAME_RESULT_AS.get(name, name)
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as fh:
                return fh.read()
    return None


def all_statements() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for fn in sorted(os.listdir(folder)):
            if fn.endswith(".sql"):
                out[fn[:-4]] = statement(fn[:-4])
    for name in SAME_RESULT_AS:
        out[name] = statement(name)
    return out
