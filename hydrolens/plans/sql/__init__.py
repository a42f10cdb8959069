"""Reference SQL, one file per report, over the stored tables as views.

Each ``<report>.sql`` states what the job of the same name in
``hydrolens.plans.reports`` returns, written as plain SQL over views named
after the tables. The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    # A name in braces stands for that report's own SQL.
    return {name: re.sub(r"\{(\w+)\}", lambda m: out.get(m[1], m[0]), sql) for name, sql in out.items()}
