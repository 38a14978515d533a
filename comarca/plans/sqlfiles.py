"""Reference SQL kept beside the plans, used to check them on DuckDB.

A ``.sql`` file may include another one with a ``{{name}}`` line (for
example a report over the staging table includes ``{{sales_file_load}}`` as
a common table expression).
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(\n" + load_sql(m.group(1)) + "\n)", text)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
