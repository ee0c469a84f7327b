"""Reference SQL implementations of the jobs, for validation on data that fits on one machine.

The ``.sql`` files are stored next to the jobs and written for DuckDB, against views named after the
exports (e.g. ``shop_orders``). They are intentionally simple and unoptimized, and never run on
Spark. A ``{{name}}`` placeholder includes the contents of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_includes(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the contents of ``name.sql``."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), statement)


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand its includes."""
    return expand_includes(_files()[name].read_text(encoding="utf-8").strip())
