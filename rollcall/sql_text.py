"""Reference SQL implementations of the jobs.

Each job with an exact result has a DuckDB ``.sql`` file next to its module. The statements favour
clear correctness over performance, and the tests validate the Spark jobs against them. A ``$name``
placeholder expands to the statement of that name as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its subquery placeholders expanded."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)
