"""Reference DuckDB queries for expected job output, written independently of the Spark code."""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining each ``{{other}}`` reference as a subquery."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
