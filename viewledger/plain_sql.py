"""Reference SQL that defines the expected result of each exact query, without regard for scale.

The statements are stored in each package's ``sql`` folder. They run on DuckDB over views named
after the tables, and tests compare the Spark queries against them. A ``${name}`` placeholder
references another statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named statement, recursively expanding its placeholders into subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_plain_sql(match[1])})", sql)
