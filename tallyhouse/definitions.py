"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each deterministic query has a file ``sql/<query>.sql`` in its package. The SQL is written for
clarity rather than scale, and the tests compare the Spark job's output against it. In these
files, ``${name}`` expands to the definition or shared fragment of that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load a query's SQL and expand its placeholders. It reads views named after input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: load_definition(match[1]), sql)


def has_definition(name: str) -> bool:
    return name in _SQL_FILES
