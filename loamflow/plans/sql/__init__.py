"""Reference implementations of the queries in plain DuckDB SQL.

The statements read each input from a view of the same name. They favor clarity, using
whole-partition windows and range joins, and share no logic with the Spark code they verify.
``{{name}}`` expands to the text of another statement or of a fragment in ``shared``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def load_statement(name: str) -> str:
    """Load a query's SQL and recursively expand its includes."""
    query_path = _SQL_DIR / f"{name}.sql"
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    template = (query_path if query_path.is_file() else shared_path).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), template)


def load_statements() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by query name."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return {name: load_statement(name) for name in names}
