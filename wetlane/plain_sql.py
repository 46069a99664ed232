"""Loader for the DuckDB SQL reference implementations that tests compare the queries against. Not packaged.

Each statement is in the `sql` folder of the package that defines its query. `${name}` expands to
the statement with that name, so shared steps such as staging are written once.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Return the fully expanded SQL for `name`. It expects views named after the dataset's tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
