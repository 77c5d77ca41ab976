"""Reference implementations of the exact jobs, in plain DuckDB SQL over the landing tables.

The files live in each package's ``sql`` directory. They favour clarity over performance so that
they can serve as documentation and as a test oracle for the Spark plans. Within a file, the
placeholder ``${name}`` expands to the definition with that name as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_SQL_FILES)


def expand_definitions(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)


def load_definition(name: str) -> str:
    """Return the SQL for a definition with all placeholders expanded."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))
