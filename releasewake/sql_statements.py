"""Loads the DuckDB statements that restate the jobs' results, for checking one against the other.

A statement lies in ``<name>.sql`` beside its job and may embed another one as ``{{other_name}}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> list[str]:
    """The names of all statements, in alphabetical order."""
    return sorted(_SQL_FILES)


def read_statement(path: Path) -> str:
    """The SQL in a file, with the statements that it embeds filled in."""
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(match[1]), path.read_text(encoding="utf-8")
    )


def load_statement(name: str) -> str:
    """The complete SQL text of the named statement."""
    return read_statement(_SQL_FILES[name])
