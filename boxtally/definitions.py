"""Reference SQL definitions of the reports, written in DuckDB's dialect against the source tables.

Each definition lives in the ``sql`` folder next to its implementation and specifies the result as simply as
possible. The tests compare the two. ``$name`` in a definition references another definition.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_definitions(sql: str) -> str:
    """Replace each ``$name`` placeholder in a statement with that definition, as a subquery."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"(\n{get_definition_sql(name)})" for name in template.get_identifiers()}
    )


def get_definition_sql(name: str) -> str:
    """Return the SQL definition of ``name`` with all references expanded."""
    return expand_definitions(_files()[name].read_text(encoding="utf-8"))


def has_definition(name: str) -> bool:
    """Return whether ``name`` has an exact SQL definition."""
    return name in _files()
