"""Matching and decoding of codes in the source data. Text matching ignores case but not accents or whitespace."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, functions as F

Code = int | str

# Escape dollar signs as well as quotes and backslashes, because Spark substitutes ${...} variables in SQL text.
_ESCAPES = {ord(char): f"\\u{ord(char):04x}" for char in "'\\$"}


def literal(code: Code | None) -> str:
    """Format a code as an escaped SQL literal."""
    if code is None:
        return "NULL"
    if isinstance(code, str):
        return f"'{code.translate(_ESCAPES)}'"
    return str(code)


def code_in(expression: str, codes: Iterable[Code]) -> Column:
    """Check whether a column or SQL expression is in ``codes``. Null if the input is null or ``codes`` is empty."""
    return F.expr(f"{expression} IN ({', '.join(map(literal, codes)) or 'NULL'})")


def text_in(column: str, *values: str) -> Column:
    """Check whether the lowercased column is in ``values``. Null if the input is null."""
    return code_in(f"lower({column})", values)


def text_starts(column: str, prefix: Column | str) -> Column:
    """Check whether the lowercased column starts with ``prefix``. Null if the input is null."""
    return F.lower(column).startswith(prefix)


def decode(expression: str, mapping: Mapping[Code, Code | None]) -> Column:
    """Map the code in a column or SQL expression to its value in ``mapping``, or null if it is unmapped."""
    cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(value)}" for code, value in mapping.items()
    )
    return F.expr(f"CASE {expression} {cases} END" if cases else "NULL")


def is_true(condition: Column) -> Column:
    """Check whether a condition is true, treating null as false."""
    return condition.eqNullSafe(True)
