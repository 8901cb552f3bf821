"""Helpers for embedding identifiers and literals in Spark SQL strings."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Names = str | Iterable[str]

# In model and hook SQL, ``{{ name }}`` references a relation.
PLACEHOLDER = re.compile(r"\{\{\s*(\w+)\s*\}\}")

_ALIASED = re.compile(r"(?is)(?P<expression>.+)\s+AS\s+(?P<name>\w+)")


def quoted(name: str) -> str:
    """Quote an identifier so that it can contain spaces, dots or keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return a SQL string literal, also escaped against Spark's ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def in_list_sql(expression: str, values: Iterable[str]) -> str:
    """Return an ``IN`` predicate over string values, or ``false`` if there are none."""
    literals = ", ".join(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def column(value: Column | str) -> Column:
    """Return a Column from either an expression or an exact column name."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def name_list(names: Names | None) -> tuple[str, ...]:
    """Normalize one or more names to a deduplicated tuple, preserving order."""
    if not names:
        return ()
    return (names,) if isinstance(names, str) else tuple(dict.fromkeys(names))


def named_expressions(entries: Iterable[str]) -> dict[str, str]:
    """Parse ``column`` or ``expression AS name`` entries into a mapping of name to SQL."""
    expressions = {}
    for entry in entries:
        if match := _ALIASED.fullmatch(entry):
            expressions[match["name"]] = match["expression"]
        else:
            expressions[entry] = quoted(entry)
    return expressions
