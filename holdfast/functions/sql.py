"""Safe quoting of identifiers and literals in Spark SQL expressions."""

import re
from collections.abc import Iterable
from datetime import date

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _,.+<=>-]*")


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: str | float | date | None) -> str:
    """Format a value as a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def literal_list(values: Iterable[str | float | date | None]) -> str:
    """Return a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def literal_at(values: Iterable[str | float], index: str) -> str:
    """Return SQL that selects a literal from ``values`` by zero-based index."""
    return f"array({literal_list(values)})[{index}]"


def all_not_null(names: Iterable[str]) -> str:
    """Return a SQL predicate that is true when none of the columns is null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)


def double_array(names: Iterable[str]) -> str:
    """Return SQL that combines the columns into an array of doubles."""
    return "array({})".format(", ".join(f"double({quoted(name)})" for name in names))
