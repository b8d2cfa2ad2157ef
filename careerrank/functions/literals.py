"""Format Python values as SQL literals."""

from collections.abc import Iterable


def literal(value: str | float | int | None) -> str:
    """Format a value as a SQL literal. Floats are cast to double because Spark parses ``0.1`` as a decimal.

    Strings are also escaped to prevent Spark from substituting ``${variables}``.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def literal_list(values: Iterable[str | float | int | None]) -> str:
    """Format values as comma-separated literals for an ``IN`` list or an array."""
    return ", ".join(map(literal, values))
