"""Clean, round and format numbers. Missing values are always NULL, never NaN."""

from careerrank.functions.literals import literal


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with NULL."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def to_decimal(value: str, precision: int, scale: int) -> str:
    """Cast to decimal, rounding half away from zero. Overflow yields NULL."""
    return f"try_cast({value} AS decimal({precision}, {scale}))"


def rounded_sort_key(value: str, places: int = 9) -> str:
    """Build a sort key that compares values rounded to ``places`` decimal places.

    Floating-point sums vary slightly with partitioning, and that error must not affect
    the sort order. Unlike ``round``, this does not allocate a decimal per row.
    """
    return f"rint(({value}) * {literal(10.0**places)})"


def format_two_decimals(value: str, missing: str) -> str:
    """Format a value with two decimal places, using the string ``missing`` for NULL."""
    return f"coalesce(format_number({value}, '0.00'), {literal(missing)})"
