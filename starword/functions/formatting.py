"""Column expressions that format rows as lines of text."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, concat, concat_ws, lit

MISSING_NUMBER = "N/A"


def format_decimal(number: Column, pattern: str = "0.00") -> Column:
    """Format a double with a decimal pattern, or return ``N/A`` for null.

    The exact binary value is rounded half to even, so 3.775 formats as 3.77 and 3.625 as 3.62.
    ``round``, ``bround`` and ``format_string`` each give a different result for one of these.
    """
    formatted = call_function("format_number", number, lit(pattern))
    return coalesce(formatted, lit(MISSING_NUMBER))


def format_template(template: str) -> Column:
    """Fill ``{column}`` and ``{column:0.00}`` placeholders from the columns of each row."""
    parts = []
    for literal, column, pattern, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column is not None:
            parts.append(
                format_decimal(col(column), pattern)
                if pattern
                else _to_string_or_empty(column)
            )
    return concat(*parts)


def concat_delimited(columns: Sequence[str], sep: str = ";") -> Column:
    """Concatenate columns with a separator, without quoting or trimming. Nulls become empty."""
    return concat_ws(sep, *map(_to_string_or_empty, columns))


def _to_string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))
