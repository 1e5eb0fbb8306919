"""Column expressions that use Spark built-in functions and are safe under ANSI mode."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def first_matching_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(
        *[when(condition, lit(name)) for name, condition in conditions.items()]
    )
