"""Small general-purpose column helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnOrName) -> Column:
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division without the precision loss of converting to double."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def evaluate_once(*columns: Column) -> Column:
    """Evaluate named columns once per row, regardless of how many filters reference them.

    Catalyst inlines a plain expression into each filter during predicate pushdown, but does not
    push these filters through a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def collect_in_order(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate a group of bounded size into an array, sorted by ``order_by``."""
    entry = F.struct(*order_by, as_column(value).alias("item"))
    return F.sort_array(F.collect_list(entry))["item"]
