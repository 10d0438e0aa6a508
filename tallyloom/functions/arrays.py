"""Expressions over array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column


def element_or_null(array: ColumnOrName, index: int) -> Column:
    """Return the element at a 1-based ``index`` (from the end if negative), or null if absent."""
    return F.try_element_at(array, F.lit(index))


def array_sum(array: ColumnOrName) -> Column:
    """Sum an array's non-null integers as a bigint, returning 0 if there are none."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(array, zero, lambda acc, x: acc + F.coalesce(x, zero))


def adjacent_pairs(array: ColumnOrName, first_field: str, second_field: str) -> Column:
    """Pair each element with the next in a two-field struct. The last is paired with null."""
    next_elements = F.slice(array, 2, F.size(array))
    return F.arrays_zip(
        as_column(array).alias(first_field), next_elements.alias(second_field)
    )
