"""Helpers for functions that take column arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def projection_barrier(**columns: Column) -> Column:
    """Project the named expressions through a generator so downstream filters reuse their values.

    Catalyst's predicate pushdown inlines a plain projection's expressions into the filter, which
    parses every line twice. A filter on a generator's output cannot be pushed down.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
