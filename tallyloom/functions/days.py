"""Expressions for user log lines (``<user id>,<yyyy-MM-dd>``) and sorted arrays of active days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_USER_DAY_PATTERN = rf"\A[^,]++,(?!0000){_DATE_PATTERN}\z"


def parse_user_id(line: ColumnOrName) -> Column:
    """Extract the text before the first comma, a valid user ID if :func:`parse_day` is not null."""
    return F.substring_index(line, ",", 1)


def parse_day(line: ColumnOrName) -> Column:
    """Parse the date, or return null unless the line is exactly ``<user id>,<valid date>``."""
    day = F.substring_index(line, ",", -1).try_cast("date")
    return F.when(as_column(line).rlike(_USER_DAY_PATTERN), day)


def validation_error(line: ColumnOrName) -> Column:
    """Return the first reason :func:`parse_day` rejects a line, or null if the line is valid."""
    line = as_column(line)
    return (
        F.when(F.trim(line) == "", "blank")
        .when(F.size(F.split(line, ",", 3)) != 2, "not two fields")
        .when(line.startswith(","), "no user")
        .when(~line.rlike(rf",{_DATE_PATTERN}\z"), "other date format")
        .when(parse_day(line).isNull(), "impossible date")
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def streaks(days: ColumnOrName) -> Column:
    """Group sorted, distinct days into consecutive runs of (first_day, last_day, n_days)."""
    starts = F.filter(
        days, lambda day, i: ~F.date_sub(day, 1).eqNullSafe(F.get(days, i - 1))
    )
    ends = F.filter(
        days, lambda day, i: ~F.date_add(day, 1).eqNullSafe(F.get(days, i + 1))
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("first_day"),
            end.alias("last_day"),
            (F.datediff(end, start) + 1).alias("n_days"),
        ),
    )


def longest_gap(days: ColumnOrName) -> Column:
    """Return the longest run of missing days between sorted, distinct days, or 0 if no gaps."""
    gaps = F.transform(days, lambda day, i: F.datediff(day, F.get(days, i - 1)) - 1)
    return F.coalesce(F.array_max(gaps), F.lit(0))
