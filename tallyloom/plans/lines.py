"""Profiling and filtering of raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import element_or_null
from tallyloom.functions.text import tokens

SHORT_LINE_CHARS = 5


def filter_long_lines(
    lines_df: DataFrame, longer_than: int = SHORT_LINE_CHARS
) -> DataFrame:
    """Keep the rows whose ``line`` has more than ``longer_than`` code points, spaces included."""
    return lines_df.filter(F.length("line") > longer_than)


def profile_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with a profile of its contents.

    The profile has the character and token counts, the first and the last two tokens, and all
    tokens joined by commas.
    """
    return lines_df.withColumn("tokens", tokens("line")).select(
        *(name for name in lines_df.columns if name != "line"),
        F.length("line").alias("n_chars"),
        F.size("tokens").alias("n_tokens"),
        element_or_null("tokens", 1).alias("first_token"),
        element_or_null("tokens", -2).alias("second_last_token"),
        element_or_null("tokens", -1).alias("last_token"),
        F.array_join("tokens", ",").alias("joined"),
    )
