"""Expressions for splitting lines into fields and words."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column


def trim_trailing(text: ColumnOrName, character: str) -> Column:
    """Strip all trailing occurrences of ``character`` from ``text``."""
    if len(character) != 1:
        raise ValueError(f"expected a single character, got {character!r}")
    text = as_column(text)
    # rtrim with a custom character scans the whole string, and most lines need no trimming.
    return F.when(text.endswith(character), F.rtrim(text, F.lit(character))).otherwise(
        text
    )


def consists_of(text: ColumnOrName, character: str) -> Column:
    """Return whether ``text`` is non-empty and contains only ``character``."""
    text = as_column(text)
    return text.startswith(character) & (F.rtrim(text, F.lit(character)) == "")


def split_fields(text: ColumnOrName, delimiter: str) -> Column:
    """Split ``text`` on a single-character delimiter with Java's ``String.split`` semantics.

    Trailing empty fields are dropped and other empty fields are preserved. An empty string yields
    one empty field, and a string containing only delimiters yields none.
    """
    fields = F.split(trim_trailing(text, delimiter), re.escape(delimiter))
    return F.when(
        consists_of(text, delimiter), F.array().cast("array<string>")
    ).otherwise(fields)


def tokens(line: ColumnOrName) -> Column:
    """Split a line on spaces, keeping empty tokens unless they are trailing."""
    return split_fields(line, " ")


def words(line: ColumnOrName) -> Column:
    """Split a line on spaces and drop empty tokens. Case, punctuation and tabs are preserved."""
    return F.array_remove(F.split(line, " "), "")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def matches_wildcard(name: ColumnOrName, pattern: str) -> Column:
    """Return whether ``name`` fully matches ``pattern``; ``*`` matches zero or more characters."""
    escaped = re.sub(r"([\\%_])", r"\\\1", pattern)
    return as_column(name).like(escaped.replace("*", "%"))
