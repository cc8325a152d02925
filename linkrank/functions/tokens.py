"""Tokenising text lines the way Java's ``String.split(" ")`` does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of one line split at single spaces.

    An empty line gives one empty token; a line of only spaces gives none;
    otherwise trailing spaces are dropped and the rest is split at every
    space, keeping empty tokens before and between words. Only U+0020 counts
    as a separator: tabs, carriage returns and other characters stay inside
    tokens.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def record_lines(record: Column) -> Column:
    """The lines of a dump record read as text: its lines split at ``\\n``,
    then the blank line that ends the record (which adds one empty token)."""
    return F.concat(F.split(record, "\n", -1), F.array(F.lit("")))


def record_tokens(record: Column) -> Column:
    """All tokens of a dump record read as text, as one array."""
    return F.flatten(F.transform(record_lines(record), space_tokens))
