"""Word counts over dump text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.tokens import record_lines, space_tokens


def word_count_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Token counts of dump records read as text: each record's lines, then
    the blank line that ends it. Lines and tokens are two generators inside
    one generated-code stage, and counting is partial per map task, so common
    tokens, the empty one included, are summed before the shuffle."""
    lines = records.select(F.explode(record_lines(F.col(column))).alias("line"))
    tokens = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Token counts of plain text lines split at single spaces."""
    tokens = lines.select(F.explode(space_tokens(F.col(column))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
