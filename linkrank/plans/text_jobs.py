"""Word counts over the dump text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.text import word_count_lines, word_count_records
from linkrank.operators.topk import top_k
from linkrank.plans.common import dump_records, output_dir
from linkrank.sources.dump import read_lines
from linkrank.sources.sinks import write_pairs, write_table


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of space-separated tokens over every record's text, written as
    ``(word,count)`` lines to a new folder."""
    out = output_dir(spark, out_dir, "word_count")
    # Counted once: the lines and the returned table both come from the written one.
    counts = spark.read.parquet(
        write_table(word_count_records(dump_records(spark, data_dir)), f"{out}/counts"))
    write_pairs(counts, "word", "count", f"{out}/pairs")
    return counts


def word_count_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Counts of space-separated tokens over plain text files (a file, a
    folder or a glob), one line at a time, written as ``(word,count)`` lines
    to ``out_dir``, which must not exist yet."""
    counts = word_count_lines(read_lines(spark, path))
    write_pairs(counts, "word", "count", out_dir)
    return counts


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token; the empty token counts."""
    counts = word_count_records(dump_records(spark, data_dir))
    return top_k(counts, k, [F.desc("count"), F.asc("word")]).select("position", "word", "count")


# Reference SQL (DuckDB, over the input tables as views of the same names).
WORD_COUNT_SQL = r"""
WITH lines AS (
  SELECT unnest(list_concat(string_split(record, chr(10)), [''])) AS l FROM dump_records
), tokens AS (
  SELECT unnest(CASE WHEN l = '' THEN ['']
                     WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(l, ' '), ' ') END) AS word
  FROM lines)
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS position, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY position LIMIT 100
"""
