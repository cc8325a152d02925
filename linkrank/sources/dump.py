"""Revision dumps: reading records, checking them and typing them.

A dump is text in which each record ends with a blank line. Record fields are
found by position: line 0 holds ``REVISION <article_id> <rev_id> <title>
<time> ...`` separated by single spaces, and line 3 is ``MAIN`` followed by
the out-links. Records can be stored raw (text files) or already split into a
table of ``(dump_file, record)`` rows; both lead to the same checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.links import split_links
from linkrank.functions.times import parse_instant

DUMP_SCHEMA = "dump_file string, record string"
REVISIONS_SCHEMA = "title string, rev_id bigint, rev_ts timestamp, links array<string>"

# Outcomes of the record check, in the order they are tested.
OUTCOMES = ("crlf", "too_few_lines", "bad_header", "bad_rev_id", "bad_time", "bad_main", "ok")


def read_dump_table(spark: SparkSession, path: str) -> DataFrame:
    """The ``(dump_file, record)`` table stored as Parquet."""
    return spark.read.parquet(path).select("dump_file", "record")


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump text files as ``(dump_file, record)``, one row per
    blank-line-terminated record.

    ``lineSep`` makes the text source split files at blank lines, so big dumps
    are read in parallel splits without losing or repeating a record. Extra blank
    lines leave pieces without text, which are skipped, or newlines around a record:
    those after it are removed here, those before it by the record check. Where a
    file is divided within several empty lines, the record after them may come twice,
    which changes no snapshot or ranking, as dumps hold repeated records anyway.
    """
    text = spark.read.option("lineSep", "\n\n").text(path)
    return (text.select(F.col("_metadata.file_name").alias("dump_file"),
                        F.rtrim("value", F.lit("\n")).alias("record"))
            .where(F.col("record") != F.lit("")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text, one ``value`` row per line."""
    return spark.read.text(path)


def _checked(records: DataFrame) -> DataFrame:
    """Record fields and checks, in stages so that each costly piece (the
    record body, its first and fourth lines) is computed once per record.

    Spark keeps these projections apart because the expressions they define
    are used more than once above them.
    """
    record = F.col("record")
    body = F.when(record.startswith("\n"), F.ltrim(record, F.lit("\n"))).otherwise(record)
    s1 = records.select("*", body.alias("_body"))
    b = F.col("_body")
    # At least four lines means at least three newlines.
    s2 = s1.select(
        "*",
        F.substring_index(b, "\n", 1).alias("_line0"),
        F.substring_index(b, "\n", 4).alias("_head"),
        (F.instr(b, "\r") > 0).alias("_has_cr"),
        (F.octet_length(F.substring_index(b, "\n", 3)) < F.octet_length(b)).alias("_four"))
    s3 = s2.select("*", F.split(F.col("_line0"), " ", -1).alias("_tokens"),
                   F.substring_index(F.col("_head"), "\n", -1).alias("_line3"))
    tokens = F.col("_tokens")
    rev_text = F.get(tokens, 2)
    s4 = s3.select(
        "*",
        F.size(tokens).alias("_n_tokens"),
        F.get(tokens, 3).alias("_title"),
        F.when(rev_text.rlike(r"^-?[0-9]+$"), rev_text.try_cast("bigint")).alias("_rev_id"),
        parse_instant(F.get(tokens, 4)).alias("_rev_ts"))
    line3 = F.col("_line3")
    outcome = (F.when(F.col("_has_cr"), F.lit("crlf"))
               .when(~F.col("_four"), F.lit("too_few_lines"))
               .when((F.col("_n_tokens") < 5) | (F.col("_title") == F.lit("")), F.lit("bad_header"))
               .when(F.col("_rev_id").isNull(), F.lit("bad_rev_id"))
               .when(F.col("_rev_ts").isNull(), F.lit("bad_time"))
               .when(~((line3 == F.lit("MAIN")) | line3.startswith("MAIN ")), F.lit("bad_main"))
               .otherwise(F.lit("ok")))
    return s4.select("*", outcome.alias("outcome"))


def classify_records(records: DataFrame) -> DataFrame:
    """Adds ``outcome``, the first rule a record breaks or ``ok``, and the typed
    revision columns, which are null unless the outcome is ``ok``.

    Leading newlines are removed first. Rules, in order: no carriage return
    (``crlf``); at least four lines (``too_few_lines``); line 0 has at least
    five space-separated tokens with a non-empty token 3 (``bad_header``);
    token 2 is a decimal 64-bit integer (``bad_rev_id``); token 4 is a real
    ISO 8601 instant with ``Z`` or an offset (``bad_time``); line 3 is ``MAIN``
    or starts with ``MAIN `` (``bad_main``)."""
    c = _checked(records)
    ok = F.col("outcome") == F.lit("ok")
    return c.select(
        "dump_file", "record", "outcome",
        F.when(ok, F.col("_title")).alias("title"),
        F.when(ok, F.col("_rev_id")).alias("rev_id"),
        F.when(ok, F.col("_rev_ts")).alias("rev_ts"),
        F.when(ok, split_links(F.substring(F.col("_line3"), 5, 1 << 30))).alias("links"),
    )


@dataclass
class ParsedDump:
    """Typed revisions and the records set aside, from one classification."""

    revisions: DataFrame
    quarantine: DataFrame


def parse_dump(records: DataFrame) -> ParsedDump:
    """Split dump records into the revisions table and a quarantine.

    ``revisions``: ``title, rev_id, rev_ts, links`` for every valid record;
    a repeated record gives repeated rows. ``quarantine``: ``dump_file,
    record, outcome`` for every record that breaks a rule.

    The split is a generator (``inline`` of a zero- or one-element array),
    not a filter. Spark pushes filters below projections and copies the
    projected expressions into them, which would run the record check twice,
    and once more for every later filter on a derived column such as
    ``rev_ts``. Filters are not pushed below a generator, so every record is
    checked exactly once.
    """
    classified = classify_records(records)
    ok = F.col("outcome") == F.lit("ok")
    revisions = classified.select(F.inline(F.when(ok, F.array(F.struct(
        "title", "rev_id", "rev_ts", "links")))))
    quarantine = classified.select(F.inline(F.when(~ok, F.array(F.struct(
        "dump_file", "record", "outcome")))))
    return ParsedDump(revisions, quarantine)


def valid_revisions(records: DataFrame) -> DataFrame:
    """Only the revisions of :func:`parse_dump`."""
    return parse_dump(records).revisions


def checked_rows(records: DataFrame) -> DataFrame:
    """Every record's outcome in one table: valid rows keep only their typed columns,
    set-aside rows only their text."""
    classified = classify_records(records)
    ok = F.col("outcome") == F.lit("ok")
    return classified.select(
        "outcome",
        F.when(~ok, F.col("dump_file")).alias("dump_file"),
        F.when(~ok, F.col("record")).alias("record"),
        "title", "rev_id", "rev_ts", "links")


def by_outcome(checked: DataFrame) -> ParsedDump:
    """The revisions and quarantine among stored :func:`checked_rows`."""
    return ParsedDump(
        checked.where(F.col("outcome") == F.lit("ok")).select("title", "rev_id", "rev_ts", "links"),
        checked.where(F.col("outcome") != F.lit("ok")).select("dump_file", "record", "outcome"),
    )


def write_parsed(records: DataFrame, out_dir: str) -> ParsedDump:
    """Check every record once and write both results in one pass.

    One Parquet table holds the :func:`checked_rows`. Reading it back with a filter on ``outcome`` gives the revisions table or the quarantine,
    and Parquet reads only the columns each needs, so the dump is scanned
    once however large it is.
    """
    checked_rows(records).write.mode("errorifexists").parquet(out_dir)
    return read_parsed(records.sparkSession, out_dir)


def read_parsed(spark: SparkSession, path: str) -> ParsedDump:
    """The revisions and quarantine of a table written by :func:`write_parsed`."""
    return by_outcome(spark.read.parquet(path))


def first_line_title(record: Column) -> Column:
    """Token 3 of the first line after leading newlines are removed, or null."""
    line0 = F.substring_index(F.regexp_replace(record, r"^\n+", ""), "\n", 1)
    return F.get(F.split(line0, " ", -1), 3)


def record_categories(record: Column) -> Column:
    """Categories named in a record's second line, ``CATEGORY`` and names
    separated by spaces or tabs; none if the line has another form."""
    line = F.get(F.split(F.ltrim(record, F.lit("\n")), "\n", 3), 1)
    return F.when(line.startswith("CATEGORY "), split_links(F.substring(line, 10, 1 << 30)))
