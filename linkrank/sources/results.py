"""Result files of earlier ranking runs, and saved ranking state.

Result lines are ``<title> <score>`` or ``<title>\\t<score>`` without header
or quoting, so ``NaN``, ``null`` and ``"Quoted`` are ordinary titles. State
lines are ``<title>\\t<rank>|<out_degree>|<target> <target> ...``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def run_label(file_name: Column) -> Column:
    """File name without a leading ``ranks_`` and a trailing ``.txt``."""
    return F.regexp_replace(F.regexp_replace(file_name, r"^ranks_", ""), r"\.txt$", "")


def read_result_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Raw result text as ``(file_name, line)`` rows. ``pattern`` may match files
    or folders of part files; ``file_name`` is the name that it matched."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    depth = fs.makeQualified(path).toUri().getPath().count("/")
    local = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    name = F.url_decode(F.replace(F.get(F.split(local, "/"), depth), F.lit("+"), F.lit("%2B")))
    return spark.read.text(pattern).select(name.alias("file_name"), F.col("value").alias("line"))


def classify_result_lines(lines: DataFrame) -> DataFrame:
    """Adds ``run``, ``title``, ``rank`` and ``problem`` (null when the line
    reads).

    A line reads when it is non-empty, has a space or tab after a non-empty
    title, and the rest reads as a double.
    """
    line = F.col("line")
    separated = line.rlike(r"[ \t]")
    title = F.when(separated, F.regexp_extract(line, r"^([^ \t]*)", 1))
    rest = F.when(separated, F.regexp_extract(line, r"(?s)^[^ \t]*[ \t](.*)$", 1))
    rank = rest.try_cast("double")
    problem = (F.when(line == F.lit(""), F.lit("empty"))
               .when(~separated, F.lit("no_separator"))
               .when(title == F.lit(""), F.lit("empty_title"))
               .when(rank.isNull(), F.lit("bad_score")))
    return lines.select("file_name", "line", run_label(F.col("file_name")).alias("run"),
                        title.alias("title"), rank.alias("rank"), problem.alias("problem"))


@dataclass
class LoadedResults:
    scores: DataFrame
    rejected: DataFrame


def load_rank_results(lines: DataFrame, finite: bool = False) -> LoadedResults:
    """``(run, title, rank)`` for every readable line, repeats kept; the rest
    set aside with the reason. With ``finite``, so are infinite and NaN scores."""
    c = classify_result_lines(lines)
    if finite:
        # A finite number minus itself is 0; the others give NaN.
        c = c.withColumn("problem", F.when(F.isnan(F.col("rank") - F.col("rank")), F.lit("not_finite"))
                         .otherwise(F.col("problem")))
    return LoadedResults(
        c.where(F.col("problem").isNull()).select("run", "title", "rank"),
        c.where(F.col("problem").isNotNull()).select("file_name", "line", "problem"))


STATE_SCHEMA = "title string, rank double, out_degree int, links array<string>"


def read_state_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved state text files (one folder or a glob) as ``(state_file, line)``
    rows, ready for :func:`load_rank_state`."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("state_file"), F.col("value").alias("line"))


@dataclass
class LoadedState:
    state: DataFrame
    rejected: DataFrame


def classify_state_lines(lines: DataFrame, tabs_in_titles: bool = False) -> DataFrame:
    """Parses state lines into typed columns plus ``problem``.

    Title is the text before the first tab, or the last one if titles may
    hold tabs; the rest splits at '|' into at
    most three parts: a finite decimal rank, a non-negative integer
    out-degree, and links split at single spaces with empty strings dropped
    (a '|' after the second stays inside a target). The out-degree must
    equal the number of links.
    """
    line = F.col("line")
    tab = (F.length(line) - F.length(F.substring_index(line, "\t", -1)) if tabs_in_titles
           else F.instr(line, "\t"))
    title = F.when(tab > 0, F.substring(line, F.lit(1), tab - 1))
    rest = F.when(tab > 0, F.substring(line, tab + 1, F.lit(1 << 30)))
    parts = F.split(rest, r"\|", 3)
    rank_text = F.get(parts, 0)
    degree_text = F.get(parts, 1)
    links_text = F.get(parts, 2)
    rank = F.when(rank_text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  rank_text.try_cast("double"))
    degree = F.when(degree_text.rlike(r"^[0-9]+$"), degree_text.try_cast("int"))
    links = F.filter(F.split(F.coalesce(links_text, F.lit("")), " ", -1), lambda x: x != F.lit(""))
    problem = (F.when(tab == 0, F.lit("no_tab"))
               .when(F.size(parts) < 3, F.lit("too_few_fields"))
               .when(rank.isNull() | F.isnan(rank) | (F.abs(rank) == F.lit(float("inf"))),
                     F.lit("bad_rank"))
               .when(degree.isNull(), F.lit("bad_out_degree"))
               .when(degree != F.size(links), F.lit("degree_mismatch")))
    return lines.select("line", title.alias("title"), rank.alias("rank"),
                        degree.alias("out_degree"), links.alias("links"), problem.alias("problem"))


def load_rank_state(lines: DataFrame, tabs_in_titles: bool = False) -> LoadedState:
    """Valid state, one row per title, and the lines set aside.

    Identical lines count once. Invalid lines are set aside, and so are all
    lines of a title that has two different valid lines (the state would be
    ambiguous). The title-level check is one aggregation keyed by title.
    """
    c = classify_state_lines(lines.select("line").distinct(), tabs_in_titles)
    valid = c.where(F.col("problem").isNull())
    per_title = valid.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("rank", "out_degree", "links")).alias("s"))
    state = (per_title.where(F.col("n") == 1)
             .select("title", "s.rank", "s.out_degree", "s.links"))
    conflicted = (valid.join(per_title.where(F.col("n") > 1).select("title"), "title", "left_semi")
                  .select("line", F.lit("conflicting_lines").alias("problem")))
    rejected = (c.where(F.col("problem").isNotNull()).select("line", "problem")
                .unionByName(conflicted))
    return LoadedState(state, rejected)
