"""Jobs over the raw dump: checking, typing and profiling revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.times import format_utc
from linkrank.operators.snapshot import both_latest
from linkrank.plans.common import dump_records, output_dir, parse_and_quarantine, revisions
from linkrank.sources.dump import classify_records, first_line_title


def parse_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed revisions ``(title, rev_id, rev_ts, links)`` of every valid
    record; malformed records are written aside with their reason.

    The dump is checked in one pass and written with each record's outcome under
    ``out_dir/parsed``; the returned table reads the valid rows of it.
    """
    out = output_dir(spark, out_dir, "parse_dump")
    return parse_and_quarantine(spark, data_dir, out).revisions


def dump_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per dump file and outcome (the first rule broken, or ``ok``),
    with how many of them began with a stray newline."""
    c = classify_records(dump_records(spark, data_dir))
    return c.groupBy("dump_file", "outcome").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("record").startswith("\n"), True)).alias("leading_blank"))


def repeated_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record texts that occur in more than one row, with their number of
    copies, the files holding them and the title they name.

    Candidates are found by a 256-bit digest first, so the full texts of
    unique records, nearly all of them, are never shuffled; the candidates are
    then grouped by their exact text, so a digest collision cannot merge two
    different records.
    """
    records = dump_records(spark, data_dir)
    digest = F.sha2(F.col("record"), 256)
    repeated = (records.select(digest.alias("d")).groupBy("d").count()
                .where(F.col("count") > 1).select("d"))
    candidates = records.withColumn("d", digest).join(repeated, "d", "left_semi")
    return candidates.groupBy("record").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("dump_file")).alias("files"),
    ).where(F.col("copies") > 1).select(
        "record", "copies", "files", first_line_title(F.col("record")).alias("title"))


def revisions_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct revisions per title with their time range and greatest id.

    Duplicates are removed on the full revision first; that shuffle is keyed
    by the whole revision, so a heavily edited title spreads over all tasks,
    and the per-title count after it is partially aggregated."""
    distinct = revisions(spark, data_dir).dropDuplicates(["title", "rev_id", "rev_ts", "links"])
    return distinct.groupBy("title").agg(
        F.count(F.lit(1)).alias("revisions"), F.min("rev_ts").alias("first_ts"),
        F.max("rev_ts").alias("last_ts"), F.max("rev_id").alias("max_rev_id"))


def tied_revision_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(title, rev_ts)`` pairs held by two or more distinct revision ids,
    with the id a time-based choice takes (the greatest)."""
    ids = revisions(spark, data_dir).select("title", "rev_ts", "rev_id").distinct()
    return (ids.groupBy("title", "rev_ts").agg(
        F.count(F.lit(1)).alias("revisions"), F.max("rev_id").alias("chosen_rev_id"))
        .where(F.col("revisions") >= 2))


def revisions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit activity over time: per calendar month (UTC) of revision time,
    the valid revisions, the distinct titles edited and the distinct
    revisions (repeated identical records count once)."""
    revs = revisions(spark, data_dir).select(
        F.substring(format_utc(F.col("rev_ts")), 1, 7).alias("month"),
        "title", "rev_id", "rev_ts", "links")
    return revs.groupBy("month").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("title", "rev_id", "rev_ts", "links").alias("distinct_revisions"))


def export_revisions_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions with times as UTC ISO 8601 text, whatever the session zone."""
    return revisions(spark, data_dir).select(
        "title", "rev_id", format_utc(F.col("rev_ts")).alias("rev_time"))


def snapshot_choice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose latest revision by id is not their latest by time.

    Both choices come from one aggregation over the revisions."""
    both = both_latest(revisions(spark, data_dir))
    return both.where(F.col("by_id.rev_id") != F.col("by_time.rev_id")).select(
        "title", F.col("by_id.rev_id").alias("by_id_rev_id"),
        F.col("by_id.rev_ts").alias("by_id_ts"),
        F.col("by_time.rev_id").alias("by_time_rev_id"),
        F.col("by_time.rev_ts").alias("by_time_ts"))


# Reference SQL (DuckDB, over the input tables as views of the same names).
# Every record with its outcome and, when valid, its typed fields.
DUMP_OUTCOMES_SQL = r"""
WITH bodies AS (
  SELECT dump_file, record, regexp_replace(record, '^\n+', '') AS body FROM dump_records
), split AS (
  SELECT *, string_split(body, chr(10)) AS lines FROM bodies
), toks AS (
  SELECT *, string_split(lines[1], ' ') AS toks, lines[4] AS line3 FROM split
), typed AS (
  SELECT *, toks[3] AS rev_text, toks[5] AS t FROM toks
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
          AND (t[20:] = 'Z' OR ((CAST(t[21:22] AS INT) < 18 OR t[21:25] = '18:00')
                                AND CAST(t[24:25] AS INT) <= 59))
      THEN try_strptime(t[1:19], '%Y-%m-%dT%H:%M:%S')
           - CASE WHEN t[20:] = 'Z' THEN to_minutes(0)
                  ELSE to_minutes((CASE WHEN t[20] = '+' THEN 1 ELSE -1 END)
                                  * (CAST(t[21:22] AS BIGINT) * 60 + CAST(t[24:25] AS BIGINT))) END
    END AS ts
  FROM typed
), checked AS (
  SELECT *,
    CASE
      WHEN contains(body, chr(13)) THEN 'crlf'
      WHEN len(lines) < 4 THEN 'too_few_lines'
      WHEN len(toks) < 5 OR toks[4] = '' THEN 'bad_header'
      WHEN NOT regexp_full_match(rev_text, '-?[0-9]+') OR TRY_CAST(rev_text AS BIGINT) IS NULL THEN 'bad_rev_id'
      WHEN ts IS NULL THEN 'bad_time'
      WHEN NOT (line3 = 'MAIN' OR starts_with(line3, 'MAIN ')) THEN 'bad_main'
      ELSE 'ok'
    END AS outcome
  FROM timed
)
SELECT dump_file, record, outcome,
  CASE WHEN outcome = 'ok' THEN toks[4] END AS title,
  CASE WHEN outcome = 'ok' THEN TRY_CAST(rev_text AS BIGINT) END AS rev_id,
  CASE WHEN outcome = 'ok' THEN ts END AS rev_ts,
  CASE WHEN outcome = 'ok' THEN
    list_filter(regexp_split_to_array(substr(line3, 5), '[ \t]+'), lambda x: x <> '') END AS links
FROM checked
"""

# Valid revisions, one row per valid record.
VALID_REVISIONS_SQL = f"""
SELECT title, rev_id, rev_ts, links FROM ({DUMP_OUTCOMES_SQL}) WHERE outcome = 'ok'
"""

PARSE_DUMP_SQL = VALID_REVISIONS_SQL

DUMP_QUALITY_REPORT_SQL = f"""
SELECT dump_file, outcome, count(*) AS records,
       count(*) FILTER (WHERE starts_with(record, chr(10))) AS leading_blank
FROM ({DUMP_OUTCOMES_SQL}) GROUP BY dump_file, outcome
"""

REPEATED_DUMP_RECORDS_SQL = r"""
SELECT record, count(*) AS copies, list_sort(list(DISTINCT dump_file)) AS files,
       string_split(string_split(regexp_replace(record, '^\n+', ''), chr(10))[1], ' ')[4] AS title
FROM dump_records GROUP BY record HAVING count(*) > 1
"""

REVISIONS_PER_ARTICLE_SQL = f"""
WITH revisions AS (SELECT DISTINCT * FROM ({VALID_REVISIONS_SQL}))
SELECT title, count(*) AS revisions, min(rev_ts) AS first_ts, max(rev_ts) AS last_ts,
       max(rev_id) AS max_rev_id
FROM revisions GROUP BY title
"""

TIED_REVISION_TIMES_SQL = f"""
SELECT title, rev_ts, count(DISTINCT rev_id) AS revisions, max(rev_id) AS chosen_rev_id
FROM ({VALID_REVISIONS_SQL}) GROUP BY title, rev_ts HAVING count(DISTINCT rev_id) >= 2
"""

EXPORT_REVISIONS_UTC_SQL = f"""
SELECT title, rev_id, strftime(rev_ts, '%Y-%m-%dT%H:%M:%SZ') AS rev_time
FROM ({VALID_REVISIONS_SQL})
"""

SNAPSHOT_CHOICE_CONFLICTS_SQL = f"""
WITH revisions AS ({VALID_REVISIONS_SQL}),
by_id AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title
      ORDER BY rev_id DESC, links DESC, rev_ts DESC) AS rn FROM revisions) WHERE rn = 1),
by_time AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title
      ORDER BY rev_ts DESC, rev_id DESC, links DESC) AS rn FROM revisions) WHERE rn = 1)
SELECT i.title, i.rev_id AS by_id_rev_id, i.rev_ts AS by_id_ts,
       t.rev_id AS by_time_rev_id, t.rev_ts AS by_time_ts
FROM by_id i JOIN by_time t USING (title) WHERE i.rev_id <> t.rev_id
"""

REVISIONS_BY_MONTH_SQL = f"""
SELECT strftime(rev_ts, '%Y-%m') AS month, count(*) AS revisions, count(DISTINCT title) AS titles,
       count(DISTINCT (title, rev_id, rev_ts, links)) AS distinct_revisions
FROM ({VALID_REVISIONS_SQL}) GROUP BY 1
"""
