"""Jobs over result files of earlier ranking runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import runs as R
from linkrank.operators.stats import describe
from linkrank.plans.common import output_dir, table_path
from linkrank.session import checkpoint_root
from linkrank.sources.results import load_rank_results as parse_results
from linkrank.sources.results import read_result_files
from linkrank.sources.sinks import new_version

# Runs recorded in the result table, in the order their columns appear.
RESULT_RUNS = ("mr_r10", "spark_r10", "asof_2005", "orig_r10", "nb_r20")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "rank_results")).select("file_name", "line")


def load_rank_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(run, title, rank)`` for every readable result line. The other lines go
    to ``out_dir/rejected``, each with its problem."""
    loaded = parse_results(_lines(spark, data_dir))
    out = output_dir(spark, out_dir, "load_rank_results")
    loaded.rejected.write.mode("errorifexists").parquet(new_version(f"{out}/rejected"))
    return loaded.scores


def compare_runs(spark: SparkSession, data_dir: str, runs=RESULT_RUNS) -> DataFrame:
    """Scores of the recorded runs side by side per title."""
    return R.compare_runs(parse_results(_lines(spark, data_dir)).scores, list(runs))


def describe_runs(spark: SparkSession, data_dir: str, runs=RESULT_RUNS) -> DataFrame:
    """Summary statistics of each recorded run over its one value per title."""
    wide = compare_runs(spark, data_dir, runs)
    return describe(R.long_form(wide, list(runs)), "run", "rank")


def comparison_tail(spark: SparkSession, data_dir: str, n: int = 60, runs=RESULT_RUNS) -> DataFrame:
    """The last ``n`` titles of the run comparison, in ascending order."""
    return R.comparison_tail(compare_runs(spark, data_dir, runs), n)


def compare_result_files(spark: SparkSession, pattern: str,
                         out_dir: str | None = None) -> DataFrame:
    """How far the runs agree whose result files match ``pattern``: one row per
    pair of runs. Unreadable lines go to ``out_dir/rejected`` with their file."""
    loaded = parse_results(read_result_files(spark, pattern), finite=True)
    out = output_dir(spark, out_dir, "compare_result_files")
    loaded.rejected.write.mode("errorifexists").parquet(new_version(f"{out}/rejected"))
    checkpoint_root(spark)
    return R.agreement(loaded.scores)


# Reference SQL (DuckDB, over the input tables as views of the same names).
LOAD_RANK_RESULTS_SQL = r"""
WITH parsed AS (
  SELECT regexp_replace(regexp_replace(file_name, '^ranks_', ''), '\.txt$', '') AS run, line,
         regexp_matches(line, '[ \t]') AS has_sep,
         regexp_extract(line, '^([^ \t]*)[ \t]', 1) AS title,
         TRY_CAST(regexp_extract(line, '^[^ \t]*[ \t](.*)$', 1) AS DOUBLE) AS rank
  FROM rank_results)
SELECT run, title, rank FROM parsed
WHERE line <> '' AND has_sep AND title <> '' AND rank IS NOT NULL
"""

COMPARE_RUNS_SQL = f"""
WITH s AS ({LOAD_RANK_RESULTS_SQL})
SELECT title,
  max(rank) FILTER (WHERE run = 'mr_r10') AS pr_mr_r10,
  max(rank) FILTER (WHERE run = 'spark_r10') AS pr_spark_r10,
  max(rank) FILTER (WHERE run = 'asof_2005') AS pr_asof_2005,
  max(rank) FILTER (WHERE run = 'orig_r10') AS pr_orig_r10,
  max(rank) FILTER (WHERE run = 'nb_r20') AS pr_nb_r20
FROM s GROUP BY title
"""

COMPARISON_TAIL_SQL = f"""
SELECT * FROM (SELECT * FROM ({COMPARE_RUNS_SQL}) ORDER BY title DESC LIMIT 60) ORDER BY title
"""

# Sample deviation and quantiles as pandas' describe() computes them.
DESCRIBE_RUNS_SQL = f"""
WITH s AS ({LOAD_RANK_RESULTS_SQL}), v AS (SELECT run, title, max(rank) AS rank FROM s GROUP BY run, title)
SELECT run, count(rank) AS count, avg(rank) AS mean, stddev_samp(rank) AS std, min(rank) AS min,
  quantile_cont(rank, 0.25) AS p25, quantile_cont(rank, 0.5) AS p50,
  quantile_cont(rank, 0.75) AS p75, max(rank) AS max
FROM v GROUP BY run
"""
