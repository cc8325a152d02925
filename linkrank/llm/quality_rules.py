"""Quality rules: a table of thresholds turned into one projection.

Everything here is built-in SQL functions, so a whole filter runs inside one
scan: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Everyday words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "with", "on", "as", "be",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "von", "zu", "den", "mit", "sich",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "qui", "du", "en", "dans", "pour",
    "el", "los", "las", "del", "y", "por", "para", "con", "no", "se", "su", "al", "lo",
)

#: Name of the measure, lowest and highest value that passes (None: no bound).
RULES = (
    ("chars_per_word", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("upper_case_share", None, 0.4),
    ("duplicate_line_share", None, 0.3),
)


def _share(part: Column, whole: Column) -> Column:
    """Part over whole; 0 where there is no whole."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with their counts added as a struct ``measures``.

    ``n_repeat_words`` counts words that lie in a run of eight words found
    twice or more in the same text. Runs are compared by a 64-bit hash; only a
    text that repeats one sorts them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("*", F.struct(
        F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_upper"),
    ).alias("_text"))
    words = F.col("_text.words")
    runs = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))).otherwise(F.array().cast("array<long>"))
    counted = counted.withColumn("_runs", runs)
    ordered = F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).otherwise(F.array().cast("array<struct<h:long,i:int>>"))
    counted = counted.withColumn("_ordered", ordered)

    def repeated(x: Column, k: Column) -> Column:
        same = [F.get("_ordered", k + d)["h"].eqNullSafe(x["h"]) for d in (-1, 1)]
        return same[0] | same[1]

    starts = F.array_sort(F.transform(F.filter("_ordered", repeated), lambda x: x["i"]))
    counted = counted.withColumn("_starts", starts)
    covered = F.aggregate(
        F.transform("_starts", lambda i, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - i, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    n_lines = F.size("_text.lines").cast("long")
    return counted.withColumn("measures", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.col("_text.n_symbols").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct("_text.lines"))).alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        n_lines.alias("n_lines"), F.col("_text.n_upper").alias("n_upper"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long")
        .alias("n_stop_words"),
    )).drop("_text", "_runs", "_ordered", "_starts")


def passes(rules=RULES) -> Column:
    """The threshold table as one condition over ``measures``."""
    m = F.col("measures")
    values = {
        "chars_per_word": _share(m["word_chars"], m["n_words"]),
        "symbols_per_word": _share(m["n_symbols"], m["n_words"]),
        "stop_word_share": _share(m["n_stop_words"], m["n_words"]),
        "upper_case_share": _share(m["n_upper"], m["word_chars"]),
        "duplicate_line_share": _share(m["n_dup_lines"], m["n_lines"]),
    }
    verdict = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            verdict = verdict & (values[name] >= least)
        if most is not None:
            verdict = verdict & (values[name] <= most)
    return verdict


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        rules=RULES) -> DataFrame:
    """Counts and verdict of every row.

    ``base_failed``: under 20 words, or over 30 % of them in repeated runs of
    eight. ``kept``: not that, and within every threshold. A null or blank text
    has no words and fails; repeated rows get equal results; other columns are
    ignored.
    """
    rows = measure(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    m = F.col("measures")
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return rows.select(
        F.col("id").alias(id_col),
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                  "n_repeat_words")),
        failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules over every document."""
    return apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
