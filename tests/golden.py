"""A seven-revision history on which all four ranking rules differ.

``X`` is linked to but never has a revision; A links to itself and twice to
B; B's latest revision by id is older than its latest by time; C sits exactly
on the cutoff used below; D is linked by nobody; E links nowhere.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.dump import REVISIONS_SCHEMA


GOLDEN_ROWS = [
    (1, "A", "2007-01-01", ["B"]),
    (5, "A", "2007-06-01", ["B", "B", "C", "A"]),
    (2, "B", "2007-05-01", ["A", "X"]),
    (6, "B", "2007-02-01", ["C", "X"]),
    (3, "C", "2007-03-01", ["A", "E"]),
    (4, "D", "2007-04-01", ["C"]),
    (7, "E", "2007-07-01", []),
]


def golden_revisions(spark: SparkSession) -> DataFrame:
    rows = [(t, i, _dt.datetime.fromisoformat(d + "T00:00:00+00:00"), links)
            for i, t, d, links in GOLDEN_ROWS]
    return spark.createDataFrame(rows, REVISIONS_SCHEMA)


def dump_text(rev_id: int, title: str, time: str, links: list[str]) -> str:
    """One dump record in the positional layout (filler on unused lines)."""
    main = "MAIN" + "".join(" " + x for x in links)
    lines = [f"REVISION 9 {rev_id} {title} {time} someone 1", "CATEGORY", "IMAGE", main,
             "TALK", "USER", "USER_TALK", "OTHER", "EXTERNAL", "TEMPLATE", "COMMENT made up",
             "MINOR 0", "TEXTDATA 1"]
    return "\n".join(lines)


# Expected scores, damping 0.85, start 1.0 unless stated.
EXPECTED = {
    ("dedup", 1): dict(A=0.858333333, B=0.433333333, C=1.708333333, D=0.15, E=0.575, X=0.575),
    ("dedup", 2): dict(A=1.119236111, B=0.393194444, C=0.704861111, D=0.15, E=0.876041667,
                       X=0.334166667),
    ("dedup", 10): dict(A=0.549624727, B=0.307203358, C=0.566303990, D=0.15, E=0.392421369,
                        X=0.281600632),
    ("as_of", 1): dict(A=1.0, B=0.575, C=1.425, D=0.15, E=0.575, X=0.575),
    ("as_of", 2): dict(A=1.0, B=0.575, C=0.7025, D=0.15, E=0.755625, X=0.394375),
    ("as_of", 10): dict(A=0.527462977, B=0.374171765, C=0.501671765, D=0.15, E=0.365825238,
                        X=0.311637738),
    ("voted_only", 1): dict(A=0.7875, B=0.575, C=1.6375, E=0.575, X=0.575),
    ("voted_only", 2): dict(A=1.01328125, B=0.4846875, C=0.56171875, E=0.8459375, X=0.394375),
    ("voted_only", 10): dict(A=0.394234628, B=0.319325284, C=0.371778382, E=0.309571986,
                             X=0.287115740),
    ("multigraph", 1): dict(A=0.7875, B=0.575, C=1.6375, D=0.15, E=0.575, X=0.575),
    ("multigraph", 2): dict(A=1.01328125, B=0.4846875, C=0.68921875, D=0.15, E=0.8459375,
                            X=0.394375),
    ("multigraph", 10): dict(A=0.480642489, B=0.355776006, C=0.532783513, D=0.15,
                             E=0.377754486, X=0.302395510),
}
AS_OF_EARLY = dict(A=0.394375, B=0.63875, C=0.575, E=0.394375, X=0.575)  # cutoff 2007-03-01, 2 rounds
MULTIGRAPH_HALF = dict(A=1.21875, B=0.8125, C=1.15625, D=0.5, E=1.0625, X=0.75)  # d=0.5, start 2, 2 rounds
