"""Exact quantiles, summaries and heavy hitters against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from linkrank.operators.sketches import heavy_hitters
from linkrank.operators.stats import approx_quantiles, describe, exact_quantiles
from linkrank.operators.topk import top_k


def _values(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for g, n in [("big", 997), ("dup", 40), ("one", 1), ("two", 2)]:
        for _ in range(n):
            v = rnd.choice([0.5, 1.5, 2.5]) if g == "dup" else rnd.gauss(1.0, 0.3)
            rows.append((g, v))
    rows.append(("big", None))
    return spark.createDataFrame(rows, "g string, v double"), rows


def test_exact_quantiles_match_numpy_linear(spark):
    df, rows = _values(spark)
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, "g", "v").collect()}
    for g in {"big", "dup", "one", "two"}:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for q in (0.25, 0.5, 0.75):
            assert got[(g, q)] == pytest.approx(np.quantile(vals, q), abs=1e-12), (g, q)


def test_describe_matches_pandas(spark):
    df, rows = _values(spark, seed=11)
    got = {r["g"]: r for r in describe(df, "g", "v").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        d = part["v"].describe()
        row = got[g]
        assert row["count"] == d["count"]
        for ours, theirs in [("mean", "mean"), ("min", "min"), ("p25", "25%"), ("p50", "50%"),
                             ("p75", "75%"), ("max", "max")]:
            assert row[ours] == pytest.approx(d[theirs], abs=1e-12)
        if d["count"] > 1:
            assert row["std"] == pytest.approx(d["std"], abs=1e-12)
        else:
            assert row["std"] is None


def test_describe_of_fixture_runs(spark):
    # Two-round dedup and voted-only scores of the golden history.
    dedup = dict(A=1.119236111, B=0.393194444, C=0.704861111, D=0.15, E=0.876041667, X=0.334166667)
    voted = dict(A=1.01328125, B=0.4846875, C=0.56171875, E=0.8459375, X=0.394375)
    rows = [("pr_dedup", v) for v in dedup.values()] + [("pr_voted_only", v) for v in voted.values()]
    got = {r["run"]: r for r in describe(spark.createDataFrame(rows, "run string, rank double"),
                                         "run", "rank").collect()}
    assert got["pr_dedup"]["std"] == pytest.approx(0.366784001, abs=1e-8)
    assert got["pr_dedup"]["p25"] == pytest.approx(0.348923611, abs=1e-8)
    assert got["pr_voted_only"]["p75"] == pytest.approx(0.8459375, abs=1e-8)
    assert got["pr_voted_only"]["count"] == 5


def test_approx_quantiles_are_actual_values_near_the_position(spark):
    vals = [float(i) for i in range(1, 2001)]
    df = spark.createDataFrame([(v,) for v in vals], "rank double")
    n = len(vals)
    for r in approx_quantiles(df, "rank", [0.01, 0.5, 0.99]).collect():
        assert r["value"] in vals
        pos = vals.index(r["value"]) + 1
        assert abs(pos - int(np.ceil(r["q"] * n))) <= 0.01 * n


def test_heavy_hitters_guarantees_on_skewed_items(spark):
    rnd = random.Random(3)
    items = (["hub"] * 3000 + ["warm"] * 600 + ["mild"] * 30
             + [f"p{rnd.randint(0, 50000)}" for _ in range(16400)])
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in [*items, None]], "dst string").repartition(6)
    share = 0.0025
    got = {r["item"]: r["estimate"] for r in heavy_hitters(df, "dst", share).collect()}
    bound = share * len(items)
    truth = pd.Series(items).value_counts()
    assert set(truth[truth > 2 * bound].index) <= set(got)
    assert len(got) <= 1 / share
    for item, estimate in got.items():
        assert truth[item] >= bound and abs(estimate - truth[item]) <= bound


def test_quantiles_when_half_of_all_values_are_equal(spark):
    rnd = random.Random(5)
    values = [0.15] * 500 + [rnd.uniform(0, 1) for _ in range(499)]
    df = spark.createDataFrame([("all", v) for v in values], "g string, v double").repartition(5)
    qs = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    got = {r["q"]: r["quantile"] for r in exact_quantiles(df, "g", "v", qs).collect()}
    assert got == {q: pytest.approx(np.quantile(values, q), abs=1e-12) for q in qs}


def test_top_k_positions_and_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "t string, n int")
    from pyspark.sql import functions as F
    got = [tuple(r) for r in top_k(df, 3, [F.desc("n"), F.asc("t")]).collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]
