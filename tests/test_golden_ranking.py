"""The four ranking rules on the seven-revision golden history."""

from __future__ import annotations

import pytest
from golden import AS_OF_EARLY, EXPECTED, MULTIGRAPH_HALF, golden_revisions

from linkrank.functions.times import utc
from linkrank.operators import variants


def _scores(df):
    return {r["title"]: r["rank"] for r in df.collect()}


def _assert_scores(got, expected):
    assert set(got) == set(expected)
    for title, value in expected.items():
        assert got[title] == pytest.approx(value, abs=1e-8), title


@pytest.mark.parametrize("variant,rounds", sorted(EXPECTED))
def test_rule_matches_expected_scores(spark, variant, rounds):
    revs = golden_revisions(spark)
    got = _scores(variants.rank_variant(revs, variant, rounds, cutoff=utc(2030)))
    _assert_scores(got, EXPECTED[(variant, rounds)])


def test_as_of_cutoff_is_inclusive_and_drops_later_titles(spark):
    got = _scores(variants.rank_as_of(golden_revisions(spark), utc(2007, 3, 1), 2))
    _assert_scores(got, AS_OF_EARLY)


def test_multigraph_damping_and_initial(spark):
    got = _scores(variants.rank_multigraph(golden_revisions(spark), 2, 0.5, 2.0))
    _assert_scores(got, MULTIGRAPH_HALF)


def test_zero_rounds_return_start_scores(spark):
    revs = golden_revisions(spark)
    assert _scores(variants.rank_dedup(revs, 0)) == {t: 1.0 for t in "ABCDE"}
    assert _scores(variants.rank_voted_only(revs, 0)) == {t: 1.0 for t in "ABCDE"}
    assert _scores(variants.rank_multigraph(revs, 0, 0.85, 3.0)) == {t: 3.0 for t in "ABCDEX"}


def test_row_order_and_partitioning_do_not_matter(spark):
    revs = golden_revisions(spark)
    shuffled = revs.repartition(7).orderBy("rev_ts", ascending=False)
    a = _scores(variants.rank_dedup(revs, 5))
    b = _scores(variants.rank_dedup(shuffled, 5))
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)


def test_every_score_is_at_least_the_base_after_one_round(spark):
    got = _scores(variants.rank_multigraph(golden_revisions(spark), 1))
    assert min(got.values()) >= 0.15 - 1e-12


def test_dedup_equals_multigraph_on_deduplicated_lists(spark):
    from pyspark.sql import functions as F
    revs = golden_revisions(spark).withColumn("links", F.array_distinct("links"))
    a = _scores(variants.rank_dedup(revs, 4))
    # The multigraph rule starts link-only pages too; they do not vote, so
    # from round one on both rules agree.
    b = _scores(variants.rank_multigraph(revs, 4))
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)


def test_revisions_after_cutoff_change_nothing(spark):
    import datetime as dt

    from linkrank.sources.dump import REVISIONS_SCHEMA
    revs = golden_revisions(spark)
    late = spark.createDataFrame(
        [("A", 99, dt.datetime(2009, 1, 1, tzinfo=dt.timezone.utc), ["D", "D"]),
         ("Z", 100, dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc), ["A"])],
        REVISIONS_SCHEMA)
    a = _scores(variants.rank_as_of(revs, utc(2008), 10))
    b = _scores(variants.rank_as_of(revs.unionByName(late), utc(2008), 10))
    assert a == pytest.approx(b, abs=1e-12)


def test_all_rules_in_one_comparison_equal_each_rule_alone(spark):
    from linkrank.plans.ranking_jobs import all_variants
    rows = all_variants(golden_revisions(spark), 10).collect()
    for variant in ("dedup", "as_of", "voted_only", "multigraph"):
        got = {r["title"]: r["rank"] for r in rows if r["variant"] == variant}
        _assert_scores(got, EXPECTED[(variant, 10)])
