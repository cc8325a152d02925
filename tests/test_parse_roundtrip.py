"""Writing revisions as dump records and parsing them back gives them again."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.sources.dump import parse_dump

UTC = dt.timezone.utc
# Titles and targets: no spaces, tabs or newlines; accents, CJK, brackets, quotes, pipes.
name = st.text(alphabet=st.sampled_from(list("AbçÉz_()'\"|1漢字")), min_size=1, max_size=6)
instant = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 1, 1),
                       timezones=st.just(UTC)).map(lambda t: t.replace(microsecond=0))
offset_minutes = st.sampled_from([0, 60, -300, 330, 840])
revision = st.tuples(name, st.integers(-(2 ** 63), 2 ** 63 - 1), instant, offset_minutes,
                     st.lists(name, max_size=5), st.lists(st.sampled_from([" ", "\t", "  ", " \t"]),
                                                          min_size=5, max_size=5))


def _record(title, rev_id, at, minutes, links, seps):
    local = at + dt.timedelta(minutes=minutes)
    if minutes == 0:
        zone = "Z"
    else:
        sign = "+" if minutes > 0 else "-"
        zone = f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
    stamp = local.strftime("%Y-%m-%dT%H:%M:%S") + zone
    # Line 3 must be MAIN alone or start with "MAIN ", so the separator after
    # MAIN begins with a space; the others may be tabs or runs.
    main = "MAIN" + "".join((" " if i == 0 else "") + seps[i % len(seps)] + x
                            for i, x in enumerate(links))
    lines = [f"REVISION 1 {rev_id} {title} {stamp} someone 2", "CATEGORY", "IMAGE", main,
             "TALK", "USER", "USER_TALK", "OTHER", "EXTERNAL", "TEMPLATE",
             "COMMENT made up for the test", "MINOR 0", "TEXTDATA 3"]
    return "\n".join(lines)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(revs=st.lists(revision, min_size=1, max_size=6))
def test_round_trip(spark, revs):
    records = [("made-up.txt", _record(*r)) for r in revs]
    df = spark.createDataFrame(records, "dump_file string, record string")
    got = sorted((r["title"], r["rev_id"], r["rev_ts"].astimezone(UTC), tuple(r["links"]))
                 for r in parse_dump(df).revisions.collect())
    want = sorted((t, i, at, tuple(links)) for t, i, at, _, links, _ in revs)
    assert got == want
