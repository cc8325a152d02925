"""Checking and typing dump records, including malformed ones."""

from __future__ import annotations

import datetime as dt

from golden import dump_text

from linkrank.sources.dump import classify_records, parse_dump, read_dump_text

UTC = dt.timezone.utc


def _records(spark, texts):
    return spark.createDataFrame([("made-up-dump.txt", t) for t in texts],
                                 "dump_file string, record string")


def _outcomes(spark, texts):
    outcomes = {r["record"]: r["outcome"] for r in classify_records(_records(spark, texts)).collect()}
    return [outcomes[t] for t in texts]


def test_valid_record_is_typed(spark):
    rec = dump_text(42, "Café_(band)", "2006-03-01T12:00:00+02:00", ["B|x", "B", "Café_(band)"])
    rows = parse_dump(_records(spark, [rec])).revisions.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["title"] == "Café_(band)"
    assert r["rev_id"] == 42
    assert r["rev_ts"].astimezone(UTC) == dt.datetime(2006, 3, 1, 10, 0, tzinfo=UTC)
    assert r["links"] == ["B|x", "B", "Café_(band)"]


def test_outcomes_in_rule_order(spark):
    good = dump_text(1, "A", "2006-01-01T00:00:00Z", ["B"])
    lines = good.split("\n")
    cases = {
        "crlf": good.replace("\n", "\r\n"),
        "too_few_lines": "\n".join(lines[:3]),
        "bad_header": "\n".join(["REVISION 9 1"] + lines[1:]),
        "bad_rev_id": good.replace(" 1 A ", " x1 A ", 1),
        "bad_time": good.replace("2006-01-01T00:00:00Z", "2006-02-30T00:00:00Z"),
        "bad_main": good.replace("MAIN B", "MAINB"),
        "ok": "\n" + good,
    }
    assert _outcomes(spark, list(cases.values())) == list(cases)


def test_time_forms(spark):
    base = dump_text(1, "A", "TIME", [])
    times = {
        "2006-01-01T00:00:00Z": "ok",
        "2006-01-01T00:00:00-05:00": "ok",
        "2006-01-01": "bad_time",
        "2006-01-01T00:00:00.123Z": "bad_time",
        "2006-13-01T00:00:00Z": "bad_time",
        "9999-01-01T00:00:00Z": "ok",
    }
    got = _outcomes(spark, [base.replace("TIME", t) for t in times])
    assert got == list(times.values())


def test_rev_id_must_fit_64_bits(spark):
    base = dump_text(1, "A", "2006-01-01T00:00:00Z", [])
    ids = {"9223372036854775807": "ok", "9223372036854775808": "bad_rev_id",
           "-5": "ok", "+5": "bad_rev_id", "5.0": "bad_rev_id"}
    got = _outcomes(spark, [base.replace(" 1 A ", f" {i} A ", 1) for i in ids])
    assert got == list(ids.values())


def test_main_line_forms(spark):
    base = dump_text(1, "A", "2006-01-01T00:00:00Z", [])
    mains = {"MAIN": [], "MAIN ": [], "MAIN  B\tC  D ": ["B", "C", "D"], "MAIN B B A": ["B", "B", "A"]}
    texts = [base.replace("\nMAIN\n", f"\n{m}\n") for m in mains]
    rows = classify_records(_records(spark, texts)).collect()
    assert [r["outcome"] for r in rows] == ["ok"] * 4
    assert [r["links"] for r in rows] == list(mains.values())


def test_repeated_record_gives_repeated_rows(spark):
    rec = dump_text(3, "A", "2006-01-01T00:00:00Z", ["B"])
    assert parse_dump(_records(spark, [rec, rec])).revisions.count() == 2


def test_text_dump_reader_keeps_every_record_at_tiny_split_sizes(spark, scratch):
    recs = [dump_text(i, f"T{i}", "2006-01-01T00:00:00Z", ["A"]) for i in range(20)]
    path = f"{scratch}/made-up-dump.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(r + "\n\n" for r in recs))
    size = len((recs[0] + "\n\n").encode())
    for split in (size - 1, size, size + 1, 64, 1 << 20):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            got = sorted(r["record"] for r in read_dump_text(spark, path).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert got == sorted(recs), split


def test_main_followed_by_a_tab_is_not_a_main_line(spark):
    base = dump_text(1, "A", "2006-01-01T00:00:00Z", [])
    assert _outcomes(spark, [base.replace("\nMAIN\n", "\nMAIN\tB\n")]) == ["bad_main"]
