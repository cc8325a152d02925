"""Loading the input tables and checking job arguments."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.times import parse_instant_arg
from linkrank.operators.snapshot import latest_by_id
from linkrank.session import fresh_dir
from linkrank.sources.dump import (ParsedDump, read_dump_table, read_parsed, valid_revisions,
                                   write_parsed)
from linkrank.sources.sinks import new_version


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dump_table(spark, table_path(data_dir, "dump_records"))


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid revisions of the dump table (checked on the fly)."""
    return valid_revisions(dump_records(spark, data_dir))


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision by id per title: the current graph."""
    return latest_by_id(revisions(spark, data_dir))


def parse_and_quarantine(spark: SparkSession, data_dir: str, out_dir: str,
                         parsed: str | None = None) -> ParsedDump:
    """Check the dump once, writing revisions and set-aside records under
    ``out_dir/parsed``; later stages read the written revisions.

    ``parsed`` names a table an earlier parse already wrote (the ``parsed``
    version folder of ``parse_dump``); it is read instead of checking the
    dump again, so many rankings can share one pass over the dump."""
    if parsed is not None:
        return read_parsed(spark, parsed)
    return write_parsed(dump_records(spark, data_dir), new_version(f"{out_dir}/parsed"))


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir if out_dir is not None else fresh_dir(spark, job)


def parse_rounds(value: int | str | None, default: int = 10) -> int:
    """A round count: an int, or text of decimal digits only. Anything else
    raises instead of falling back to a default."""
    if value is None:
        return default
    if isinstance(value, bool):
        raise ValueError(f"rounds must be a whole number, got {value!r}")
    if isinstance(value, int):
        if value < 0:
            raise ValueError(f"rounds must be zero or more, got {value}")
        return value
    if isinstance(value, str) and value.isascii() and value.isdigit():
        return int(value)
    raise ValueError(f"rounds must be decimal digits only, got {value!r}")


def parse_cutoff(value: str | _dt.datetime | None, default: _dt.datetime) -> _dt.datetime:
    parsed = parse_instant_arg(value)
    return default if parsed is None else parsed
