"""Removes passages that an earlier document already has.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Three steps keep the data that moves small:

1. Fragments (see ``anchors``) meet by the hash of their anchor. Where a smaller
   document has the very same fragment, all of it goes.
2. Where fragments around an anchor differ, the first document of each travels
   with its bytes to tasks that sort their suffixes column by column (see
   ``suffix_columns``), and so find the strings that they share.
3. What was found returns to the documents as byte ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.anchors import CHOICE, SPAN, fragments
from linkrank.llm.arrow_text import bytes_of, chunks
from linkrank.llm.suffix_columns import COLUMNS, NOTHING, repeated_starts

#: Text cut into fragments at a time: hashing takes some 60 times as much memory.
CHUNK_BYTES = 1 << 20
#: Text whose anchors meet in one bucket, on average. Buckets are looked at one by one,
#: so a task's memory doesn't grow with the input.
BUCKET_BYTES = 4 << 20
#: Fragments whose suffixes are sorted together; all of one anchor stay together.
SORTED_TOGETHER = 30_000


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 more bits of each anchor's hash. Two anchors that agree by
    chance only cost a comparison later, as fragments have a hash of their own."""
    high = (keys >> np.uint64(32)) % np.uint64(buckets)
    return (high << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[starts, len(values)], pa.int32()), pa.array(values))


def _anchors_by_bucket(source: DataFrame, buckets: int) -> DataFrame:
    """A row per bucket and few megabytes of text: hashes of anchors and of whole
    fragments, document by document."""

    def collect(batches):
        for batch in chunks(batches, "text", CHUNK_BYTES):
            ids = batch.column("id").to_numpy()
            found = fragments(*bytes_of(batch.column("text")))
            if not len(found.key):
                continue
            short = _short(found.key, buckets)
            order = np.argsort(short >> 32, kind="stable")
            short, owner, whole = short[order], found.owner[order], found.whole[order]
            bucket = short >> 32
            row = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            part = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])])
            at = np.searchsorted(part, row)
            yield pa.record_batch({
                "bucket": bucket[row], "ids": _lists(ids[owner[part]], at),
                "sizes": _lists(np.diff(np.r_[part, len(short)]).astype(np.int32), at),
                "keys": _lists((short & 0xFFFFFFFF).astype(np.uint32).view(np.int32), row),
                "wholes": _lists(whole.view(np.int64), row)})

    return source.mapInArrow(collect, "bucket long, ids array<long>, sizes array<int>, keys array<int>, "
                                      "wholes array<long>")


FOUND = pa.schema([("id", pa.int64()), ("settled", pa.list_(pa.int64())), ("open", pa.list_(pa.int64()))])


def _shared_anchors(source: DataFrame, buckets: int) -> DataFrame:
    """``id`` and hashes of fragments: those that are ``settled``, as a smaller
    document has the same, and those ``open``, to be compared with others."""

    def share(table):
        table = table.combine_chunks()
        flat = {name: table[name].chunk(0).flatten().to_numpy() for name in ("ids", "sizes", "keys", "wholes")}
        return pa.Table.from_batches(list(compare(
            np.repeat(flat["ids"], flat["sizes"]), flat["keys"], flat["wholes"])), FOUND)

    def compare(doc, key, whole):
        order = np.lexsort((whole, key))
        doc, key, whole = doc[order], key[order], whole[order]
        new_key = np.r_[True, key[1:] != key[:-1]]
        new_whole = new_key | np.r_[True, whole[1:] != whole[:-1]]
        group, anchor = np.flatnonzero(new_whole), np.flatnonzero(new_key)
        first = np.repeat(np.minimum.reduceat(doc, group), np.diff(np.r_[group, len(doc)]))
        sizes = np.diff(np.r_[anchor, len(doc)])
        compared = np.repeat((np.add.reduceat(new_whole, anchor, dtype=np.int64) > 1)
                             & (np.minimum.reduceat(doc, anchor) != np.maximum.reduceat(doc, anchor)), sizes)
        settled = doc != first
        for name, chosen in (("settled", settled), ("open", compared & ~settled)):
            ids, hashes = doc[chosen], whole[chosen]
            order = np.argsort(ids, kind="stable")
            ids, hashes = ids[order], hashes[order]
            row = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else []
            for at in range(0, len(row), 10_000):
                part = row[at:at + 10_000]
                stop = row[at + 10_000] if at + 10_000 < len(row) else len(ids)
                lists = _lists(hashes[part[0]:stop], part - part[0])
                none = pa.nulls(len(part), lists.type)
                yield pa.record_batch({"id": ids[part], "settled": lists if name == "settled" else none,
                                       "open": lists if name == "open" else none})

    found = _anchors_by_bucket(source, buckets).groupBy("bucket").applyInArrow(
        share, "id long, settled array<long>, open array<long>")
    return found.groupBy("id").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("settled", "open")))


def _listed(batch: pa.RecordBatch, column: str, found) -> np.ndarray:
    """Numbers of the fragments whose hash stands in the list of their text."""
    lists = batch.column(column)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    factor = np.int64(0x5851F42D4C957F2D)
    return np.flatnonzero(np.isin(found.whole.view(np.int64) ^ found.owner * factor, known ^ owner * factor))


def _shared_fragments(batches):
    """The bytes of open fragments, and the ranges of settled ones."""
    for batch in chunks(batches, "text", CHUNK_BYTES):
        if not any(pc.any(pc.greater(pc.list_value_length(batch.column(c)), 0)).as_py() for c in ("open", "settled")):
            continue
        data, offsets = bytes_of(batch.column("text"))
        found = fragments(data, offsets)
        ids, base = batch.column("id").to_numpy(), offsets[found.owner]
        sent, settled = _listed(batch, "open", found), _listed(batch, "settled", found)
        if len(sent):
            length = found.end[sent] + SPAN - 1 - found.begin[sent]
            ends = np.cumsum(length)
            at = np.arange(ends[-1]) + np.repeat(found.begin[sent] - ends + length, length)
            pieces = pa.Array.from_buffers(pa.binary(), len(sent), [
                None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(data[at])])
            yield pa.record_batch({
                "key": found.key[sent].view(np.int64), "id": ids[found.owner[sent]],
                "begin": found.begin[sent] - base[sent], "end": found.end[sent] - base[sent],
                "lead": found.anchor[sent] - found.begin[sent], "piece": pieces})
        if len(settled):
            begin, end = found.begin[settled], found.end[settled] + SPAN - 1
            owner = found.owner[settled]
            fresh = np.flatnonzero(np.r_[True, (begin[1:] > end[:-1]) | (owner[1:] != owner[:-1])])
            last = np.r_[fresh[1:], len(begin)] - 1
            yield pa.record_batch({
                "key": found.key[settled[fresh]].view(np.int64), "id": ids[owner[fresh]],
                "begin": begin[fresh] - base[settled[fresh]], "end": end[last] - base[settled[fresh]],
                "lead": np.zeros(len(fresh), np.int64), "piece": pa.nulls(len(fresh), pa.binary())})


FRAGMENT = "key long, id long, begin long, end long, lead long, piece binary"


def _ranges(batches):
    """Byte ranges to remove, from fragments sorted by anchor."""
    held: list[pa.Table] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        rows += batch.num_rows
        if rows >= SORTED_TOGETHER:
            table = pa.concat_tables(held)
            key = table["key"].to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            if last:
                yield from _compare(table.slice(0, last))
                held, rows = [table.slice(last)], len(table) - last
    if held:
        yield from _compare(pa.concat_tables(held))


def _compare(table: pa.Table):
    settled = table.filter(table["piece"].is_null())
    if len(settled):
        yield from settled.select(["id", "begin", "end"]).to_batches()
    table = table.filter(table["piece"].is_valid()).combine_chunks()
    if len(table) < 2:
        return
    doc, begin, end, lead = (table[c].to_numpy() for c in ("id", "begin", "end", "lead"))
    data, offsets = bytes_of(table["piece"].chunk(0))
    column = CHOICE - 1 - lead
    symbols = np.full((COLUMNS, len(doc)), NOTHING, np.uint8)
    length = np.diff(offsets)
    owner = np.repeat(np.arange(len(doc)), length)
    symbols[np.arange(len(data)) - (offsets[:-1] - column)[owner], owner] = data
    found = repeated_starts(symbols, column, end - begin, doc)
    edges = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
    of, start = np.nonzero(edges == 1)
    stop = np.nonzero(edges == -1)[1]
    if len(of):
        shift = (begin - column)[of]
        yield pa.record_batch({"id": doc[of], "begin": shift + start, "end": shift + stop + SPAN - 1})


def repeated_ranges(source: DataFrame, buckets: int) -> DataFrame:
    """``id`` and ``ranges`` (begin and end in bytes, perhaps overlapping) of the
    documents that lose something. ``source`` has ``id`` (long) and ``text``."""
    shared = source.join(_shared_anchors(source, buckets), "id", "left")
    pieces = shared.mapInArrow(_shared_fragments, FRAGMENT)
    return (pieces.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_ranges, "id long, begin long, end long")
            .groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")))


def _kept(text: bytes, ranges: list) -> tuple[list[bytes], int, int]:
    """What is left of a text, the number of bytes removed, and of gaps."""
    kept, at, removed, gaps = [], 0, 0, 0
    last = -1
    for begin, end in sorted((r["begin"], r["end"]) for r in ranges):
        if begin > last:
            gaps += 1
            kept.append(text[at:begin])
            removed -= begin
        else:
            removed -= last
        last = at = max(last, end)
        removed += last
    kept.append(text[at:])
    return kept, removed, gaps


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the columns in ``keep``, ``kept`` (binary: the bytes left), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (gaps) of every row.

    Ids are whole numbers and name a document: rows with the same id are one
    document, never compared with each other. Texts under 50 bytes, null ones
    (which count as empty) and first occurrences stay whole. Other columns are
    ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    # Enough buckets to keep all tasks busy, too.
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                         *(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)))
    # Both joins take the same columns by id, so Spark moves the texts once.
    joined = source.join(repeated_ranges(source, buckets), "id", "left")
    kept_columns = [f"keep_{i}" for i in range(len(keep))]

    def cut(batches):
        for batch in chunks(batches, "text"):
            rows = []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    batch.column("ranges").to_pylist()):
                kept, removed, gaps = _kept(text, ranges) if ranges else ([text], 0, 0)
                rows.append((b"".join(kept), len(text), removed, gaps))
            kept, size, removed, gaps = zip(*rows)
            yield pa.record_batch({"id": batch.column("id"), **{c: batch.column(c) for c in kept_columns},
                                   "kept": pa.array(kept, pa.binary()),
                                   "n_bytes": size, "n_removed": removed, "n_spans": gaps})

    kinds = "".join(f", {c} {source.schema[c].dataType.simpleString()}" for c in kept_columns)
    return joined.mapInArrow(cut, f"id long{kinds}, kept binary, n_bytes long, n_removed long, n_spans long"
                             ).withColumnsRenamed({"id": id_col, **dict(zip(kept_columns, keep))})


def _whole_letters(text: bytes) -> bytes:
    return text.decode("utf-8", "ignore").encode()


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages taken out of ``text`` and ``n_chars``
    counted anew. A letter of which only some bytes are left goes too; texts
    without repeats stay as they are."""
    # Other columns may be called like the working ones, so they travel under names of their own.
    names = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    others, columns = tuple(names.values()), docs.columns
    docs = docs.withColumnsRenamed(names)

    def whole_letters(batches):
        for batch in chunks(batches, "kept"):
            kept = zip(batch.column("kept").to_pylist(), batch.column("n_removed").to_pylist())
            text = pa.array([_whole_letters(k) if removed else k for k, removed in kept], pa.binary())
            yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", *others)}, "kept": text})

    cut = without_repeats(docs, keep=others).select("doc_id", *others, "kept", "n_removed")
    cut = cut.mapInArrow(whole_letters, cut.drop("n_removed").schema).withColumn("text", F.col("kept").cast("string"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(
        *(F.col(names.get(c, c)).alias(c) for c in columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats take away from each document, and a digest of the rest."""
    cut = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
