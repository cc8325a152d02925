"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from linkrank.llm.repeated_passages import cut_repeats
from linkrank.llm.simhash import near_duplicates


def test_each_stage_keeps_what_it_should(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    # Columns called like working ones pass through.
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"n_bytes": F.lit(7), "kept": F.col("doc_id")})
    columns, left = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        if name == "near-duplicates":
            expected = {r.component_id for r in near_duplicates(docs).collect()}
        elif name == "repeated passages":
            expected = left
        else:
            expected = None
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns
        assert docs.where("n_bytes != 7 or kept != doc_id or n_chars != length(text)").count() == 0
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert len(kept) == docs.count() and kept <= left and len(kept) > len(left) / 2
        assert expected is None or kept == expected
        left = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in tokens.where("n_tokens > 0 or decoded_sha256 is not null").collect()} == left


def test_long_texts_reach_workers_in_small_batches(spark, data_root):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("long "), 1000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes])})

    labelled = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    before = spark.conf.get(name)
    try:
        for _, stage in corpus_pipeline.STAGES:
            spark.conf.set(name, before)
            stage(spark, labelled, f"{data_root}/sf0.001")
            found = [r.size for r in docs.mapInArrow(sizes, "size long").collect()]
            assert sum(found) >= 20_000_000 and max(found) < 3_000_000
    finally:
        spark.conf.set(name, before)


def test_repeats_go_from_later_documents(spark):
    passage = "a passage that is long enough to be found again, and again. "
    rows = [(1, "First. " + passage, 67, "x"), (2, "Second: " + passage, 68, "y"), (3, None, None, None)]
    cut = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, ranges string"))
    found = {r.doc_id: (r.text, r.ranges) for r in cut.collect()}
    assert found[1] == (rows[0][1], "x")
    assert found[2][0].startswith("Second:") and len(found[2][0]) < 10 and found[2][1] == "y"
    assert found[3] == ("", None)
