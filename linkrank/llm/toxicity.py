"""Toxicity of documents: the worst word decides, compared by gapped letters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrow_text import chunks, words_of
from linkrank.llm.labelled_sample import labelled_sample, remainder
from linkrank.llm.subsequence_kernel import SYMBOLS, train_machine, weigh

#: Labelled documents of either class to learn from, at most.
TRAINING_ROWS_PER_CLASS = 5_000
#: Texts that must hold a word before anything is learned from it.
LEAST_TEXTS = 3
#: How much likelier, as a natural logarithm, a word's share of toxic texts must be than
#: chance would have it.
EVIDENCE = 8.0
#: Words of either kind that others are compared with.
LANDMARKS = 150
#: Text worked on at a time, which bounds a task's memory.
SLICE_BYTES = 1 << 20
CUTOFF = 0.5


#: Machine output that stands for a word which isn't there.
NOTHING = -3.0


@dataclass(frozen=True)
class Model:
    """Triple weights and offset of the machine, and the logistic curve over a
    document's two worst words: a weight for each, and an offset."""

    table: np.ndarray
    offset: float
    curve: np.ndarray


def worst_words(texts: pa.Array, table: np.ndarray, offset: float) -> np.ndarray:
    """The two highest machine outputs over the words of each text, NOTHING at
    least. One telling word may be chance; two rarely are. Letters set apart by
    spaces ("a b c") also count as one word."""
    index, starts, words = words_of(texts)
    lower = pc.utf8_lower(words)
    output = (weigh(lower, table) + offset)[index] if len(index) else np.zeros(0)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    spelled, of_text = _spelled_out(index, starts, lower)
    if spelled:
        output = np.append(output, weigh(pa.array(spelled), table) + offset)
        owner = np.append(owner, of_text)
    best = np.full((len(texts), 2), NOTHING)
    for k in range(2):
        np.maximum.at(best[:, k], owner, output)
        top = np.flatnonzero(output == best[owner, k])
        output[top[np.unique(owner[top], return_index=True)[1]]] = NOTHING
    return best


def _spelled_out(index: np.ndarray, starts: np.ndarray, words: pa.Array) -> tuple[list, list]:
    """Runs of three or more single letters, joined, and the text of each."""
    single = (pc.binary_length(words).to_numpy(zero_copy_only=False) == 1)[index]
    fresh = np.zeros(len(single) + 1, bool)
    fresh[starts] = True
    begins = np.flatnonzero(single & (fresh[:-1] | ~np.r_[False, single[:-1]]))
    ends = np.flatnonzero(single & (fresh[1:] | ~np.r_[single[1:], False])) + 1
    long = ends - begins > 2
    letters = words.to_pylist() if long.any() else []
    spelled = ["".join(letters[i] for i in index[a:b].tolist())
               for a, b in zip(begins[long].tolist(), ends[long].tolist())]
    return spelled, (np.searchsorted(starts, begins[long], "right") - 1).tolist()


def _words_by_label(sample: DataFrame) -> tuple[list, list]:
    """Words that mark toxic documents, and harmless ones, each with the number
    of documents that hold them. Copies of a text count once.

    The most telling words are taken first. The toxic texts that hold them are then
    explained and no longer speak for other words, so that a long text, or near copies
    of one, don't make all their words suspicious. This goes on until no word stands out."""
    letters = F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", "")
    texts = sample.dropDuplicates(["text", "label"]).select(
        F.monotonically_increasing_id().alias("id"), "label", F.array_distinct(F.split(letters, r"\s+")).alias("words"))
    held = texts.select("id", "label", F.explode("words").alias("word")).where(
        F.length("word").between(3, 40)).checkpoint()
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    counts = held.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean")).where(
        F.col("toxic") + F.col("clean") >= LEAST_TEXTS).checkpoint()
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    marked: dict[str, int] = {}
    left, open_ = held, sizes.get(1, 0)
    while open_ and sizes.get(0):
        share = open_ / (open_ + sizes[0])
        t, c = F.col("toxic"), F.col("clean")

        def surprise(count, expected):
            return F.when(count > 0, count * F.log(count / (t + c) / expected)).otherwise(0.0)

        telling = left.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean")).where(
            (t >= LEAST_TEXTS) & (t > 5 * share * (t + c) / (1 + 4 * share))).select(
            "word", "toxic", (surprise(t, share) + surprise(c, 1 - share)).alias("evidence")).where(
            F.col("evidence") >= EVIDENCE).checkpoint()
        best = telling.agg(F.max("evidence")).first()[0]
        if best is None:
            break
        found = telling.where(F.col("evidence") >= best / 2).collect()
        marked |= {r["word"]: r["toxic"] for r in found}
        # Both broadcasts hold at most the words and texts of the bounded sample.
        explained = left.where("label = 1").join(F.broadcast(telling.where(F.col("evidence") >= best / 2)), "word",
                                                 "left_semi").select("id").distinct()
        left = left.join(F.broadcast(explained), "id", "left_anti").checkpoint()
        open_ = left.where("label = 1").select("id").distinct().count()
    usual = (F.col("toxic") / max(sizes.get(1, 0), 1)) < 2 * (F.col("clean") + 1) / max(sizes.get(0, 0), 1)
    others = counts.where((F.col("clean") >= LEAST_TEXTS) & usual).orderBy(F.desc("clean"), "word").collect()
    return sorted(marked.items()), [(r["word"], r["clean"]) for r in others if r["word"] not in marked]


def _with_letters_put_in(word: str) -> list[str]:
    """Spellings that hide a word: one letter more, one letter less."""
    spots = range(1, len(word))
    return [word[:i] + "x" + word[i:] for i in spots] + [word[:i] + word[i + 1:] for i in spots[:-1] if len(word) > 5]


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                   per_class: int = TRAINING_ROWS_PER_CLASS) -> Model:
    """Learn from a bounded sample of labelled documents. Only word counts and
    one number per sampled document reach the driver. Without any telling word
    every document gets the same low score."""
    sample = labelled_sample(docs, labels, label_col, per_class).checkpoint()
    marked, others = _words_by_label(sample)
    if not marked or not others:
        return Model(np.zeros(SYMBOLS**3), 0.0, np.array([0.0, 0.0, -3.0]))
    hidden = [(h, n / 20) for word, n in marked for h in _with_letters_put_in(word)]
    insults, harmless = [*marked, *hidden], [(word, np.log2(1.0 + n)) for word, n in others]
    words = [word for word, _ in (*insults, *harmless)]
    signs = np.repeat([1.0, -1.0], [len(insults), len(harmless)])
    weights = np.concatenate([np.array([n for _, n in side], float) / sum(n for _, n in side) for side in (insults, harmless)])
    landmarks = [word for side in (marked, others) for word, _ in side[::max(1, -(-len(side) // LANDMARKS))]]
    table, offset = train_machine(pa.array(words), signs, weights, pa.array(landmarks), penalty=1e-4)

    def worst(batches):
        for batch in chunks(batches, "text", SLICE_BYTES):
            two = worst_words(batch.column("text"), table, offset)
            yield pa.record_batch({"label": batch.column("label"), "weight": batch.column("weight"),
                                   "first": two[:, 0], "second": two[:, 1]})

    rows = np.array(sample.mapInArrow(
        worst, "label int, weight double, first double, second double").collect(), float)
    return Model(table, offset, _fit_curve(rows[:, 2:], rows[:, 0], rows[:, 1]))


def _fit_curve(values: np.ndarray, labels: np.ndarray, counted: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton steps; a row counts as
    often as ``counted`` says."""
    rows = np.column_stack([values, np.ones(len(values))])
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-rows @ weights))
        bend = (rows * (counted * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, rows.T @ (counted * (labels - p)) - 0.1 * weights)
    return weights


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row; a null text, or one
    without words, gets the lowest score. Other columns are ignored."""

    def score(batches):
        for batch in chunks(batches, "text", SLICE_BYTES):
            worst = worst_words(batch.column("text"), model.table, model.offset)
            yield pa.record_batch({"id": batch.column("id"), "score": 1 / (
                1 + np.exp(-worst @ model.curve[:2] - model.curve[2]))})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", cutoff: float = CUTOFF) -> DataFrame:
    """The rows whose text scores under ``cutoff``, all columns as they were."""
    limit = np.log(cutoff / (1 - cutoff))

    def harmless(batches):
        for batch in chunks(batches, text_col, SLICE_BYTES):
            worst = worst_words(batch.column(text_col), model.table, model.offset)
            yield batch.filter(pa.array(worst @ model.curve[:2] + model.curve[2] < limit))

    return docs.mapInArrow(harmless, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents outside the held-out fifth, score all."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
