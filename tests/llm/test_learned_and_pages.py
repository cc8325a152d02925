"""Classifiers on held-out documents, page texts, and minimum cuts."""

from __future__ import annotations

import itertools
import random
import time
from collections import Counter

import pyarrow as pa
import pytest

from linkrank.llm.main_text import extract_main_text, main_text
from linkrank.llm.minimum_cut import label
from linkrank.llm.quality_classifier import document_quality, score_quality, train_quality
from linkrank.llm.subsequence_kernel import END, LETTERS, START, against
from linkrank.llm.toxicity import document_toxicity, score_toxicity, train_toxicity


def _found(spark, folder, scores, column):
    """Shares of the held-out documents of label 1 and of label 0 predicted to be 1."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", column).collect()
    return [sum(r[0] for r in rows if r[1] == label) / sum(r[1] == label for r in rows) for label in (1, 0)]


def test_classifiers_on_held_out_documents(spark, data_root):
    recall, false_alarms = _found(spark, f"{data_root}/sf0.01", document_quality(spark, f"{data_root}/sf0.01"), "quality")
    assert recall > 0.95 and false_alarms < 0.3
    recall, false_alarms = _found(spark, f"{data_root}/sf0.1", document_toxicity(spark, f"{data_root}/sf0.1"), "toxic")
    assert recall > 0.85 and false_alarms < 0.02


def test_rare_insults_and_insults_in_other_scripts_are_learned(spark):
    # Made-up words: "grumblefex" stands in most toxic texts, "snorkwit" in one of 125 of
    # them, and two Cyrillic words of equal length in toxic and in harmless ones.
    def text(i):
        if i % 10:
            return f"plain words here {i} " + "окно " * (i % 3 == 0)
        return f"plain words {i} " + ("snorkwit" if i % 1250 == 0 else "бука" if i % 50 == 0 else "grumblefex")

    docs = spark.createDataFrame([(i, text(i), int(i % 10 == 0)) for i in range(20_000)], "doc_id long, text string, toxic int")
    model = train_toxicity(docs, docs.select("doc_id", "toxic"))
    new = ["you snorkwit you", "such a grumblefex", "ты бука", "what a gru.mblefex", "и окно", "a plain window", "words"]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(
        list(enumerate(new)), "doc_id long, text string"), model).collect()}
    assert [scores[i] >= 0.5 for i in range(len(new))] == [True] * 4 + [False] * 3


def test_kernel_is_the_sum_over_shared_gapped_triples():
    words = ["idiot", "idxiot", "Ab", "", "naïve", "a-b.c"]

    def features(word):
        data = [START, *(int(LETTERS[b]) for b in word.encode() if LETTERS[b]), END]
        found = Counter()
        for i in range(len(data)):
            for k in range(i + 2, min(i + 5, len(data))):
                for j in range(i + 1, k):
                    found[data[i], data[j], data[k]] += 0.5 ** (k - i - 2)
        # A triple's weights count singly in the length, also where it occurs twice.
        length = sum(0.25 ** (k - i - 2) * (k - i - 1) for i in range(len(data)) for k in range(i + 2, min(i + 5, len(data))))
        return {t: w / max(length, 1) ** 0.5 for t, w in found.items()}

    found = against(pa.array(words), pa.array(words), at_once=2)
    for i, a in enumerate(map(features, words)):
        for j, b in enumerate(map(features, words)):
            assert found[i, j] == pytest.approx(sum(w * b.get(t, 0) for t, w in a.items()), abs=1e-5)


def test_scores_keep_the_share_of_labels_in_a_cut_sample(spark):
    # Made-up texts: "grumblefex" stands in 5 of 10 toxic ones and in 5 of 90 others,
    # so half of the texts with it are toxic.
    rows = [(i, f"plain words here {i} " + "grumblefex" * (5 <= i % 100 < 15), int(i % 100 < 10)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    scores = [score_toxicity(docs, train_toxicity(docs, labels, per_class=150)),
              score_quality(docs, train_quality(docs, labels, "toxic", per_class=150))]
    for scored in scores:
        found = {r.doc_id: r.score for r in scored.collect()}
        assert 0.3 < found[5] < 0.7
        assert 150 < sum(found.values()) < 250


def test_classifiers_without_labels_and_with_null_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words"), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (score_quality(docs, train_quality(docs, labels)), score_toxicity(docs, train_toxicity(docs, labels))):
        assert [0 <= r.score <= 1 for r in scored.collect()] == [True] * 4


def test_page_text(spark):
    # Made-up pages: badly nested, cut off, empty.
    article = ("<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies on this site, please accept</div>"
               "<article><h1>A &amp; B</h1><p>First <b>bo</b>ld\n  words.<p>Second part.<script>var t='</p>'</script>"
               "<div class=comments><p>I do not agree with any of this</div></article><footer>&copy; x")
    pages = spark.createDataFrame([(1, "u", article), (2, "u", None), (3, None, "<nav>only</nav>"), (4, "v", "<p")],
                                  "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    text = "A & B First bold words. Second part."
    assert found[1] == (text, len(text))
    assert found[2] == found[3] == ("", 0)


@pytest.mark.parametrize("html", [
    "<div class='has-sidebar'><nav>Home</nav>{}</div>", "<div id=main class='content with-sidebar'>{}</div>",
    "<main class='ad-free'>{}</main>", "<form action=/><input name=q><article>{}</article></form>", "<article class='post comments-open'>{}</article>",
    "<div class='sidebar-layout'><article>{}</article><div class=sidebar><p>Read this too, it is new</p></div></div>", "{}"])
def test_articles_survive_their_wrappers(html):
    body = "<h2>Title</h2><p>One two <math><mi>x</mi><mo>=</mo><mn>1</mn></math> three.</p><p>Short.</p>"
    assert main_text(html.format(body)) == "Title One two x=1 three. Short."


def test_furniture_inside_articles_goes():
    for extra in ("<aside>Read more of this and that, and of many other things too</aside>", "<nav><a href=/>Back</a></nav>",
                  "<section class=comments><article class=comment><p>I read it all and I do not agree with any of it</p></article></section>",
                  "<form><label>Your name</label></form>", "<div class='newsletter'><p>Get our letter every day</p></div>"):
        assert main_text(f"<article><p>First part.</p>{extra}<p>Second part.</p></article>") == "First part. Second part."


def test_end_tags_without_a_start_cost_little():
    start = time.process_time()
    assert main_text("<div>" * 20_000 + "Hello" + "</b></section></p>" * 50_000) == "Hello"
    assert time.process_time() - start < 5


def test_minimum_cut_is_cheapest():
    pick = random.Random(5)
    for _ in range(100):
        n = pick.randint(1, 7)
        yes, no = ([pick.randint(0, 5) for _ in range(n)] for _ in range(2))
        edges = {pair: pick.randint(0, 3) for pair in itertools.combinations(range(n), 2) if pick.random() < 0.5}

        def cost(labels):
            return (sum(no[i] if x else yes[i] for i, x in enumerate(labels))
                    + sum(w for (a, b), w in edges.items() if labels[a] != labels[b]))
        assert cost(label(yes, no, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))
