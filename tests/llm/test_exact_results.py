"""Operators with exact results, against plain Python over small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import string
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from linkrank.llm.bpe_codec import decode, encode, encoding_digests
from linkrank.llm.context_mixing import uses_before
from linkrank.llm.decontamination import SEEDS, contaminated, longest_overlap
from linkrank.llm.language_model import score_texts
from linkrank.llm.quality_rules import apply_quality_rules
from linkrank.llm.repeated_passages import cut_repeats, without_repeats
from linkrank.llm.simhash import near_duplicates
from linkrank.llm.token_counts import count_tokens

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards boil green tea slowly"
# Made-up texts: empty, blank, repeated, very long, and with letters that tokenizers treat apart.
TEXTS = [None, "", " \t\n ", "Hi", "a b", "a b", f"Start. {PASSAGE} End one.", f"Other {PASSAGE}", PASSAGE, PASSAGE,
         PASSAGE.replace("brown", "black"), "x" * 3000, "ab " * 900, "Und " * 60 + "Ende", "é" * 40 + PASSAGE,
         "ΟΔΟΣ Σ İstanbul ªº á x é ½ ÷ 日本語 <|endoftext|>x it's 12", "same line here\nsame line here\nno",
         " ".join(f"w{i}" for i in range(400)), " ".join(f"w{i}" for i in range(399)) + " v", "\x00 \x1c ok"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, begin int").repartition(3)


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_tokens_equal_the_library(docs, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    counts, coded = by_id(count_tokens(docs, vocabulary_file)), by_id(encoding_digests(docs, vocabulary_file))
    decoded = by_id(decode(encode(docs, vocabulary_file), vocabulary_file))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(coded[i].ids, "<u4").tolist() == ids
        assert counts[i].n_tokens == coded[i].n_tokens == len(ids)
        assert decoded[i].text == library.decode(ids, skip_special_tokens=False)
        assert coded[i].decoded_sha256 == hashlib.sha256(decoded[i].text.encode()).hexdigest()


def test_repeated_bytes_go_from_later_documents(docs):
    found, first = by_id(without_repeats(docs)), {}
    for i, text in enumerate((t or "").encode() for t in TEXTS):
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first.setdefault(text[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        assert bytes(found[i].kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert (found[i].n_removed, found[i].n_spans) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_replacement_characters_stay_in_texts(spark):
    # Made-up texts with characters that a crawler couldn't read; the last one's "é" is cut in half.
    rows = [(1, "caf\ufffd " + PASSAGE + "è", 0), (2, "no repeat \ufffd here", 0), (3, "th\ufffd. " + PASSAGE + "é", 0)]
    found = by_id(cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")))
    assert [found[i].text for i in (1, 2, 3)] == [rows[0][1], rows[1][1], "th\ufffd."]
    assert found[3].n_chars == 4


def test_fingerprints_and_groups(docs):
    prints = []
    for text in TEXTS:
        w = words((text or "").translate(LOWER))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in group:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = by_id(near_duplicates(docs))
    assert [int(found[i].fingerprint, 16) for i in range(len(prints))] == prints
    assert [found[i].component_id for i in range(len(prints))] == group


def test_rule_counts(docs):
    found = by_id(apply_quality_rules(docs))
    for i, text in enumerate(TEXTS):
        w, text = words(text), text or ""
        runs = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        seen = Counter(runs)
        covered = {k + d for k, run in enumerate(runs) if seen[run] > 1 for d in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (row.base_failed and row.kept)


def test_word_statistics_of_the_language_model(docs):
    tokens = [words((t or "").translate(LOWER)) + ["\n"] for t in TEXTS]
    held_out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(TEXTS))]
    count = Counter(w for ws, out in zip(tokens, held_out) if not out for w in ws)
    total = count.total()
    for i, row in by_id(score_texts(docs)).items():
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[i], len(tokens[i]), total)
        assert row.n_known == sum(count[w] > 0 for w in tokens[i])
        base = sum(log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens[i])
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_contexts_are_learned_from_all_blocks(spark):
    # Made-up texts that all hold the same few phrases, in an order of their own.
    pick = np.random.default_rng(4)
    phrases = [" ".join(f"w{int(pick.zipf(1.3)) % 5000}" for _ in range(6)) for _ in range(300)]
    rows = [(i, " ".join(pick.choice(phrases, 12))) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    whole, parts = (score_texts(texts, block_bytes=size).where("held_out").agg({"score": "sum"}).first()[0]
                    for size in (1 << 23, 1 << 13))
    assert parts == pytest.approx(whole, rel=0.03)


def test_uses_before_each_place():
    pick = np.random.default_rng(5)
    starts = np.array([0, 7, 8, 30, 41])
    run, kept = pick.integers(0, 6, 41), np.array([True, False, True, True])
    text = np.repeat(np.arange(4), np.diff(starts))
    total = np.bincount(run[kept[text]], minlength=6)
    assert uses_before(total, run, starts, kept[text]).tolist() == [
        sum(run[j] == run[i] and (j < i if text[j] == text[i] else kept[text[j]]) for j in range(41)) for i in range(41)]


def test_chances_of_all_short_texts_add_up_to_one_at_most(spark):
    teaching = [i for i in range(400) if zlib.crc32(str(i).encode()) % 10]
    asked = [i for i in range(400) if i not in teaching]
    # Made-up texts over a tiny vocabulary; then every text of up to two of its words.
    pick = np.random.default_rng(6)
    vocabulary = ["a", "b", "cd", "ce"]
    short = ["", *vocabulary, *(f"{v} {w}" for v in vocabulary for w in vocabulary)]
    assert len(short) <= len(asked)
    rows = [(i, " ".join(pick.choice(vocabulary, pick.integers(0, 4)))) for i in teaching] + list(zip(asked, short))
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert len(scores) == len(short) and 0.5 < sum(10 ** r.score for r in scores) <= 1


def test_the_words_before_tell_which_word_follows(spark):
    # Made-up texts in which each word has one follower, whatever the text begins with.
    rows = [(i, " ".join(f"w{(i * 7 + k) % 500}" for k in range(40))) for i in range(500)]
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert all(r.score > r.base_score / 4 for r in scores)


def test_one_word_before_also_tells_which_word_follows(spark):
    teaching = [i for i in range(600) if zlib.crc32(str(i).encode()) % 10]
    asked = [i for i in range(600) if i not in teaching][:2]
    # Made-up texts: "c" and "d" follow "a b" equally often, but "c" follows "b" far more often.
    rows = [(i, ("a b c", "a b d", "x b c", "y b c", "z b c", "v b c")[k % 6]) for k, i in enumerate(teaching)]
    scores = by_id(score_texts(spark.createDataFrame(rows + list(zip(asked, ("a b c", "a b d"))), "doc_id long, text string")))
    often, seldom = (scores[i].score for i in asked)
    assert often > seldom + 0.1


def test_new_words_are_spelled_also_where_texts_share_them(spark):
    teaching = [i for i in range(200) if zlib.crc32(str(i).encode()) % 10]
    asked = [i for i in range(200) if i not in teaching][:2]
    # Made-up texts; no training text holds a letter of the new word.
    rows = [(i, "aa ab ba") for i in teaching] + [(i, "zyxwvutsrqponmlk") for i in asked]
    scores = by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(scores[i].score < -16 for i in asked)


def test_passages_are_found_despite_replaced_words(spark, docs):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "a b"), (4, PASSAGE)], "item_id long, text string")
    holding = {i for i, t in enumerate(TEXTS) if t and "quick" in t}
    for block_bytes in (1 << 20, 60):  # one pass, and several
        found = contaminated(docs, benchmark, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, k) for i in holding for k in (1, 4)}


def test_longest_overlap_is_the_longest():
    pick = np.random.default_rng(3)
    for n in [0, 1, *pick.integers(2, 30, 200)]:
        equal = pick.random(n) < 0.8
        fits = [(e - b, equal[b:e].sum()) for b in range(n + 1) for e in range(b, n + 1)
                if 5 * equal[b:e].sum() >= 4 * (e - b)]
        begin, end, count = longest_overlap(equal)
        assert (end - begin, count) == max(fits) and count == equal[begin:end].sum()


def test_seeds_meet_every_placement_of_replaced_words():
    # From 20 words on, one of the ten-word parts has two replaced words at most.
    for n in range(10, 23):
        for replaced in map(set, itertools.combinations(range(n), n // 5)):
            assert any(all(seed[i] == "0" or at + i not in replaced for i in range(10))
                       for at in range(n - 9) for seed in SEEDS), (n, replaced)


def test_an_item_is_found_wherever_a_word_is_replaced(spark):
    item = [f"word{i}" for i in range(15)]
    rows = [(k, " ".join(["before", *item[:k], "other", *item[k + 1:], "after"])) for k in range(15)]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                         spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.overlap_words, r.equal_words, r.first_word) for r in found) == [
        (k, 15, 14, 1) for k in range(15)]


def test_empty_tables(docs, vocabulary_file):
    none = docs.limit(0)
    for result in (count_tokens(none, vocabulary_file), encoding_digests(none, vocabulary_file), without_repeats(none),
                   near_duplicates(none), apply_quality_rules(none), score_texts(none)):
        assert result.count() == 0
