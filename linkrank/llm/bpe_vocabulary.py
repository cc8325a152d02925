"""A byte-pair vocabulary with word ends, and the split of texts into the
pieces that are merged on their own.

The vocabulary file is JSON as the ``tokenizers`` library writes it: text is
brought to NFC, white space dropped, letters lower-cased, and then split into
English clitics, runs of letters, single digits and runs of other characters.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Finds characters for which NFC, or more than a plain change of case, may matter.
_UNUSUAL = r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]|<\|"
_CLITICS = "'s|'t|'re|'ve|'m|'ll|'d"
_PLAIN_PIECES = re.compile(_CLITICS + "|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ\n]+|\n")
#: White space as the vocabulary's own split pattern understands it.
_SPACE = "\t-\r \x85\xa0  -     　"
_ANY_PIECES = regex.compile(_CLITICS + rf"|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level
    vocabularies: the byte's own character where that is printable, else the
    next unused one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Arrays to merge with: small enough (a few MB) to travel with a task."""

    names: list[str]            # by id, as the decoder prints them
    first: np.ndarray           # id of a byte inside a piece
    last: np.ndarray            # id of a byte that ends a piece
    pairs: np.ndarray           # left id * 2**20 + right id, ascending
    pair_rank: np.ndarray       # rank of each of these pairs
    merged: np.ndarray          # id that the merge of a rank gives
    special: dict[str, int]     # strings recognised before anything else

    @staticmethod
    def from_file(path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = [""] * (1 + max([*ids.values(), *special.values()]))
        for name, i in [*ids.items(), *special.items()]:
            names[i] = name
        letters = _byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(ids[a] << 20) + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        return Vocabulary(
            names, np.array([ids[letters[b]] for b in range(256)], np.int32),
            np.array([ids[letters[b] + end] for b in range(256)], np.int32),
            keys[order], order.astype(np.int32),
            np.array([ids[a + b] for a, b in merges], np.int32), special)


@dataclass(frozen=True)
class Pieces:
    """The pieces of a list of words: ``distinct`` pieces, ``index`` into them,
    and where each word's pieces start."""

    distinct: pa.Array
    index: np.ndarray
    starts: np.ndarray


def split_words(words: pa.Array, special: dict[str, int]) -> Pieces:
    """Split distinct words into pieces. Words of ordinary letters go through
    one pass of a plain pattern; the others are normalised one by one. A word
    may have no piece (a lone no-break space)."""
    texts = words.to_numpy(zero_copy_only=False).tolist()
    unusual = np.flatnonzero(pc.match_substring_regex(words, _UNUSUAL)).tolist()
    odd: dict[int, list[str]] = {i: _odd_pieces(texts[i], special) for i in unusual}
    for i in unusual:
        texts[i] = ""
    found = pa.array(_PLAIN_PIECES.findall("\n".join(texts).lower() + "\n"), pa.string())
    coded = found.dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary
    breaks = np.flatnonzero(index == distinct.index("\n").as_py())
    counts = np.diff(breaks, prepend=-1) - 1
    index = np.delete(index, breaks)
    if odd:
        more = pa.array([p for i in unusual for p in odd[i]], pa.string())
        extra = np.array([len(odd[i]) for i in unusual])
        at = np.repeat((np.cumsum(counts) - counts)[unusual], extra)
        index = np.insert(index, at, len(distinct) + np.arange(len(more)))
        counts[unusual] = extra
        distinct = pa.concat_arrays([distinct, more])
    return Pieces(distinct, index, np.concatenate([[0], np.cumsum(counts)]))


def _odd_pieces(word: str, special: dict[str, int]) -> list[str]:
    import unicodedata

    out = []
    for part in re.split("(" + "|".join(map(re.escape, special)) + ")", word) if special else [word]:
        if part in special:
            out.append(part)
        else:
            # Letter by letter: str.lower() would look at a sigma's neighbours.
            plain = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            out += _ANY_PIECES.findall(plain)
    return out
