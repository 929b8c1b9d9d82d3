"""Byte-pair encoding and decoding with a published vocabulary, in batches.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases,
drops white space and marks the ends of words.  Words that a task has not met
yet are encoded together: their symbols lie in one flat array, the rank of
each neighbouring pair is found by binary search over the sorted keys of the
mergeable pairs, and each round merges every word's lowest-ranked pair.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.flat import map_texts

#: How many words a task remembers before it starts afresh.
REMEMBERED_WORDS = 250_000

#: Code points of white space as Unicode has it.
_SPACES = "".join(map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                            0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_NONE = np.iinfo(np.int64).max


class _Words(dict):
    """Numbers for words, given when they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if printable in Latin-1, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Subwords:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocabulary, end = stored["model"]["vocab"], stored["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])
        chars = byte_characters()
        self.inner = np.array([vocabulary[c] for c in chars])
        self.final = np.array([vocabulary[c + end] for c in chars])
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in
                          (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])])
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, pairs[:, 2]
        single = np.arange(max(self.inner.max(), self.final.max()) + 1)
        self.byte_pairs = self._find(single[:, None], single[None, :])
        splits = next(p for p in stored["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(splits["pattern"]["Regex"] + r"|\n")
        self.gap = regex.compile(f"[{_SPACES}]+")
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.forget()

    def forget(self) -> None:
        self.words, self.known = _Words(), 0
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _split(self, text: str) -> list[str]:
        """Words between white space; special tokens stand alone."""
        if "<|" in text:
            parts = self.split_special.split(text)
            if len(parts) > 1:
                return [w for p in parts for w in ([p] if p in self.special else self._split(p))]
        # str.split() also splits at four control characters, which are no white space here.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [w for w in self.gap.split(text) if w]
        return text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's begin."""
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        number = self.words.__getitem__
        split = [list(map(number, self._split(t))) for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(chain.from_iterable(split), np.int64, counts.sum())
        self._learn()
        lengths = np.diff(self.first)[words]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.first[words] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[at], ends[np.concatenate([[0], np.cumsum(counts)])]

    def _learn(self) -> None:
        """Encode the words that were numbered since the last time."""
        new = list(self.words)[self.known:] if self.known < len(self.words) else []
        if not new:
            return
        special = [(i, self.special[w]) for i, w in enumerate(new) if w in self.special]
        for i, _ in special:
            new[i] = "-"
        ids, counts = self._merge_words([w.replace("Σ", "σ") for w in new])
        first = np.concatenate([[0], np.cumsum(counts)])
        for i, token in special:
            ids[first[i]] = token
        self.first = np.concatenate([self.first, self.first[-1] + first[1:]])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.known = len(self.words)

    def _rank(self, symbols: np.ndarray, piece: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at ``left``."""
        right = np.minimum(left + 1, len(symbols) - 1)
        return np.where((right > left) & (piece[right] == piece[left]), self._find(symbols[left], symbols[right]), _NONE)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[found] == key, self.ranks[found], _NONE)

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space, and how many each has."""
        joined = normalize("NFC", "\n".join(words)).lower()
        pieces = self.pieces.findall(joined)
        data = np.frombuffer(joined.encode(), np.uint8)
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        last = chars[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))] - 1
        symbols, is_last = self.inner[data], np.zeros(len(data), bool)
        is_last[last] = True
        symbols[last] = self.final[data[last]]
        breaks = data == 10
        piece = np.cumsum(is_last) - is_last
        word = np.cumsum(breaks)
        symbols, piece, word = symbols[~breaks], piece[~breaks], word[~breaks]
        same = np.append(piece[1:] == piece[:-1], False)
        rank = np.where(same, self.byte_pairs[symbols, np.append(symbols[1:], 0)], _NONE) if len(symbols) else symbols
        done_at, done = [], []
        at = np.arange(len(symbols))
        while len(symbols):
            begins = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lengths = np.diff(np.append(begins, len(piece)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), lengths)
            over = lowest == _NONE  # nothing left to merge in these pieces
            done_at.append(at[over])
            done.append(symbols[over])
            # Of overlapping pairs (a a a), every second one from the left merges.
            where = np.flatnonzero((rank == lowest) & ~over)
            if not len(where):
                break
            run = np.append(True, np.diff(where) > 1)
            where = where[(np.arange(len(where)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            symbols[where] = self.merged[rank[where]]
            stay = ~over
            stay[where + 1] = False
            moved = np.cumsum(stay) - 1
            symbols, piece, at, rank = symbols[stay], piece[stay], at[stay], rank[stay]
            # Only pairs with a merged symbol have a new rank.
            touched = np.zeros(len(symbols) + 1, bool)
            touched[moved[where]] = touched[moved[where] - 1] = True
            left = np.flatnonzero(touched[:-1])
            rank[left] = self._rank(symbols, piece, left)
        done_at = np.concatenate(done_at) if done_at else np.zeros(0, np.int64)
        order = np.argsort(done_at, kind="stable")
        ids = np.concatenate(done)[order] if done else np.zeros(0, np.int64)
        return ids, np.bincount(word[done_at], minlength=len(words))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids: the tokens with one space between them."""
        ids = ids.fill_null([]) if ids.null_count else ids
        flat, offsets = ids.flatten(), ids.offsets
        offsets = pc.subtract(offsets, offsets[0]) if len(offsets) else offsets
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.tokens.take(flat)), " ")


@lru_cache(maxsize=2)
def subwords(path: str) -> Subwords:
    """The encoder for a file, made once in each Python process."""
    return Subwords(path)


def encode_texts(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) for each row of ``df``.

    ``vocabulary`` is a file that every executor can open.  A null or empty
    text has no tokens; repeated rows are encoded each; texts are never cut.
    """
    def kernel(column: pa.Array) -> dict:
        ids, first = subwords(vocabulary).encode(column.fill_null("").to_pylist())
        return {"ids": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids, pa.int32()))}

    return map_texts(df, key, text, "ids array<int>", kernel)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of its ``ids`` in a column named ``text``, which it replaces if there is one."""
    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return subwords(vocabulary).decode(column)

    return df.withColumn(text, decoded(ids))
