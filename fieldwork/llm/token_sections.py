"""Token counts of a document's sections from one encoding of the whole document."""

from __future__ import annotations

import base64
from functools import lru_cache
from typing import Literal

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.flat import Texts, map_texts

#: How the vocabulary's texts are cut before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a file of byte-pair ranks, and the bytes in each token."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them also reach into another one.

    Both arrays hold the ends of adjoining byte spans that begin at 0.  With
    ``rule`` "first" a token that crosses a boundary goes to the section of its
    first byte; with "most" to the one that holds most of it, the earlier of
    equals.
    """
    begins = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, begins, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    to, crossing = first.copy(), np.flatnonzero(first != last)
    if rule == "most":
        for token in crossing:  # few: most boundaries fall between tokens
            cuts = np.concatenate([[begins[token]], section_ends[first[token]: last[token]], [token_ends[token]]])
            to[token] += int(np.argmax(np.diff(cuts)))
    return np.bincount(to, minlength=len(section_ends)), np.bincount(to[crossing], minlength=len(section_ends))


def line_tokens(docs: DataFrame, ranks: str, rule: Literal["first", "most"] = "first", key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Tokens of every line of every document, encoded as a whole.

    Returns ``key``, ``section`` (the line's number from 0), ``n_chars``
    (with the newline that ends it), ``n_tokens`` and ``n_crossing``, those of
    its tokens that reach into a neighbour.  The counts of a document add up to
    the length of its encoding, which encoding line by line would not give.
    ``ranks`` is a file of byte-pair ranks that every executor can open; see
    :func:`attribute` for ``rule``.  A null or empty text has one section
    without tokens; repeated rows are counted each.
    """
    def kernel(column: pa.Array) -> dict:
        encoding, sizes = encoder(ranks)
        texts = Texts(column)
        begins_character = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        newlines, chars, tokens, crossing, first = np.flatnonzero(texts.data == 10) + 1, [], [], [], [0]
        for value, a, b in zip(column.to_pylist(), texts.offsets[:-1], texts.offsets[1:]):
            inner = newlines[np.searchsorted(newlines, a, side="right"): np.searchsorted(newlines, b)]
            ends = np.concatenate([inner, [b]])
            ids = encoding.encode_to_numpy(value or "", disallowed_special=())
            counts = attribute(np.cumsum(sizes[ids]), ends - a, rule) if len(ids) else (np.zeros(1, np.int64),) * 2
            chars.append(np.diff(begins_character[np.concatenate([[a], ends])]))
            tokens.append(counts[0])
            crossing.append(counts[1])
            first.append(first[-1] + len(ends))
        fields = [pa.array(np.concatenate(x), pa.int64()) for x in (chars, tokens, crossing)]
        rows = pa.StructArray.from_arrays(fields, ["n_chars", "n_tokens", "n_crossing"])
        return {"sections": pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows)}

    counted = map_texts(docs, key, text, "sections array<struct<n_chars: long, n_tokens: long, n_crossing: long>>", kernel)
    return counted.select(key, F.posexplode("sections").alias("section", "of")).select(key, "section", "of.*")
