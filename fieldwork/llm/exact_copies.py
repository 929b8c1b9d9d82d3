"""Exact copies of texts, found in compressed radix tries of their bytes.

Each task first merges the copies among the texts that it reads.  What is left
is dealt by length and content hash, so equal texts meet, and each task puts
whole texts into a trie whose terminals know the best row and how many rows
share the text.  A trie that grows too large spills a subtree: its texts are
stored and dealt again.  Equality is that of the bytes, never of a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.flat import slices
from fieldwork.llm.stored import stored

#: Bytes of texts whose copies are merged before anything is shuffled.
SLICE_BYTES = 16 << 20
#: Bytes that a trie may hold before it spills.
TRIE_BYTES = 128 << 20
NODE_BYTES = 400  # what a node takes besides its label


class Node:
    """The end of a labelled edge; a terminal if ``best`` is set."""

    __slots__ = ("label", "children", "weight", "spilled", "best", "count", "members")

    def __init__(self, label: bytes):
        self.label, self.children, self.weight, self.spilled = label, {}, 0, False
        self.best, self.count, self.members = None, 0, []


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many of the first bytes of ``label`` stand in ``text`` from ``at`` on."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low: at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Compressed radix trie of byte strings."""

    def __init__(self):
        self.root, self.terminals = Node(b""), 0

    def terminal(self, text: bytes) -> Node | None:
        """Where ``text`` ends, made if it is new; None if that subtree was spilled."""
        node, at, path, grown = self.root, 0, [self.root], 0
        while at < len(text) and not node.spilled:
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                grown, at = grown + len(child.label) + NODE_BYTES, len(text)
            else:
                shared = _shared(child.label, text, at)
                if shared < len(child.label):
                    upper = node.children[text[at]] = Node(child.label[:shared])
                    child.label = child.label[shared:]
                    upper.children[child.label[0]] = child
                    upper.weight, child.weight = child.weight, max(0, child.weight - shared)
                    child, grown = upper, grown + NODE_BYTES
                at += shared
            node = child
            path.append(node)
        for above in path if grown else ():
            above.weight += grown
        return None if node.spilled else node

    def add(self, text: bytes, order: tuple, count: int, members: list[int]) -> Node | None:
        """Count rows that share ``text``; the terminal keeps the least ``order``."""
        node = self.terminal(text)
        if node is not None:
            self.terminals += node.best is None
            node.best = order if node.best is None else min(node.best, order)
            node.count += count
            node.members += members
        return node

    def spill(self) -> list[tuple[bytes, Node]]:
        """Drop a subtree of at most half the weight (or one heavy text) and return its texts."""
        heaviest = lambda node: max(node.children.values(), key=lambda n: n.weight, default=None)
        path, text, below = [self.root], b"", heaviest(self.root)
        while below and below.weight and (len(path) == 1 or path[-1].weight > self.root.weight // 2):
            text += path[-1].label
            path.append(below)
            below = heaviest(below)
        dropped = path[-1]
        found = list(self.texts(dropped, text))
        freed = dropped.weight
        for above in path:
            above.weight -= freed
        cut = Node(dropped.label)
        cut.spilled = True
        path[-2].children[dropped.label[0]] = cut
        self.terminals -= len(found)
        return found

    def texts(self, node: Node | None = None, before: bytes = b"") -> Iterator[tuple[bytes, Node]]:
        """All texts at and below ``node`` with their terminals."""
        left = [(node or self.root, before)]
        while left:
            node, before = left.pop()
            text = before + node.label
            if node.best is not None:
                yield text, node
            left.extend((child, text) for child in node.children.values())


def _order(key: int | None, row: int, largest: bool) -> tuple:
    """Sorts rows from the one that stays to the last; rows without a key come last."""
    return key is None, 0 if key is None else -key if largest else key, row, key


_LEFT = pa.schema([("members", pa.list_(pa.int64())), ("row", pa.int64()), ("id", pa.int64()), ("n", pa.int64()),
                   ("size", pa.int64()), ("digest", pa.binary()), ("text", pa.binary())])
_LEFT_SQL = "members array<long>, row long, id long, n long, size long, digest binary, text binary"


def _marked(docs: DataFrame, largest: bool) -> DataFrame:
    """Each row with the row that stands for its text in its slice; that one has the text."""
    def run(batches):
        for part in slices(batches, "text", SLICE_BYTES):
            trie, ends = Trie(), []
            rows, keys = part["row"].to_pylist(), part["id"].to_pylist()
            texts = [t.lower() for t in part["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()]  # bytes: only A-Z change
            for text, key, row in zip(texts, keys, rows):
                ends.append(trie.add(text, _order(key, row, largest), 1, []))
            digests = {}
            for text, row, end in zip(texts, rows, ends):
                if end.best[2] == row:
                    digests[row] = sha256(text).digest()
            owners = [end.best[2] for end in ends]
            first = [row == owner for row, owner in zip(rows, owners)]
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["id"], pa.array(owners, pa.int64()), pa.array([digests[o] for o in owners], pa.binary()),
                 pa.array([end.count if f else None for end, f in zip(ends, first)], pa.int64()),
                 pa.array([t if f else None for t, f in zip(texts, first)], pa.binary())],
                ["row", "id", "owner", "digest", "n", "text"])

    return docs.mapInArrow(run, "row long, id long, owner long, digest binary, n long, text binary")


def _settle(largest: bool, most_bytes: int):
    """Merge equal texts of a task; rows that keep their text were spilled."""
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _LEFT.types)], schema=_LEFT)

    def row(node: Node, text: bytes | None) -> tuple:
        _, _, best, key = node.best
        return node.members, best, key, node.count, len(text) if text is not None else None, sha256(text).digest() if text is not None else None, text

    def run(batches):
        trie = Trie()
        for part in slices(batches, "text"):
            out = []
            for given in zip(*(part[name].to_pylist() for name in _LEFT.names)):
                members, best, key, n, _, _, text = given
                if trie.add(text, _order(key, best, largest), n, members) is None:
                    out.append(given)
            while trie.root.weight > most_bytes and trie.terminals > 1:
                out += [row(node, text) for text, node in trie.spill()]
            if out:
                yield batch(out)
        out = []
        for _, node in trie.texts():
            out.append(row(node, None))
            if len(out) == 4096:
                yield batch(out)
                out = []
        if out:
            yield batch(out)

    return run


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", largest: bool = False,
                 trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Which row stays of the rows with each text, for every row of ``docs``.

    Texts are equal if they have the same bytes after lower-casing A-Z; a null
    is an empty text.  Returns ``key``, ``keep_id`` (key of the row that stays:
    the smallest, or the ``largest``), ``group_size``, ``kept`` (true for one
    row of each text) and ``text_sha256`` (hex, of the lower-cased text).  Keys
    are 64-bit integers.  Rows that repeat a key count each; a row without a
    key stays only if no row with that text has one.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[key].cast("long").alias("id"), docs[text].alias("text"))
    marked = stored(_marked(rows, largest), "text-owners")
    left = marked.filter("text is not null").select(
        F.array("row").alias("members"), "row", "id", "n", F.octet_length("text").cast("long").alias("size"), "digest", "text")
    settled, deal = None, 0
    while True:
        merged = stored(left.repartition("size", F.xxhash64(F.lit(deal), "digest")).mapInArrow(_settle(largest, trie_bytes), _LEFT_SQL), "texts")
        done, deal = merged.filter("text is null"), deal + 1
        settled = done if settled is None else settled.unionByName(done)
        left = merged.filter("text is not null")
        if left.isEmpty():
            break
    owners = settled.select(F.explode("members").alias("owner"), F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("n").alias("group_size"))
    return marked.select("row", "id", "owner", "digest").join(owners, "owner").select(
        F.col("id").alias(key), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
