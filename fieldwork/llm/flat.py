"""Many texts at once as flat numpy arrays: bytes, runs of bytes, and their hashes.

A slice of a string column becomes one array of UTF-8 bytes; words or lines
are runs in it, hashed without making a Python object for each.  Memory
follows the slice, whose size :func:`slices` bounds (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096  # leaves 52 bits of a hash beside the text's number in one integer

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_POSITION = 1 << 40  # all hashes are scaled to this power, wherever the run starts


def byte_class(keep: Callable[[int], bool]) -> np.ndarray:
    """256 booleans: which bytes belong to a run."""
    return np.array([keep(b) for b in range(256)])


#: Bytes of words that ASCII white space separates.
NOT_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes of words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())
#: Bytes of lines.
NOT_NEWLINE = byte_class(lambda b: b != 0x0A)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; distinct ones stay distinct."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising powers of the multiplier, and those that scale a start back."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        up = np.full(size, _MULTIPLIER, np.uint64)
        up[0] = 1
        down = np.full(size, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
        down[0] = pow(_MULTIPLIER, _POSITION, 1 << 64)
        tables = np.cumprod(up), np.cumprod(down)
        if size > 4 * SLICE_BYTES:
            return tables  # for one huge text; not kept
        _powers["up"], _powers["down"] = tables
    return _powers["up"], _powers["down"]


@dataclass
class Runs:
    """Runs of bytes: where each starts and ends, and each text's first run."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one more than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each run is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


class Texts:
    """The texts of an Arrow string array; a null is an empty text."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) \
            else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]: offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, inside: np.ndarray) -> Runs:
        """Maximal runs of bytes of a class; none crosses from text to text."""
        inside = inside[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(self.offsets))
        heads, tails = self.offsets[full], self.offsets[full + 1] - 1
        begins[heads], ends[tails] = inside[heads], inside[tails]
        start = np.flatnonzero(begins)
        return Runs(start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.offsets))

    def hashes(self, runs: Runs, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each run's bytes; ``fold`` ignores the case of A-Z."""
        up, down = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _CODES)[self.data] * up[: len(self.data)], out=total[1:])
        return mix((total[runs.end] - total[runs.start]) * down[runs.start])

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` runs inside one text, and where each begins."""
    n = max(0, len(hashes) - width + 1)
    whole = np.zeros(n, np.uint64)
    for k in range(width):
        whole = whole * np.uint64(_MULTIPLIER) + hashes[k: n + k]
    last = np.repeat(first[1:], np.diff(first))[:n] - width
    at = np.flatnonzero(np.arange(n) <= last)
    return mix(whole[at]), at


def within_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One sortable integer of a text's number in its slice and 52 bits of a hash."""
    return (text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice are small together."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_string())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset: sizes.offset + len(sizes) + 1] \
            if len(sizes) else np.zeros(1, np.int64)
        at = 0
        while at < len(sizes):
            to = int(np.searchsorted(ends, ends[at] + most_bytes, side="right")) - 1
            to = min(max(to, at + 1), at + SLICE_ROWS, len(sizes))
            yield batch.slice(at, to - at)
            at = to


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = SLICE_BYTES) -> Iterator[None]:
    """Jobs run inside pass rows to Python in batches of few bytes, however long the rows are.

    By default Spark puts ten thousand rows in a batch, up to 64 MB, which each
    task holds several times, in the JVM and in Python.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def map_texts(df: DataFrame, key: str, text: str, schema: str,
              kernel: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]) -> DataFrame:
    """Key and new columns for every row: ``kernel`` makes them from a slice of texts.

    Only the key and the text are read, so further columns of ``df``, whatever
    their names, neither cost anything nor clash with new ones.
    """
    def run(batches):
        for part in slices(batches, "text"):
            made = kernel(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key"), *map(as_arrow, made.values())], [key, *made])

    return (df.select(df[key].alias("key"), df[text].alias("text"))
            .mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, {schema}"))


def keep_texts(df: DataFrame, text: str, kernel: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``df``, all columns as they are, whose texts ``kernel`` accepts."""
    def run(batches):
        for part in slices(batches, text):
            yield part.filter(pa.array(kernel(part.column(text))))

    return df.mapInArrow(run, df.schema)


def as_arrow(values: pa.Array | np.ndarray) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
