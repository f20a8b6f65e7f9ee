"""Words of whole text batches as numpy arrays, without a Python object per word, and the
helpers that run such batch functions over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts are worked through in slices of about this many bytes, so memory stays bounded.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SPACES = b"\t\n\x0b\x0c\r "


def _symbols(separators: bytes, lower: bool = False) -> np.ndarray:
    """Per byte value: 0 for a separator, else the byte that stands for it. UTF-8 has no
    byte 255, which therefore stands for a zero byte inside a word."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words between ASCII white space; the same with A-Z, punctuation and controls folded away;
# and whole lines.
PLAIN_WORDS = _symbols(_SPACES)
LOWER_WORDS = _symbols(_SPACES, lower=True)
FOLDED_WORDS = _symbols(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                               *range(0x7B, 0x80)]), lower=True)
LINES = _symbols(b"\n")


class Words(NamedTuple):
    """Words of some texts in order: 64-bit hash, byte span, and per text its first word."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than texts; text i has the words first[i] to first[i + 1]

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of the UTF-8 texts data[offsets[i]:offsets[i + 1]]; offsets[0] is 0.

    A word's hash is that of its bytes alone (a polynomial read off running sums), so equal
    words have equal hashes in every batch and on every machine."""
    folded = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded != 0
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[cuts] |= inside[1:-1][cuts]
    closes[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * power[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n consecutive words, and whether each lies within one text. The window
    starting at word i is entry i; there are n - 1 fewer entries than words."""
    count = max(0, len(words.hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words.hashes[i:i + count]
    text = words.text_index()
    return mix(out), text[:count] == text[n - 1:n - 1 + count]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]; empty spans give 0."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about SLICE_BYTES (at least one text each): the run's
    first and last row, its bytes, and its texts' offsets. A null text has no bytes."""
    column = column.fill_null("").cast(pa.large_string())
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def annotate(docs: DataFrame, id_col: str, text_col: str, fields: list[T.StructField],
             judge: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]) -> DataFrame:
    """One row per document: its id and the columns that `judge` finds for its text."""
    names = [f.name for f in fields]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *fields])

    def step(batches):
        for batch in batches:
            found = judge(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[n]) for n in names)], [id_col, *names])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(step, schema)


def keep_where(docs: DataFrame, text_col: str,
               judge: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The documents, all columns untouched, whose text `judge` accepts."""
    place = docs.columns.index(text_col)

    def step(batches):
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(place)), pa.bool_()))

    return docs.mapInArrow(step, docs.schema)
