"""Quality rules: repetition counts and bands of compression ratios.

Text that says the same thing over and over compresses far better than prose of its length,
and random text (keys, encoded files) far worse. Each document is compressed whole and in
fixed chunks, the last of which ends with the text, and its ratios must lie in the band of its length. Before that, a few words or
many repeated word windows reject it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pagesync.llm.texts import (
    LINES, PLAIN_WORDS, annotate, find_words, keep_where, mix, per_text, slices, windows,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

# Bytes from which a band holds; least and greatest ratio of raw to compressed bytes in it.
WHOLE_BANDS = [
    (0, 0.0, 3.0),
    (256, 1.1, 3.2),
    (1024, 1.4, 3.6),
    (4096, 1.5, 4.2),
    (16384, 1.6, 5.0),
    (131072, 1.6, 6.0),
]
CHUNK_BYTES = 4096
CHUNK_BAND = (1.35, 6.0)
# Percent of chunks outside their band that a document may have.
MAX_BAD_CHUNK_PERCENT = 30

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("bad_chunks", T.LongType()),
]

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_BEGINS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), bool)


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    words = find_words(data, offsets, PLAIN_WORDS)
    in_word = PLAIN_WORDS[data] != 0
    out = {
        "n_words": np.diff(words.first),
        "word_chars": per_text(_BEGINS_CHAR[data] & in_word, offsets),
        "n_symbols": per_text(_IS_SYMBOL[data], offsets),
    }
    lines = find_words(data, offsets, LINES)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    filled = filled[lines.ends] > filled[lines.starts]
    text = lines.text_index()[filled]
    keys = mix(lines.hashes[filled] + text.astype(np.uint64))
    _, firsts = np.unique(keys, return_index=True)
    texts = len(offsets) - 1
    out["n_dup_lines"] = np.bincount(text, minlength=texts) - np.bincount(text[firsts], minlength=texts)

    found, whole = windows(words, REPEAT_WINDOW)
    at = np.flatnonzero(whole)
    again = at[_repeated(mix(found[at] + words.text_index()[at].astype(np.uint64)))]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = per_text(np.cumsum(edges)[:-1] > 0, words.first)
    return out


def _band(size: int) -> tuple[float, float]:
    return next((low, high) for start, low, high in reversed(WHOLE_BANDS) if size >= start)


def _compression(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, int, bool]:
    """Ratio of the whole text, number of chunks outside the band, and the verdict."""
    if not text:
        return 0.0, 0, False
    ratio = len(text) / len(packer.compress(text))
    low, high = _band(len(text))
    chunks = [*range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if chunks and len(text) % CHUNK_BYTES:
        chunks.append(len(text) - CHUNK_BYTES)
    bad = sum(not CHUNK_BAND[0] <= CHUNK_BYTES / len(packer.compress(text[i:i + CHUNK_BYTES]))
              <= CHUNK_BAND[1] for i in chunks)
    return ratio, bad, low <= ratio <= high and 100 * bad <= MAX_BAD_CHUNK_PERCENT * len(chunks)


def judge_quality(column: pa.Array) -> dict[str, np.ndarray]:
    """The columns of FIELDS for a batch of texts."""
    packer = zstandard.ZstdCompressor(level=3)
    parts = []
    for _, _, data, offsets in slices(column):
        part = _counts(data, offsets)
        part["base_failed"] = (part["n_words"] < MIN_WORDS) | (
            100 * part["n_repeat_words"] > MAX_REPEAT_PERCENT * part["n_words"])
        raw = data.tobytes()
        packed = [_compression(raw[a:b], packer) for a, b in zip(offsets, offsets[1:])]
        part["ratio"] = np.array([x[0] for x in packed], np.float64)
        part["bad_chunks"] = np.array([x[1] for x in packed], np.int64)
        part["kept"] = ~part["base_failed"] & np.array([x[2] for x in packed], bool)
        parts.append(part)
    if not parts:
        return {f.name: np.zeros(0, {"boolean": bool, "double": float}.get(
            f.dataType.typeName(), np.int64)) for f in FIELDS}
    return {f.name: np.concatenate([p[f.name] for p in parts]) for f in FIELDS}


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its counts, compression ratio and verdict (`kept`).

    Words stand between ASCII white space. `n_dup_lines` counts lines with a word that equal
    an earlier line of the text, `n_repeat_words` the words inside windows of eight words
    that occur more than once. A null or empty text has no words and is rejected. Repeated
    rows are judged alike, each on its own; an empty table gives an empty result; other
    columns of `docs` are not read, whatever their names.
    """
    return annotate(docs, id_col, text_col, FIELDS, judge_quality)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules of `quality_scores`, with all their columns."""
    return keep_where(docs, text_col, lambda column: judge_quality(column)["kept"])
