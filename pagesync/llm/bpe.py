"""Byte-level BPE encoding and decoding with a rank queue.

A text is cut into pre-tokens by the vocabulary's split pattern. Within a pre-token, the
adjacent pair of lowest rank merges first, leftmost first. The pairs wait in one bucket per
rank; a two-level bitmap of the filled buckets gives the lowest rank in constant time, and
the pieces form a linked list, so a merge costs the same in a pre-token of a million bytes
as in a short one. Entries whose pieces changed meanwhile are skipped when they come up.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_GROUP = 8  # ranks are looked up as 2**_GROUP buckets in each of the groups
# Pre-tokens whose ids a task remembers, and the longest of them.
REMEMBERED = 700_000
REMEMBERED_CHARS = 64


class RankQueue:
    """Positions waiting at integer ranks; `pop` gives the leftmost position of the lowest."""

    def __init__(self):
        self.groups = 0
        self.filled: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            group = rank >> _GROUP
            self.groups |= 1 << group
            self.filled[group] = self.filled.get(group, 0) | 1 << (rank & (1 << _GROUP) - 1)
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.filled[group]
        rank = group << _GROUP | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.filled[group] = bits & bits - 1
            if not self.filled[group]:
                self.groups &= self.groups - 1
        return rank, position


class Encoding:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.tokens = {i: token for token, i in ranks.items()}
        self.known: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(pattern).findall

    def __reduce__(self):
        return Encoding, (self.ranks, self.pattern)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        size = len(piece)
        ends = list(range(1, size + 1))  # where the piece that starts here ends; 0: merged away
        before = list(range(-1, size))
        queue = RankQueue()
        for i in range(size - 1):
            rank = ranks.get(piece[i:i + 2])
            if rank is not None:
                queue.push(rank, i)
        while queue.groups:
            rank, start = queue.pop()
            middle = ends[start]
            if not middle or middle == size:
                continue
            end = ends[middle]
            if ranks.get(piece[start:end]) != rank:
                continue
            ends[start], ends[middle] = end, 0
            if end < size:
                before[end] = start
                later = ranks.get(piece[start:ends[end]])
                if later is not None:
                    queue.push(later, start)
            if start:
                left = before[start]
                earlier = ranks.get(piece[left:end])
                if earlier is not None:
                    queue.push(earlier, left)
        out, start = [], 0
        while start < size:
            out.append(ranks[piece[start:ends[start]]])
            start = ends[start]
        return out

    def _learn(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.merge(piece.encode()))
        if len(piece) <= REMEMBERED_CHARS and len(self.known) < REMEMBERED:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; strings of special tokens are ordinary text."""
        known, learn, out = self.known, self._learn, []
        for piece in self.split(text):
            out += known.get(piece) or learn(piece)
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file: per line a base64 token and its rank. It goes to the executors
    with the encoding."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, encoding: Encoding, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document its token `ids`, and whether they decode to the very text (`lossless`). A
    null text is encoded as an empty one, which has no ids. Repeated rows are encoded alike, an empty table gives an empty result, and other
    columns are not read, whatever their names."""
    return _encode(docs, encoding, id_col, text_col,
                   [T.StructField("ids", T.ArrayType(T.IntegerType())),
                    T.StructField("lossless", T.BooleanType())],
                   lambda coder, text, ids: (ids, coder.decode(ids) == text.encode()))


def decode_ids(encoded: DataFrame, encoding: Encoding, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """Per document the `text` bytes that its ids stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(encoding)

    def step(batches):
        for batch in batches:
            texts = [shared.value.decode(ids.as_py() or ()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())],
                                             [id_col, "text"])

    return encoded.select(id_col, ids_col).mapInArrow(step, T.StructType(
        [encoded.schema[id_col], T.StructField("text", T.BinaryType())]))


def round_trip_digests(docs: DataFrame, encoding: Encoding, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document the number of its tokens, the SHA-256 of their ids (decimal, joined by
    commas) and the SHA-256 of the bytes decoded from them: a receipt to compare encoders
    and to prove that nothing was lost, without storing the ids. Odd rows as in
    `encode_texts`."""
    def receipt(coder, _, ids):
        return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(coder.decode(ids)).hexdigest())

    return _encode(docs, encoding, id_col, text_col,
                   [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                    T.StructField("decoded_sha256", T.StringType())], receipt)


def _encode(docs, encoding, id_col, text_col, fields, result):
    shared = docs.sparkSession.sparkContext.broadcast(encoding)
    names = [id_col, *(f.name for f in fields)]
    types = [to_arrow_type(f.dataType) for f in fields]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *fields])

    def step(batches):
        coder = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # ids take far more memory than text
                part = batch.slice(start, 256)
                texts = part.column(1).fill_null("").to_pylist()
                rows = [result(coder, text, coder.encode(text)) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(step, schema)
