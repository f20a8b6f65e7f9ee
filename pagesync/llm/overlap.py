"""Benchmark passages inside documents, found by Wu-Manber search over words.

The patterns are all windows of 13 consecutive words of the benchmark items (a shorter item
is one window). The search looks at the last two words of a possible window: a shift table
tells how far it can move on when no pattern has them there, so it reads about one word in
twelve of a clean document. Where the shift is 0, the patterns that end in these two words
are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.session import run_dir
from pagesync.sources.tables import write_and_read

WINDOW = 13
# Patterns searched for in one pass over the documents; more benchmark text takes more passes.
PATTERNS_PER_PASS = 500_000
# A document is contaminated when at least one word in so many lies in a benchmark window.
CONTAMINATED_ONE_IN = 20

_FOLD = bytes(b + 32 if 65 <= b <= 90 else
              b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def fold_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


class Patterns:
    """Shift table and suffix buckets of patterns that all have `length` words."""

    def __init__(self, length: int, items: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for words, ids in items.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.furthest), length - end)
            self.buckets[words[-self.block:]].append((words, frozenset(ids)))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, frozenset[str]]]:
        """First word and items of every occurrence of a pattern."""
        shift, furthest, size, length = self.shift, self.furthest, self.block, self.length
        end, total = length, len(words)
        while end <= total:
            block = tuple(words[end - size:end])
            move = shift.get(block, furthest)
            if move:
                end += move
                continue
            start = end - length
            here = tuple(words[start:end])
            for pattern, ids in self.buckets[block]:
                if pattern == here:
                    yield start, ids
            end += 1


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Spans from word to word (end excluded), sorted, with touching ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str):
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).toLocalIterator()
    for item, text in rows:
        words = fold_words(text)
        size = min(WINDOW, len(words))
        if size:
            for i in range(len(words) - size + 1):
                yield tuple(words[i:i + size]), item or ""


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[Patterns]]:
    """Search tables for the benchmark, PATTERNS_PER_PASS windows at a time; one pass
    without tables where it has no words."""
    found = _benchmark_windows(benchmark, item_col, text_col)
    part = list(islice(found, PATTERNS_PER_PASS))
    while True:
        by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
        for words, item in part:
            by_length[len(words)][words].add(item)
        yield [Patterns(n, items) for n, items in sorted(by_length.items())]
        if not (part := list(islice(found, PATTERNS_PER_PASS))):
            return


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """Per document: `n_words`, `spans` of words inside benchmark windows, and the `items`
    whose windows occur.

    Each pass searches every document for a bounded set of patterns, which is all that is
    broadcast; what it found is stored before the next pass adds to it. Null and wordless
    texts have no words and no spans; null and wordless items match nothing, and an item
    without id counts as the item "". Repeated documents are searched each on its own, equal
    items count once, empty tables on either side are allowed, and other columns are not
    read, whatever their names.
    """
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      F.lit(0).cast("bigint").alias("n_words"),
                      F.array().cast("array<array<bigint>>").alias("spans"),
                      F.array().cast("array<string>").alias("items"))
    spark, shared = docs.sparkSession, None
    for number, tables in enumerate(_passes(benchmark, item_col, item_text_col)):
        if shared is not None:  # executors hold the tables of one pass at a time
            out = write_and_read(out, f"{run_dir(spark, 'overlap')}/pass-{number}")
            shared.unpersist()
        shared = spark.sparkContext.broadcast(tables)
        out = out.mapInArrow(_search_step(shared), out.schema)
    return out.select(F.col("id").alias(id_col), *(f.name for f in FIELDS))


def _search_step(tables):
    def step(batches):
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(*(batch.column(n) for n in ("text", "spans", "items"))):
                words = fold_words(text.as_py())
                found = [(start, start + t.length, ids) for t in tables.value
                         for start, ids in t.search(words)]
                counts.append(len(words))
                spans.append(merge_spans([*old_spans.as_py(), *((a, b) for a, b, _ in found)]))
                items.append(sorted({*old_items.as_py()}.union(*(ids for _, _, ids in found))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                batch.schema.names)
    return step


def hit_words(spans):
    """Words inside spans, as a column expression."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, span: n + span[1] - span[0])


def is_contaminated(n_words, n_hit):
    """Whether enough of a document's words lie in benchmark windows."""
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= n_words)


def contamination(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, a digest of the matched items and the verdict for rows of
    `benchmark_overlap`."""
    n_hit = hit_words(F.col("spans"))
    return found.select(
        id_col, "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), n_hit).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that the benchmark does not contaminate."""
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                         F.col(text_col).alias("text"))
    found = benchmark_overlap(packed, benchmark, "row", "text")
    return found.where(~is_contaminated(F.col("n_words"), hit_words(F.col("spans")))).select("row.*")
