"""Near-duplicate classes of documents by Order MinHash.

Texts are compared as sequences of five-word shingles, each labelled with how often it has
occurred before in its text. A sketch takes, for each of several hash functions, the
shingles with the smallest hashes and keeps them in text order, so texts that are a few
edits apart are likely to agree in some sketch value, and texts with the same shingles in
another order are not.

Texts that share a sketch value meet in the group of the most central text among them. There
every pair that could still join two classes is checked: by common shingles first, then by
an alignment in a band as wide as the similarity allows. Only the links that connect a group
leave it, never all pairs, and connected components make the classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesync.llm.texts import FOLDED_WORDS, find_words, mix, slices, windows
from pagesync.session import run_dir
from pagesync.sources.tables import write_and_read

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Values per sketch and shingles per value. Texts at the similarity of 0.8 agree in a value
# with probability 0.8 ** 3, and miss each other in all 16 once in 100,000 times.
SKETCH_VALUES = 16
SHINGLES_PER_VALUE = 3
# A group with more shingles than this is compared block by block, in tasks of their own.
BLOCK_SHINGLES = 1_500_000

_SEEDS = mix(np.arange(1, SKETCH_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(101, 101 + SHINGLES_PER_VALUE, dtype=np.uint64)) | np.uint64(1)


def _labels(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text its shingles in order, as hashes that count repeated ones as different."""
    words = find_words(data, offsets, FOLDED_WORDS)
    found, whole = windows(words, SHINGLE_WORDS)
    at = np.flatnonzero(whole)
    hashes, owner = found[at], words.text_index()[at]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):  # a text of fewer words is one shingle
        alone = [mix(words.hashes[words.first[i]:words.first[i + 1]] * _SEEDS[:counts[i]]).sum() for i in short]
        hashes = np.concatenate([hashes, np.array(alone, np.uint64)])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    keys = mix(hashes + owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    opens = np.ones(len(keys), bool)
    opens[1:] = keys[order[1:]] != keys[order[:-1]]
    place = np.arange(len(keys))
    before = np.zeros(len(keys), np.uint64)
    before[order] = place - np.maximum.accumulate(np.where(opens, place, 0))
    labels = mix(hashes + before * np.uint64(0xD6E8FEB86659FD93))
    return np.split(labels, np.searchsorted(owner, np.arange(1, len(counts))))


def shingle_labels(column: pa.Array) -> Iterator[np.ndarray]:
    """The labelled shingles of each text of a column."""
    for _, _, data, offsets in slices(column):
        yield from _labels(data, offsets)


def order_minhash(labels: np.ndarray) -> np.ndarray:
    """Sketch of a text: per hash function one value for its smallest shingles in text order."""
    if not len(labels):
        return np.zeros(0, np.int64)
    ranks = labels * _SEEDS[:, None]
    if len(labels) > SHINGLES_PER_VALUE:
        least = np.argpartition(ranks, SHINGLES_PER_VALUE - 1, axis=1)[:, :SHINGLES_PER_VALUE]
    else:
        least = np.tile(np.arange(len(labels)), (SKETCH_VALUES, 1))
    in_order = labels[np.sort(least, axis=1)]
    return mix((in_order * _PLACES[:in_order.shape[1]]).sum(axis=1) + _SEEDS).view(np.int64)


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the longest common subsequence of two shingle sequences holds SIMILARITY of
    all their shingles. Shingles further apart than the unmatched ones of a similar pair could
    push them are outside the band and not aligned."""
    total = len(a) + len(b)
    need = SIMILARITY / (1 + SIMILARITY) * total
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(left - right) <= total - 2 * need + 1
    left, right = left[inside], right[inside]
    if len(left) < need - 1e-9:
        return False
    right = right[np.argsort(left)]
    if (np.diff(right) > 0).all():
        return True
    ends: list[int] = []  # least end of an increasing run of each length
    for place in right.tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends) >= need - 1e-9


def connect(members: list[np.ndarray], first: int, sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all members that similar pairs connect, as pairs of indices.

    `first` is compared with everyone; after that, only members outside its class are. With
    two sides, only pairs across them are compared, unless one side is all there is."""
    size = len(members)
    lengths = np.array([len(m) for m in members])
    owner = np.repeat(np.arange(size), lengths)
    _, terms = np.unique(np.concatenate(members), return_inverse=True)
    order = np.argsort(terms, kind="stable")
    holders = owner[order]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(terms))])
    begins = np.concatenate([[0], np.cumsum(lengths)])
    parent = list(range(size))
    one_side = (sides == sides[0]).all()

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for one in [first, *(i for i in range(size) if i != first)]:
        if one != first and root(one) == root(first) and one_side:
            continue
        own = terms[begins[one]:begins[one + 1]]
        spans = bounds[own + 1] - bounds[own]
        steps = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        common = np.bincount(holders[np.repeat(bounds[own], spans) + steps], minlength=size)
        need = SIMILARITY / (1 + SIMILARITY) * (lengths + lengths[one])
        near = common >= need - 1e-9
        if not one_side:
            near &= sides != sides[one]
        for other in np.flatnonzero(near).tolist():
            if root(one) != root(other) and alike(members[one], members[other]):
                parent[root(other)] = root(one)
                links.append((one, other))
    return links


def _text_key(text: str) -> Column:
    return F.unhex(F.md5(F.col(text).cast("binary")))


def _sketches(texts: DataFrame) -> DataFrame:
    """Per distinct text (`node`): its number of shingles and its sketch."""
    def step(batches):
        for batch in batches:
            labels = list(shingle_labels(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in labels], pa.int64()),
                 pa.array([order_minhash(x) for x in labels], pa.list_(pa.int64()))],
                ["node", "shingles", "sketch"])

    return texts.select("node", "text").mapInArrow(step, "node binary, shingles long, sketch array<long>")


def _groups(sketches: DataFrame, folder: str) -> DataFrame:
    """Who is compared with whom: rows (`pivot`, `left`, `right`, `node`, `side`), where the
    members of a comparison share (pivot, left, right)."""
    values = sketches.select("node", "shingles", F.explode("sketch").alias("value"))
    sizes = values.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    shared = write_and_read(values.join(sizes, "value"), f"{folder}/shared_values")
    central = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = (shared.join(central, "node").groupBy("value")
              .agg(F.max(F.struct("weight", "node")).alias("most")).select("value", "most.node"))
    members = write_and_read(
        shared.join(pivots.withColumnRenamed("node", "pivot"), "value")
        .select("pivot", "node", "shingles").distinct(), f"{folder}/members")
    blocks = members.groupBy("pivot").agg(
        F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    side = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("node"), "blocks").cast("int")).otherwise(0)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.join(blocks, "pivot").withColumn("side", side).withColumn("other", other)
            .select("pivot", F.least("side", "other").alias("left"),
                    F.greatest("side", "other").alias("right"), "node", "side"))


def _links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (`a`, `b`) between similar texts, enough to connect each class."""
    # The texts to compare grow with the corpus, so they are never broadcast.
    wanted = texts.join(groups.select("node").distinct().hint("merge"), "node", "left_semi").dropDuplicates(["node"])
    key = ["pivot", "left", "right"]

    def found(pivot, rows):
        if len(rows) < 2:
            return []
        nodes = [node for node, _, _ in rows]
        sides = np.array([side for _, side, _ in rows])
        first = nodes.index(pivot) if pivot in nodes else 0
        return [(nodes[i], nodes[j]) for i, j in connect([x for _, _, x in rows], first, sides)]

    def table(links):
        return pa.RecordBatch.from_arrays(
            [pa.array([link[side] for link in links], pa.binary()) for side in (0, 1)], ["a", "b"])

    def step(batches):
        now, rows = None, []
        for batch in batches:
            links = []
            for *group, node, side, labels in zip(*(batch.column(i).to_pylist() for i in range(5)),
                                                  shingle_labels(batch.column(5))):
                if group != now:
                    links += found(now and now[0], rows)
                    now, rows = group, []
                rows.append((node, side, labels))
            yield table(links)
        yield table(found(now and now[0], rows))

    return (groups.join(wanted, "node").select(*key, "node", "side", "text")
            .repartition(*key).sortWithinPartitions(*key).mapInArrow(step, "a binary, b binary"))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Smallest node (`root`) of the component of every linked `node`.

    Each round links all neighbours of a node to the smallest of them, first the larger
    ones, then the smaller ones, until nothing changes. The links stay in stored tables."""
    def to_least(pairs, keep):
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a").select(*keep)

    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = write_and_read(links.select(a, b).where("a != b").distinct(), f"{folder}/links-0")
    before, turn = None, 0
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before, turn = state, turn + 1
        both = now.union(now.select("b", "a"))
        larger = to_least(both, ["a", "b", F.least("a", "least").alias("least")]).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = to_least(larger, ["a", "b", "least"])
        now = write_and_read(
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.where("b != least").select("b", "least")).distinct(), f"{folder}/links-{turn}")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _roots(texts: DataFrame, folder: str) -> DataFrame:
    sketches = write_and_read(_sketches(texts).dropDuplicates(["node"]), f"{folder}/sketches")
    groups = write_and_read(_groups(sketches, folder), f"{folder}/groups")
    return connected(_links(groups, texts), folder)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: `class_id` is the smallest id in it, `class_size` the
    number of its rows.

    Equal texts, also empty ones, are in one class. A null text is in a class of its own, as
    is a text like no other. Rows may repeat or lack an id; a class without any id has a null
    `class_id`. An empty table gives an empty result, and other columns are not read, whatever
    their names.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _text_key(text_col).alias("node"))
    roots = _roots(texts.where("node is not null"), folder)
    rows = write_and_read(
        texts.select("id", "node").join(roots, "node", "left")
        .select("id", F.coalesce("root", "node").alias("root")), f"{folder}/rows")
    classes = rows.where("root is not null").groupBy("root").agg(
        F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "root", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class of `near_duplicate_classes`, with all its columns: the one
    with the smallest id. Documents without text are no duplicates and stay."""
    folder = run_dir(docs.sparkSession, "near-duplicates")
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                         F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         _text_key(text_col).alias("node"))
    with_text = packed.where("node is not null")
    roots = _roots(with_text.select("node", "text"), folder)
    rows = with_text.select("id", "node").join(roots, "node", "left").select(
        "id", "node", F.coalesce("root", "node").alias("root"))
    kept = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("least")).select(
        F.col("least.id").alias("kept_id"), F.col("least.node").alias("node"))
    one = (with_text.drop("text").join(kept, "node").where(F.col("id").eqNullSafe(F.col("kept_id")))
           .dropDuplicates(["node"]))
    return one.select("row.*").union(packed.where("node is null").select("row.*"))
