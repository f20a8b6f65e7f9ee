"""Source divergence audit: how much the vocabulary of one source differs from that of other
sources in the same language, and which terms make the difference.

The terms kept per language form a minimal acyclic transducer: an automaton whose states merge
where the rest of their terms agree, and whose arcs add up to a term's place in sorted order. All
texts run through it, which counts a term under its place alone; ties are settled by place too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesync.operators.ids import assign_ids
from pagesync.session import run_dir
from pagesync.sources.tables import write_and_read, write_table

# A term is a run of these bytes of a UTF-8 text with A-Z in lower case: a-z and all beyond ASCII.
TERMS = re.compile(rb"[a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^a-z\x80-\xff]")
IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(97, 123), *range(128, 256)]] = True

# A task counts until it holds this many different entries, then hands them on.
COUNTED_AT_ONCE = 1_000_000
# Texts are worked through in pieces of about this many bytes.
PIECE_BYTES = 1 << 20
# One transducer covers terms of about this many bytes; a larger vocabulary takes more passes.
VOCABULARY_BYTES = 4_000_000
# Terms and sources compared in one task.
TERMS_COMPARED, SOURCES_COMPARED = 2048, 256


def _lower(text: pa.Scalar) -> bytes:
    return (text.as_py() or b"").lower()


def frequent_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """lang, term (as bytes): terms in at least so many documents of a language. `docs` has lang and text."""
    def step(batches):
        counts = Counter()

        def flush():
            found = [pa.array(x) for x in zip(*counts)] if counts else [pa.array([], pa.string()), pa.array([], pa.binary())]
            found.append(pa.array(list(counts.values()), pa.int64()))
            counts.clear()
            return pa.RecordBatch.from_arrays(found, ["lang", "term", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                counts.update((lang, term) for term in set(TERMS.findall(_lower(text))))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return (docs.select("lang", "text").mapInArrow(step, "lang string, term binary, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents)
            .select("lang", "term"))


class Transducer:
    """Minimal acyclic transducer from (language, term) to the term's place, built from terms in
    sorted order that are numbered consecutively from `first`."""

    def __init__(self, terms: list[tuple[str, bytes]], first: int):
        known, states, sizes = {}, [], []  # states by their content; per state its arcs and terms

        def settle(final, arcs):
            content = (final, *arcs)
            if content not in known:
                known[content] = len(states)
                states.append(content)
                sizes.append(final + sum(sizes[target] for _, target in arcs))
            return known[content]

        path, previous, self.roots = [[False, []]], b"", {}

        def close(depth):
            while len(path) > depth + 1:
                state = settle(*path.pop())
                path[-1][1].append((previous[len(path) - 1], state))

        lang = None
        for place, (name, term) in enumerate([*terms, (None, b"")], first):
            if name != lang:
                close(0)
                if lang is not None:
                    self.roots[lang] = settle(*path[0]), begin
                path, previous, lang, begin = [[False, []]], b"", name, place
            same = next((i for i, (a, b) in enumerate(zip(previous, term)) if a != b), min(len(previous), len(term)))
            close(same)
            path.extend([False, []] for _ in term[same:])
            path[-1][0] = True
            previous = term

        arcs = []
        for state, (final, *out) in enumerate(states):
            passed = int(final)
            for letter, target in out:
                arcs.append((state * 256 + letter, target, passed))
                passed += sizes[target]
        self.keys, self.targets, self.passed = np.array(sorted(arcs), np.int64).reshape(-1, 3).T.copy()
        self.final = np.array([s[0] for s in states], bool)

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, langs: np.ndarray,
               names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words data[starts[i]:ends[i]] are terms of their language, and their places."""
        roots = np.array([self.roots.get(name, (-1, 0)) for name in names], np.int64).reshape(-1, 2)
        word = np.flatnonzero(roots[langs, 0] >= 0)
        state, place = roots[langs[word]].T
        found = [], []
        at = starts[word]
        while len(word):
            arc = np.searchsorted(self.keys, state * 256 + data[at])
            arc[arc == len(self.keys)] = 0
            on = self.keys[arc] == state * 256 + data[at]
            arc, word = arc[on], word[on]
            state, place, at = self.targets[arc], place[on] + self.passed[arc], at[on] + 1
            over = at == ends[word]
            known = over & self.final[state]
            found[0].append(word[known])
            found[1].append(place[known])
            state, place, at, word = (x[~over] for x in (state, place, at, word))
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in found)


def _pieces(texts: Iterator[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in runs of about PIECE_BYTES, with their numbers; a long text is cut between terms."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while at < len(text):
            cut = NO_TERM.search(text, at + PIECE_BYTES) if len(text) - at > PIECE_BYTES else None
            end = cut.end() if cut else len(text)
            rows.append(row)
            parts.append(text[at:end])
            size, at = size + end - at, end
            if size >= PIECE_BYTES:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def count_terms(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """lang, source, place, n: how often each source uses each term of the transducer."""
    shared = docs.sparkSession.sparkContext.broadcast(transducer)

    def step(batches):
        groups, codes, counts, span = {}, [], [], 1 << 40

        def combine():
            code, at = np.unique(np.concatenate(codes), return_inverse=True)
            n = np.bincount(at, np.concatenate(counts), len(code)).astype(np.int64)
            codes[:], counts[:] = [code], [n]

        def flush():
            names = list(groups)
            group = codes[0] // span
            found = pa.RecordBatch.from_arrays(
                [pa.array([n[0] for n in names], pa.string()).take(pa.array(group)),
                 pa.array([n[1] for n in names], pa.string()).take(pa.array(group)),
                 pa.array(codes[0] % span), pa.array(counts[0])], ["lang", "source", "place", "n"])
            groups.clear(), codes.clear(), counts.clear()
            return found

        for batch in batches:
            named = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for rows, parts in _pieces(map(_lower, batch.column(2).cast(pa.binary()))):
                data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
                inside = IS_TERM[data]
                starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
                ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
                part = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts)
                here = [groups.setdefault(named[row], len(groups)) for row in rows]
                word, place = shared.value.places(data, starts, ends, part, [named[row][0] for row in rows])
                codes.append(np.array(here, np.int64)[part[word]] * span + place)
                counts.append(np.ones(len(word), np.int64))
                if sum(map(len, codes)) > 2 * COUNTED_AT_ONCE:
                    combine()
                    if len(codes[0]) > COUNTED_AT_ONCE:
                        yield flush()
        if codes:
            combine()
            yield flush()

    return (docs.select("lang", "source", "text").mapInArrow(step, "lang string, source string, place long, n long")
            .groupBy("lang", "source", "place").agg(F.sum("n").alias("n")))


def _blocks(vocabulary: DataFrame) -> list[tuple[int, int]]:
    """First and last places of runs of terms that one transducer may cover. The driver sees one
    size per thousand terms."""
    sizes = vocabulary.groupBy(F.floor(F.col("place") / 1000).alias("k")).agg(
        F.sum(F.octet_length("term") + 1).alias("bytes"), F.max("place").alias("last")).orderBy("k").collect()
    blocks, size, first = [], 0, 0
    for i, r in enumerate(sizes):
        size += r["bytes"]
        if i + 1 == len(sizes) or size + sizes[i + 1]["bytes"] > VOCABULARY_BYTES:
            blocks.append((first, r["last"]))
            size, first = 0, r["last"] + 1
    return blocks


def _share(n, total, terms):
    """Smoothed share of a term in billionths, rounded down, plus one; exact at any count."""
    return F.expr(f"1 + (1000000000BD * ({n} + 5)) div nullif(cast({total} + 5 * {terms} as decimal(38, 0)), 0)")


def _compare_sources(table: pa.Table) -> pa.Table:
    """Summed differences of the shares of one run of terms between sources of two tiles."""
    tiles = table.column("tile").to_numpy()
    place = table.column("place").fill_null(-1).to_numpy()
    share, width = table.column("share").to_numpy(), table.column("width")[0].as_py()
    names = table.column("source").to_pylist()
    code = {name: i for i, name in enumerate(sorted(set(names)))}
    source = np.array([code[x] for x in names])
    tile = np.zeros(len(code), np.int64)
    tile[source] = tiles
    shares = np.zeros((len(code), width), np.int64)
    usual = place < 0
    shares[source[usual]] = share[usual, None]
    columns = np.unique(place[~usual], return_inverse=True)[1]
    shares[source[~usual], columns] = share[~usual]
    one, other, value = [], [], []
    names = pa.array(list(code), pa.string())
    apart = table.column("low")[0] != table.column("high")[0]
    for i in range(len(code)):
        later = np.arange(i + 1, len(code))
        later = later[tile[later] != tile[i]] if apart else later
        one.append(np.full(len(later), i))
        other.append(later)
        value.append(np.abs(shares[later] - shares[i]).sum(axis=1))
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * sum(map(len, one)), pa.string()),
                     "one": names.take(pa.array(np.concatenate(one))), "other": names.take(pa.array(np.concatenate(other))),
                     "value": pa.array(np.concatenate(value))})


def _ranked(rows: DataFrame, tie: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    return rows.withColumn("rank", F.row_number().over(order))


def source_pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """lang, source, item, value, rank: every other source of the language by how far its shares
    lie from the source's, summed over all terms.

    Runs of terms are compared on their own, for at most two tiles of sources at a time. `groups`
    has lang, source, total, terms and first (the place of the language's first term); `counts` has
    lang, source, place and share."""
    end = F.col("first") + F.greatest("terms", F.lit(1)) - 1
    runs = F.sequence(F.floor(F.col("first") / TERMS_COMPARED), F.floor(end / TERMS_COMPARED))
    tiles = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCES_COMPARED).cast("int").alias("tiles"))
    tiled = groups.join(tiles, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int"))
    # Per run of terms, a row with the share of unused terms, and one for each used term.
    usual = tiled.select("*", F.explode(runs).alias("run"), F.lit(None).cast("long").alias("place"),
                         F.coalesce(_share("0", "total", "terms"), F.lit(0)).alias("share"))
    used = tiled.join(counts.select("lang", "source", "place", "share"), ["lang", "source"]).withColumn(
        "run", F.floor(F.col("place") / TERMS_COMPARED))
    width = (F.least(F.col("first") + F.col("terms"), (F.col("run") + 1) * TERMS_COMPARED)
             - F.greatest("first", F.col("run") * TERMS_COMPARED)).cast("int")
    rows = usual.unionByName(used).withColumn("width", width)
    meets = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    rows = rows.select("lang", "source", "run", "tile", "place", "share", "width", meets.alias("_tile")).withColumns(
        {"low": F.least("tile", "_tile"), "high": F.greatest("tile", "_tile")})
    parts = rows.groupBy("lang", "run", "low", "high").applyInArrow(
        _compare_sources, "lang string, one string, other string, value long")
    sums = parts.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                             F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    return _ranked(sums.select("lang", both.alias("_pair"), "value").select("lang", "_pair.*", "value"), "item")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """lang, source, part, item, value, rank.

    Part `pair` lists for every source the other sources of its language, the most different first;
    part `term` the terms, at most `most_terms`, that the source uses more than its language does.
    Terms count if enough documents of the language have them. Values are differences between
    smoothed shares, in billionths. Null texts, languages and sources read as empty text, repeated
    rows count each time, a language without terms gives pairs of value 0, and an empty table an
    empty result; other columns are not read."""
    folder = run_dir(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in [(lang_col, "lang"), (source_col, "source"), (text_col, "text")]])
    terms = write_and_read(frequent_terms(docs, least_documents), f"{folder}/terms")
    vocabulary = write_and_read(assign_ids(terms, "place", 0, ["lang", "term"]), f"{folder}/vocabulary")
    blocks = _blocks(vocabulary) or [(0, -1)]
    for i, (first, last) in enumerate(blocks):
        known = vocabulary.where(F.col("place").between(first, last)).orderBy("place").select("lang", "term").toArrow()
        built = Transducer(list(zip(*known.to_pydict().values())), first)
        write_table(count_terms(docs, built), f"{folder}/counts/block={i}")
    counts = docs.sparkSession.read.schema("lang string, source string, place long, n long").parquet(
        *[f"{folder}/counts/block={i}" for i in range(len(blocks))])

    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.min("place").alias("first"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = write_and_read(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .fillna(0, ["total", "terms", "first"]), f"{folder}/groups")
    overall = groups.groupBy("lang").agg(F.sum("total").alias("all"))
    usual = (counts.groupBy("lang", "place").agg(F.sum("n").alias("n")).join(overall, "lang").join(sizes, "lang")
             .select("place", _share("n", "all", "terms").alias("usual")))
    shares = write_and_read(
        counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms")).join(usual, "place")
        .select("lang", "source", "place", "share", "usual"), f"{folder}/shares")

    above = shares.where("share > usual").select("lang", "source", "place", (F.col("share") - F.col("usual")).alias("value"))
    top = _ranked(above, "place").where(F.col("rank") <= most_terms)
    marked = top.join(vocabulary.select("place", F.col("term").cast("string").alias("item")), "place")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return source_pairs(groups, shares).withColumn("part", F.lit("pair")).select(*columns).unionByName(
        marked.withColumn("part", F.lit("term")).select(*columns))
