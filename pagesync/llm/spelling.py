"""Spelling variants: group the words of a corpus that are one letter away from a more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the other. One letter
can spoil only one half of a word, so its near words hold the other half unchanged, at the same end.
Words are therefore dealt out by the halves that a near word of theirs may have. Within such a share,
an FM-index over all its words finds the unchanged half as an interval of sorted suffixes, and
extends that interval letter by letter across the other half, allowing one error. One index reads
words forwards and extends to the left; one reads them backwards, which extends to the right.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.session import run_dir
from pagesync.sources.tables import write_and_read

# Letters of words, all within Latin-1, so that one byte holds one letter.
LETTERS = re.compile("[a-zÀ-ÿ]+")
# A task counts words until it holds this many different ones, then hands the counts on.
COUNTED_AT_ONCE = 500_000
# About how many letters one index covers, and how many words are looked up at a time.
INDEX_LETTERS = 200_000
ASKED_AT_ONCE = 4_000


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """word, n: the runs of letters in all texts, A-Z in lower case, that are long and frequent
    enough. A null text has no words."""
    def step(batches):
        counts = Counter()

        def flush():
            found = pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                low = (text.as_py() or b"").lower().decode("utf-8", "replace")
                counts.update(w for w in LETTERS.findall(low) if len(w) >= least_length)
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return (docs.select(F.col(text_col)).mapInArrow(step, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class WordIndex:
    """FM-index over words given as Latin-1 bytes, searched from their ends to their starts."""

    def __init__(self, words: list[bytes]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"\0".join([*words, b""]), np.uint8)  # every word ends with a zero
        self.symbols, codes = np.unique(text, return_inverse=True)
        word_of = np.repeat(np.arange(len(words)), lengths + 1)
        left = np.cumsum(lengths + 1)[word_of] - np.arange(len(text))  # letters up to the word's end, with the zero
        order = self._sort_suffixes(codes, left)
        starts = order == np.concatenate([[0], np.cumsum(lengths + 1)])[word_of[order]]
        before = np.where(starts, 0, codes[order - 1])  # the letter before each suffix
        # Sorted by (letter, suffix), the letters' places are those of the suffixes they begin.
        self.size = len(text) + 1
        self.places = np.sort(before * self.size + np.arange(len(text)))
        self.before = before
        self.begun = word_of[order[starts]]  # words by the rank of their whole text
        self.words = len(words)

    @staticmethod
    def _sort_suffixes(codes, left):
        """Places of the text by the word's rest from there; equal rests stay in text order."""
        n, bits = len(codes), int(codes.max(initial=0)).bit_length() or 1
        reach = 62 // bits
        key = np.zeros(n, np.int64)
        for i in range(reach):
            letter = np.zeros(n, np.int64)
            letter[:max(n - i, 0)] = codes[i:]
            key = (key << bits) | np.where(left > i, letter, 0)
        rank = np.unique(key, return_inverse=True)[1]
        while reach < left.max(initial=0):
            ahead = np.zeros(n, np.int64)
            ahead[:n - reach] = rank[reach:] + 1
            rank = np.unique(rank * (n + 1) + np.where(left > reach, ahead, 0), return_inverse=True)[1]
            reach *= 2
        return np.argsort(rank, kind="stable")

    def extend(self, letters, low, high):
        """Intervals of the suffixes that begin with a letter followed by those of an interval."""
        key = letters * self.size
        return np.searchsorted(self.places, key + low), np.searchsorted(self.places, key + high)

    def letters_before(self, low, high):
        """(state, letter) pairs of all letters before the suffixes of each interval; for wide
        intervals, simply all letters."""
        size = high - low
        alphabet = np.arange(1, len(self.symbols))
        few = np.flatnonzero(size <= len(alphabet))
        state = np.repeat(few, size[few])
        place = np.arange(len(state)) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + low[state]
        pairs = np.unique(state * 256 + self.before[place])
        many = np.flatnonzero(size > len(alphabet))
        state = np.concatenate([pairs // 256, np.repeat(many, len(alphabet))])
        letter = np.concatenate([pairs % 256, np.tile(alphabet, len(many))])
        return state[letter > 0], letter[letter > 0]

    def near(self, asked: list[bytes], kept: np.ndarray):
        """Pairs (asked word, indexed word) that share their last `kept` letters and differ by
        exactly one letter before them."""
        width = max(map(len, asked), default=0) + 1
        known = np.zeros(256, np.int64)
        known[self.symbols] = np.arange(len(self.symbols))
        letters = known[np.frombuffer(b"".join(asked), np.uint8)]
        ends = np.cumsum([len(w) for w in asked])
        rest = np.array([len(w) for w in asked]) - kept  # letters still to match, from the right
        first = ends - rest - kept
        q = np.arange(len(asked))
        low, high = np.zeros(len(q), np.int64), np.full(len(q), self.words)
        for i in range(int(kept.max(initial=0))):
            on = np.flatnonzero(kept > i)
            low[on], high[on] = self.extend(letters[ends[on] - 1 - i], low[on], high[on])
        spoiled = []
        for _ in range(width):
            on = high > low
            q, low, high, left = q[on], low[on], high[on], rest[on]
            if not len(q):
                break
            wanted = np.where(left > 0, letters[np.maximum(first[q] + left - 1, 0)], 0)
            more = left > 0
            spoiled.append((q[more], low[more], high[more], left[more] - 1))  # a letter is missing
            state, letter = self.letters_before(low, high)
            new_low, new_high = self.extend(letter, low[state], high[state])
            spoiled.append((q[state], new_low, new_high, left[state]))  # a letter is added
            other = (left[state] > 0) & (letter != wanted[state])
            spoiled.append((q[state][other], new_low[other], new_high[other], left[state][other] - 1))
            q, low, high, rest = q[more], *self.extend(wanted[more], low[more], high[more]), left[more] - 1
        found = []
        q, low, high, left = (np.concatenate(x) for x in zip(*spoiled)) if spoiled else [np.zeros(0, np.int64)] * 4
        while len(q):
            done = left == 0
            a, b = self.extend(np.zeros(done.sum(), np.int64), low[done], high[done])
            place = np.arange((b - a).sum()) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + np.repeat(a, b - a)
            found.append(np.repeat(q[done], b - a) * self.words + self.begun[place])
            q, low, high, left = q[~done], low[~done], high[~done], left[~done]
            low, high = self.extend(letters[first[q] + left - 1], low, high)
            on = high > low
            q, low, high, left = q[on], low[on], high[on], left[on] - 1
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return pairs // max(self.words, 1), pairs % max(self.words, 1)


def _near_in_share(table: pa.Table) -> pa.Table:
    """Per asked word of a share: how many near words it has there, and the most frequent one."""
    words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
    turned = table.column("backwards").to_numpy()
    kept, n, asks = (table.column(c).to_numpy() for c in ("kept", "n", "asks"))
    count, best = Counter(), {}
    for side in (False, True):
        rows = np.flatnonzero(turned == side)
        texts = [words[i][::-1] if side else words[i] for i in rows]
        entries = np.flatnonzero(table.column("indexed").to_numpy()[rows])
        index = WordIndex([texts[i] for i in entries])
        # Several parts of a frequent half may lie in one share, each with the same questions.
        asked = np.array(list({words[rows[i]]: i for i in np.flatnonzero(asks[rows])}.values()), np.int64)
        for at in range(0, len(asked), ASKED_AT_ONCE):
            part = asked[at:at + ASKED_AT_ONCE]
            for i, j in zip(*index.near([texts[k] for k in part], kept[rows[part]])):
                ask, near = rows[part[i]], rows[entries[j]]
                word, other = words[ask], words[near]
                # A word may lie in a share for several halves, and both directions may find it.
                if kept[ask] != kept[near] or (side and other.endswith(word[len(word) // 2:])):
                    continue
                count[word] += 1
                best[word] = min(best.get(word, (0, b"")), (-n[near], other))
    found = list(count)
    return pa.table({
        "word": pa.array([w.decode("latin-1") for w in found], pa.string()),
        "near": pa.array([count[w] for w in found], pa.int64()),
        "form_n": pa.array([-best[w][0] for w in found], pa.int64()),
        "form": pa.array([best[w][1].decode("latin-1") for w in found], pa.string())})


def _halves(words: DataFrame, least_length: int) -> DataFrame:
    """A row per word, direction and half (`half`, of `kept` letters at the end of the word as
    read in that direction) that a near word could share; `asks` marks the word's own half."""
    size = F.length("word")
    sides = []
    for backwards in (False, True):
        def half(length):
            return (F.floor(length / 2) if backwards else F.ceil(length / 2)).cast("int")
        lengths = F.filter(F.array(size - 1, size, size + 1), lambda m: m >= least_length)
        read = F.reverse("word") if backwards else F.col("word")
        sides.append(words.select("word", "n", F.lit(backwards).alias("backwards"), read.alias("_read"),
                                  half(size).alias("_own"),
                                  F.explode(F.array_distinct(F.transform(lengths, half))).alias("kept")))
    both = sides[0].unionByName(sides[1])
    return both.select("word", "n", "backwards", "kept", (F.col("kept") == F.col("_own")).alias("asks"),
                       F.expr("right(_read, kept)").alias("half"))


def near_words(words: DataFrame, least_length: int = 5) -> DataFrame:
    """Per word with near ones: their number (`near`), and the most frequent of them (`form`, the
    first in code-point order among equals) with its count (`form_n`). `words` is a stored table of
    different words and their counts.

    Words that share one half may be many. Such a half is cut into several shares, each of which
    is asked for all words with that half, so no task holds them all."""
    rows = _halves(words, least_length)
    letters = F.sum(F.length("word") + 1)
    sizes = rows.groupBy("backwards", "half").agg(letters.alias("_letters")).where(F.col("_letters") > INDEX_LETTERS)
    total = rows.agg(letters).first()[0] or 0
    rows = rows.join(sizes, ["backwards", "half"], "left")
    parts = F.coalesce(F.ceil(F.col("_letters") / INDEX_LETTERS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    part = F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own)))
    shares = rows.select("word", "n", "backwards", "kept", "asks", "half", own.alias("_own"), part.alias("_part"))
    shares = shares.select("word", "n", "backwards", "kept", "asks", (F.col("_part") == F.col("_own")).alias("indexed"),
                           F.pmod(F.xxhash64("backwards", "half", "_part"), F.lit(total // INDEX_LETTERS + 1)).alias("share"))
    found = shares.groupBy("share").applyInArrow(_near_in_share, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("near").alias("near"), best.alias("_best")).select(
        "word", "near", F.col("_best.form").alias("form"), (-F.col("_best.n")).alias("form_n"))


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """word, root: where following `form` from word to word ends. Each round doubles how far a
    word looks ahead; as counts at least double from form to form, few rounds are needed."""
    ahead = write_and_read(forms.select("word", F.col("form").alias("root")), f"{folder}/ahead-0")
    rounds, moved = 0, True
    while moved:
        rounds += 1
        beyond = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ahead = write_and_read(ahead.join(beyond, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")),
            f"{folder}/ahead-{rounds}")
        moved = not ahead.where("moved").isEmpty()
        ahead = ahead.drop("moved")
    return ahead


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3,
                      dominance: int = 2) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word that is long and frequent enough.

    `form` is the most frequent near word (the first in code-point order among equals) if it occurs
    at least `dominance` times as often (2 or more), else null; `root` ends the chain of forms, and
    is the word itself without one. Words are runs of the letters a-z and U+00C0 to U+00FF, with A-Z
    in lower case. Null and empty texts add no words, repeated rows count each time, an empty table
    gives an empty result, and other columns are not read. A very long word takes time in proportion
    to its length."""
    folder = run_dir(docs.sparkSession, "spelling")
    words = write_and_read(count_words(docs, text_col, least_length, least_count), f"{folder}/words")
    near = write_and_read(near_words(words, least_length), f"{folder}/near")
    strong = F.col("form_n") >= dominance * F.col("n")
    forms = write_and_read(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("near", F.lit(0)).alias("n_near"),
        F.when(strong, F.col("form")).alias("form"), F.when(strong, F.col("form_n")).alias("form_n")), f"{folder}/forms")
    roots = last_forms(forms.where("form is not null"), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
