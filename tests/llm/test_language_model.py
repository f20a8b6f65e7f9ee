"""The language model against a plain sampler that seats one customer at a time."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagesync.llm import pitman_yor

VOCABULARY = "ash birch cedar elm fir hazel larch maple oak pine rowan willow".split()


def sentences(n: int) -> list[str]:
    """Texts in which each word prefers some followers."""
    pick = random.Random(1)
    out = []
    for _ in range(n):
        at, words = pick.randrange(12), []
        for _ in range(pick.randrange(3, 15)):
            words.append(VOCABULARY[at])
            at = (at * 5 + min(int(pick.expovariate(0.7)), 11)) % 12
        out.append(" ".join(words))
    return out


def pairs(text: str) -> list[tuple]:
    words = [0, *text.split(), 1]
    return list(zip(words, words[1:]))


def plain_scores(train: list[str], texts: list[str], discount: float, strength: float, sweeps: int) -> list[float]:
    """Log10 probability of each text, with probabilities averaged over the second half of the sweeps."""
    pick = random.Random(2)
    types = len({w for t in train for _, w in pairs(t)})
    rooms, parent = defaultdict(lambda: defaultdict(list)), defaultdict(list)

    def chance(room, word, base):
        tables, customers = sum(map(len, room.values())), sum(map(sum, room.values()))
        own = sum(room[word]) - discount * len(room[word]) if word in room else 0
        return (own + (strength + discount * tables) * base) / (strength + customers)

    def word_chance(word):
        return chance(parent, word, 1 / (types + 1))

    def sit(room, word, base):
        tables = room[word]
        new = (strength + discount * sum(map(len, room.values()))) * base
        at = pick.choices(range(len(tables) + 1), [n - discount for n in tables] + [new])[0]
        if at == len(tables):
            tables.append(0)
        tables[at] += 1
        return tables[at] == 1

    def leave(room, word):
        tables = room[word]
        at = pick.choices(range(len(tables)), tables)[0]
        tables[at] -= 1
        if not tables[at]:
            del tables[at]
            return True

    customers = [p for t in train for p in pairs(t)]
    asked = {p for t in texts for p in pairs(t)}
    found = Counter()
    for sweep in range(sweeps):
        for context, word in customers:
            if sweep and leave(rooms[context], word):
                leave(parent, word)
            if sit(rooms[context], word, word_chance(word)):
                sit(parent, word, 1 / (types + 1))
        if sweep >= sweeps // 2:
            for context, word in asked:
                found[context, word] += chance(rooms[context], word, word_chance(word))
    return [sum(math.log10(found[p] / (sweeps - sweeps // 2)) for p in pairs(t)) for t in texts]


@pytest.mark.parametrize("partition_bytes", [1 << 20, 2000])
def test_scores_are_those_of_a_plain_sampler(table, monkeypatch, partition_bytes):
    monkeypatch.setattr(pitman_yor, "PARTITION_BYTES", partition_bytes)
    monkeypatch.setattr(pitman_yor, "_discount", lambda ones, twos: 0.5)
    texts = sentences(200)
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in pitman_yor.score_documents(docs, F.col("doc_id") % 4 != 0).collect()}
    want = plain_scores([t for i, t in enumerate(texts) if i % 4], texts, 0.5, pitman_yor.STRENGTH, 40)
    assert sum(got.values()) == pytest.approx(sum(want), rel=0.01)
    for i, score in enumerate(want):
        assert got[i] == pytest.approx(score, rel=0.08)


def test_restaurants_after_frequent_words_are_split(table):
    texts = ["so " + " so ".join(f"w{i}x{j}" for j in range(60)) for i in range(60)]
    docs = table([(i, t, True) for i, t in enumerate(texts)], "row long, text string, train boolean")
    frequent = pitman_yor.find_frequent(docs, 8)
    assert 0 < len(frequent) <= 16
    sizes = pitman_yor._messages(docs, 8, frequent).map(
        lambda m: (m[0], len(m[1][1]) if m[1][0] == "dishes" else 0)).reduceByKey(int.__add__).values().collect()
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


def test_restaurants_take_little_memory_beside_the_messages():
    pick, none = np.random.default_rng(1), np.zeros(0, np.uint64)
    contexts = pick.integers(0, 1 << 63, 4000, np.uint64)
    words = pick.integers(0, 1 << 63, 50, np.uint64)
    new = np.packbits(np.arange(200_000) % 50 == 0)
    tracemalloc.start()
    messages = [((0, i), 0, contexts.copy(), new.copy(), np.tile(words, 4000), np.full(200_000, i, np.uint8))
                for i in range(10)]
    sent = tracemalloc.get_traced_memory()[0]
    tracemalloc.reset_peak()
    here = pitman_yor.Restaurants(messages, none)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(here.customers) == 200_000 and set(here.customers) == {45}
    assert peak - sent < 32 * 2_000_000  # bytes for each dish sent
