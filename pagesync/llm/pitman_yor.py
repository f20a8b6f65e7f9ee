"""A hierarchical Pitman-Yor language model, trained and scored where the contexts are.

The model is a Chinese restaurant franchise of two levels. Each context, the word before, has
a restaurant of its own, whose customers are the words seen after it. Its tables are the
customers of one parent restaurant that all contexts share, whose tables in turn draw from a
uniform base.

A dish is a word in a context. Documents are worked through in blocks, which send each of
their dishes once, with its number of training occurrences, to the partition of the dish's
context. There the restaurants are whole, and their seating is sampled by Gibbs sweeps. What
the parent knows of a word lies in the word's partition: restaurants tell it their tables of
the word and get the word's probability back. In the end every block gets one value for each
dish that it sent, and sums them up by document. So what travels grows with the text, and not
with the number of partitions, and a dish costs a block the same however often it occurs.

A few words make up a good part of any text, and the restaurants after them are too large for
one partition. They are split by dish. There are at most some for each partition, so that
their customers and tables can be summed up in the driver.
"""

from __future__ import annotations

import pickle
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.llm.texts import LOWER_WORDS, find_words, mix, slices

# Text in a block of documents, and text per partition of restaurants. Both are held in memory.
BLOCK_BYTES = 16 << 20
PARTITION_BYTES = 24 << 20
ROUNDS = 2  # how often restaurants tell the parent their tables; before the first, one for each dish
SWEEPS, BURN_IN = 4, 2
STRENGTH = 1.0
# Up to so many customers of a dish, the number of their tables is drawn from its exact
# conditional distribution; the tables that later customers open are a Poisson number.
EXACT_CUSTOMERS = 48

_END, _START = mix(np.array([0x656E64, 0x737461], np.uint64))  # the token that ends a text; the context of its first


class Model(NamedTuple):
    """What all partitions share: training tokens and types, discounts of contexts and parent,
    the parent's customers and tables, and customers and tables of the split restaurants."""
    tokens: int
    types: int
    discount: float
    parent_discount: float
    parent_customers: float
    parent_tables: float
    split_customers: np.ndarray
    split_tables: np.ndarray


# ---------------------------------------------------------------- blocks of documents


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts, the ends included, and their number per text."""
    words = find_words(data, offsets, LOWER_WORDS)
    count = np.diff(words.first) + 1
    tokens = np.full(count.sum(), _END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.text_index()] = words.hashes  # one end after each earlier text
    return tokens, count


def _places(hashes: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of `hashes` are in the ascending `among`, and where there."""
    if not len(among):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(among, hashes), len(among) - 1)
    here = np.flatnonzero(among[at] == hashes)
    return here, at[here]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and which of them each value is. Like `np.unique`, in half its memory."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    values = values[new]
    rank = np.cumsum(new, dtype=np.int32)
    rank -= 1
    which = np.empty_like(rank)
    which[order] = rank
    return values, which


def _owner(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """Partition of each hash; partitions hold consecutive ranges of hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)


def _dish_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(words + mix(contexts) * np.uint64(0xD6E8FEB86659FD93))


def _small(counts: np.ndarray) -> np.ndarray:
    """The same counts in the narrowest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _encode(content: tuple) -> bytes:
    """A message's content, compressed. Of the numbers in an array first all low bytes are written,
    then all higher ones, which are mostly alike."""
    parts = [(x.dtype.str, np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes())
             if isinstance(x, np.ndarray) else (None, x) for x in content]
    return zstandard.compress(pickle.dumps(parts, 5), 1)


def _decode(message: bytes) -> tuple:
    return tuple(x if kind is None else np.frombuffer(
        np.frombuffer(x, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.tobytes(), kind)
        for kind, x in pickle.loads(zstandard.decompress(message)))


def find_frequent(texts: DataFrame, partitions: int) -> np.ndarray:
    """Ascending hashes of all words with at least 1 in `partitions` of all tokens, and of none
    with less than half of that, so of at most 2 * `partitions`.

    Each slice of texts only counts those that have half that share in it: what is left out of
    a count is then less than half of that share of all tokens."""
    def step(batches):
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                tokens, _ = _tokens(data, offsets)
                words, count = np.unique(tokens, return_counts=True)
                often = count * 2 * partitions >= len(tokens)
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([None, *words[often].view(np.int64).tolist()], pa.int64()),
                    "times": pa.array([len(tokens), *count[often].tolist()], pa.int64())})

    counted = (texts.select("text").mapInArrow(step, "word long, times long")
               .groupBy("word").agg(F.sum("times").alias("times"))
               .orderBy(F.desc("times")).limit(2 * partitions + 1).collect())
    total = max((r.times for r in counted), default=0)
    return np.sort(np.array([r.word for r in counted if r.word is not None and r.times * 2 * partitions >= total],
                            np.int64).view(np.uint64))


def _messages(texts: DataFrame, partitions: int, frequent: np.ndarray) -> RDD:
    """What blocks of documents send, by partition: their dishes to the partitions of the
    contexts, and what is needed to sum up the answers to a partition of the block's own."""
    def step(batches):
        task, serial, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            ids, train = batch.column(0), batch.column(2)
            for row, end, data, offsets in slices(batch.column(1)):
                if held and (size + len(data) > BLOCK_BYTES or sum(len(h[0]) for h in held) + end - row > 1 << 16):
                    yield _block_messages(held, (task, serial), partitions, frequent)
                    serial, held, size = serial + 1, [], 0
                    pa.default_memory_pool().release_unused()
                held.append((ids.slice(row, end - row), train.slice(row, end - row), *_tokens(data, offsets)))
                size += len(data)
        if held:
            yield _block_messages(held, (task, serial), partitions, frequent)
        del held
        pa.default_memory_pool().release_unused()  # this process stays, idle, beside those that seat customers

    sent = texts.select("row", "text", "train").mapInArrow(step, "part int, kind string, message binary")
    return sent.rdd.map(lambda r: (r.part, (r.kind, bytes(r.message)))).partitionBy(partitions)


def _block_messages(held, block, partitions, frequent) -> pa.RecordBatch:
    ids, train, tokens, count = zip(*held)
    train, count = np.concatenate([t.to_numpy(zero_copy_only=False) for t in train]), np.concatenate(count)
    words, word = _distinct(np.concatenate(tokens))
    key = np.roll(word, 1).astype(np.int64)  # the context
    key[np.cumsum(count) - count] = len(words)
    hashes = np.append(words, _START)
    key *= len(hashes)
    key += word
    del word
    order = np.argsort(key, kind="stable")
    key = key[order]
    text = np.repeat(np.arange(len(count), dtype=np.int32), count)[order]
    del order
    opens = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    times = np.diff(opens, append=len(key))
    key = key[opens]
    contexts, words = hashes[key // len(hashes)], hashes[key % len(hashes)]
    customers = np.add.reduceat(train[text], opens, dtype=np.int64)

    part = _owner(contexts, partitions)
    split, _ = _places(contexts, frequent)
    part[split] = _owner(_dish_hashes(contexts[split], words[split]), partitions)
    order = np.argsort(part, kind="stable")
    contexts, words, customers, opens, times = (x[order] for x in (contexts, words, customers, opens, times))
    at = np.repeat(opens - np.cumsum(times) + times, times)
    at += np.arange(len(text), dtype=np.int32)
    text = text[at]
    del at
    bounds = np.searchsorted(part[order], np.arange(partitions + 1))
    home = (block[0] + block[1]) % partitions
    to, messages = [home], [(block, [i for x in ids for i in x.to_pylist()], train, count,
                            text.astype(np.uint16), _small(times))]
    for p, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            new = np.diff(contexts[a:b], prepend=~contexts[a]) != 0
            to.append(p)
            messages.append((block, home, contexts[a:b][new], np.packbits(new), words[a:b], _small(customers[a:b])))
    return pa.RecordBatch.from_pydict({
        "part": pa.array(to, pa.int32()), "kind": pa.array(["block"] + ["dishes"] * (len(to) - 1)),
        "message": pa.array([_encode(m) for m in messages], pa.binary())})


def _message(to: int, kind: str, *content) -> tuple[int, tuple[str, bytes]]:
    return int(to), (kind, _encode(content))


def _received(messages) -> dict[str, list[tuple]]:
    """The messages to a partition by kind, in an order that does not depend on the shuffle."""
    found = {"block": [], "dishes": [], "tables": [], "figures": [], "chances": [], "scores": []}
    for _, (kind, content) in messages:
        found[kind].append(_decode(content))
    return {kind: sorted(content, key=lambda m: m[0]) for kind, content in found.items()}


# ---------------------------------------------------------------- seating


@lru_cache(maxsize=4)
def _log_seatings(discount: float) -> np.ndarray:
    """Logarithm of the weight of all ways to seat c customers at t tables (generalised
    Stirling numbers), for c and t up to EXACT_CUSTOMERS."""
    out = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    out[0, 0] = 0.0
    tables = np.arange(EXACT_CUSTOMERS + 1)
    for c in range(EXACT_CUSTOMERS):
        stay = out[c] + np.log(np.maximum(c - discount * tables, 1e-300))
        out[c + 1] = np.where(tables <= c, stay, -np.inf)
        out[c + 1, 1:] = np.logaddexp(out[c + 1, 1:], out[c, :-1])
    return out


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float,
                random: np.random.Generator) -> np.ndarray:
    """Sample how many tables the customers of each dish occupy, given the weight at which a
    customer of it opens a new one."""
    seatings = _log_seatings(discount)
    tables = np.minimum(customers, 1)
    seated = np.minimum(customers, EXACT_CUSTOMERS)
    order = np.argsort(seated, kind="stable")
    bounds = np.searchsorted(seated[order], np.arange(2, EXACT_CUSTOMERS + 2))
    log_weight = np.log(weight)
    for c, (a, b) in enumerate(zip(bounds, bounds[1:]), 2):
        at = order[a:b]
        if len(at):
            chances = seatings[c, 1:c + 1] + log_weight[at, None] * np.arange(1, c + 1)
            chances = np.cumsum(np.exp(chances - chances.max(axis=1, keepdims=True)), axis=1)
            tables[at] = 1 + (chances < random.random((len(at), 1)) * chances[:, -1:]).sum(axis=1)
    many = np.flatnonzero(customers > EXACT_CUSTOMERS)
    later = weight[many] * np.log((customers[many] + weight[many]) / (EXACT_CUSTOMERS + weight[many]))
    tables[many] = np.minimum(tables[many] + random.poisson(later), customers[many])
    return tables


def _contexts(dishes: tuple) -> np.ndarray:
    """Context of each dish in a message."""
    return dishes[2][np.cumsum(np.unpackbits(dishes[3], count=len(dishes[4])), dtype=np.int64) - 1]


class Restaurants:
    """The restaurants in one partition: their dishes, with context, word and customers (training
    occurrences) of each, and the blocks that sent them.

    The list of messages is used up, so that they do not take memory beside what is made of them."""

    def __init__(self, messages: list[tuple], frequent: np.ndarray):
        self.blocks = [m[:2] for m in messages]
        self.bounds = np.cumsum([0, *(len(m[4]) for m in messages)])
        hashes = np.empty(self.bounds[-1], np.uint64)
        for m, a, b in zip(messages, self.bounds, self.bounds[1:]):
            hashes[a:b] = _dish_hashes(_contexts(m), m[4])
        hashes, self.dish = _distinct(hashes)
        contexts, words, self.customers = hashes, np.empty_like(hashes), np.zeros(len(hashes), np.int64)
        for a, b in zip(self.bounds, self.bounds[1:]):
            m = messages.pop(0)
            at = self.dish[a:b]  # no dish is twice in a message
            contexts[at], words[at] = _contexts(m), m[4]
            self.customers[at] += m[5]
        names, self.context = _distinct(contexts)
        self.words, self.word = _distinct(words)
        self.split, self.split_at = _places(names, frequent)
        self.room = np.bincount(self.context, self.customers, len(names))

    def tables(self, per_dish: np.ndarray) -> np.ndarray:
        """Tables in each restaurant."""
        return np.bincount(self.context, per_dish, len(self.room))

    def seat(self, chance: np.ndarray, model: Model, seed: int):
        """Gibbs sweeps over all dishes, given the parent's probability of each word. Yields, after
        each, the tables per dish and the weight at which a customer of it opens a new one. Split
        restaurants keep their number of tables of the round before."""
        random, per_dish = np.random.default_rng(seed), np.minimum(self.customers, 1)
        for sweep in range(SWEEPS + 1):
            tables = self.tables(per_dish)
            tables[self.split] = model.split_tables[self.split_at]
            weight = (STRENGTH + model.discount * tables[self.context]) * chance[self.word]
            if sweep:
                yield per_dish, weight
            if sweep < SWEEPS:
                per_dish = draw_tables(self.customers, weight, model.discount, random)

    def score(self, chance: np.ndarray, model: Model, seed: int) -> np.ndarray:
        """Probability of each dish's word in its context, averaged over the sweeps after burn-in."""
        room = self.room.copy()
        room[self.split] = model.split_customers[self.split_at]
        found = np.zeros(len(self.customers))
        for sweep, (per_dish, weight) in enumerate(self.seat(chance, model, seed)):
            if sweep >= BURN_IN:
                found += self.customers - model.discount * per_dish + weight
        return found / (SWEEPS - BURN_IN) / (STRENGTH + room[self.context])


def _chances(messages: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The parent's answers: probability and training occurrences of each word in a partition."""
    none = np.zeros(0)
    return tuple(np.concatenate([none, *(m[i] for m in messages)]) for i in (1, 2))


def _tell_tables(messages: RDD, frequent: np.ndarray, model: Model | None) -> RDD:
    """Restaurants tell the parent their tables of each word: those sampled under `model`, or
    one for each dish where there is none yet."""
    partitions = messages.getNumPartitions()

    def step(part, sent):
        sent = _received(sent)
        here = Restaurants(sent["dishes"], frequent)
        per_dish = np.minimum(here.customers, 1)
        if model:
            for per_dish, _ in here.seat(_chances(sent["chances"])[0], model, part):
                pass
        split = np.zeros((2, len(frequent)), np.int64)
        split[:, here.split_at] = here.room[here.split], here.tables(per_dish)[here.split]
        once_and_twice = [(here.customers == 1).sum(), (here.customers == 2).sum()]
        yield _message(part, "figures", part, np.concatenate([once_and_twice, split.ravel()]))
        tables = np.bincount(here.word, per_dish, len(here.words)).astype(np.int64)
        times = np.bincount(here.word, here.customers, len(here.words)).astype(np.int64)
        bounds = np.searchsorted(_owner(here.words, partitions), np.arange(partitions + 1))
        for to, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a < b:
                yield _message(to, "tables", part, here.words[a:b], _small(tables[a:b]), _small(times[a:b]))

    return messages.mapPartitionsWithIndex(step).partitionBy(partitions)


class Parent:
    """The parent's customers (tables of all contexts) and training occurrences of the words in
    one partition, and who asked for them."""

    def __init__(self, messages: list[tuple]):
        self.asked = [m[0] for m in messages]
        self.bounds = np.cumsum([0, *(len(m[1]) for m in messages)])
        none = np.zeros(0, np.uint64)
        words, self.word = _distinct(np.concatenate([none, *(m[1] for m in messages)]))
        self.customers, self.times = (
            np.bincount(self.word, np.concatenate([none, *(m[i] for m in messages)]), len(words)).astype(np.int64)
            for i in (2, 3))

    def seat(self, model: Model, seed: int) -> np.ndarray:
        """Sample the tables of each word, from one table for each type."""
        weight = (STRENGTH + model.parent_discount * model.types) / (model.types + 1)
        return draw_tables(self.customers, np.full(len(self.customers), weight), model.parent_discount,
                           np.random.default_rng(seed))


def _discount(ones: int, twos: int) -> float:
    return min(max(ones / (ones + 2 * twos), 0.1), 0.9) if ones else 0.5


def _learn(told: RDD) -> Model:
    """Sum up what all partitions share. Only single figures, and those of split restaurants,
    reach the driver."""
    def count(sent):
        sent = _received(sent)
        here = Parent(sent["tables"])
        figures = [here.times.sum(), (here.times > 0).sum(), here.customers.sum(),
                   (here.customers == 1).sum(), (here.customers == 2).sum()]
        (_, restaurants), = sent["figures"]
        yield np.concatenate([figures, restaurants])

    tokens, types, customers, *ones_and_twos = (sums := told.mapPartitions(count).treeReduce(np.add))[:7].tolist()
    split = sums[7:].reshape(2, -1)
    model = Model(tokens, types, _discount(*ones_and_twos[2:]), _discount(*ones_and_twos[:2]), customers, types, *split)
    tables = told.mapPartitionsWithIndex(
        lambda part, sent: [int(Parent(_received(sent)["tables"]).seat(model, part).sum())]).sum()
    return model._replace(parent_tables=tables)


def _answer(told: RDD, model: Model) -> RDD:
    """The parent tells restaurants the probability of their words, and how often they occur."""
    def step(part, sent):
        here = Parent(_received(sent)["tables"])
        new = (STRENGTH + model.parent_discount * model.parent_tables) / (model.types + 1)
        chance = ((here.customers - model.parent_discount * here.seat(model, part) + new)
                  / (STRENGTH + model.parent_customers)).astype(np.float32)
        for to, a, b in zip(here.asked, here.bounds, here.bounds[1:]):
            yield _message(to, "chances", part, chance[here.word[a:b]], _small(here.times[here.word[a:b]]))

    return told.mapPartitionsWithIndex(step).partitionBy(told.getNumPartitions())


def _scores(messages: RDD, frequent: np.ndarray, model: Model) -> RDD:
    """Answer each block: probability of its dishes, and how often their words occur."""
    def step(part, sent):
        sent = _received(sent)
        here = Restaurants(sent["dishes"], frequent)
        chance, times = _chances(sent["chances"])
        score = here.score(chance, model, part).astype(np.float32)
        times = times.astype(np.int64)[here.word]
        for (block, home), a, b in zip(here.blocks, here.bounds, here.bounds[1:]):
            yield _message(home, "scores", (block, part), score[here.dish[a:b]], _small(times[here.dish[a:b]]))

    return messages.mapPartitionsWithIndex(step).partitionBy(messages.getNumPartitions())


def _by_document(messages: RDD, model: Model) -> RDD:
    """Sum up the answers to each block by document."""
    def step(sent):
        sent = _received(sent)
        answers = {}
        for (block, _), score, times in sent["scores"]:
            answers.setdefault(block, []).append((score, times))
        for block, ids, train, count, text, repeats in sent["block"]:
            score, times = (np.concatenate(x).astype(float) for x in zip(*answers.pop(block)))
            known, base, score = (np.bincount(text, np.repeat(x, repeats), len(count))
                                  for x in (times > 0, np.log10(times + 1), np.log10(score)))
            base -= count * np.log10(model.tokens + model.types + 1.0)
            yield from zip(ids, (~train).tolist(), count.tolist(), known.astype(int).tolist(),
                           [model.tokens] * len(ids), base.tolist(), score.tolist())

    return messages.mapPartitions(step)


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents where `train` holds, and score all of them.

    Tokens are words between ASCII white space, with A-Z in lower case, and one end per text.
    Per document: `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (all of them), `base_score` (log10 probability under add-one word frequencies) and
    `score` (the model's, its predictions averaged over the sweeps after burn-in). A word
    never seen counts as one type more, in both.

    Null texts are empty ones: an end alone. Repeated rows are scored alike. With no training
    rows all words are unseen; an empty table gives an empty result; other columns are not
    read, whatever their names. The table must be stored, so that reading it again gives its
    rows in the same order.
    """
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = size // PARTITION_BYTES + 1
    frequent = find_frequent(texts, partitions)
    sent = _messages(texts, partitions, frequent)
    heard, model = sent, None
    for _ in range(ROUNDS):
        told = _tell_tables(heard, frequent, model)
        model = _learn(told)
        heard = sent.union(_answer(told, model))
    scored = _by_document(sent.union(_scores(heard, frequent, model)), model)
    return docs.sparkSession.createDataFrame(scored, T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("held_out", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()),
        T.StructField("score", T.DoubleType())]), verifySchema=False)
