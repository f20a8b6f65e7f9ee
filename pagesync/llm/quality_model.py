"""Quality classifier: logistic regression over hashed word n-grams, trained on labelled documents.

A text is a sparse vector: how often each n-gram of one or two words occurs, hashed into a fixed
number of bins and scaled to length one. Training follows the regularised leader (FTRL-proximal):
after every example each weight is set anew from the sums of its gradients so far, with steps that
shrink for n-grams seen often. A score is the dot product of weights and text, as a probability.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.llm.texts import annotate

BINS = 1 << 18
BIAS = BINS  # one more weight, which every text has
# Words, and runs of punctuation, of a UTF-8 text with A-Z in lower case.
WORDS = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
SPACE = re.compile(rb"\s")
# A long text is read in pieces of about this many bytes.
PIECE_BYTES = 1 << 20

# Learning rate, its damping, and the penalties on a weight's size and on its square.
RATE, DAMPING, LASSO, RIDGE = 3.0, 1.0, 1e-3, 1e-3


def _bins(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)


def text_vector(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Bins of a text's n-grams and their values. A word that follows itself makes the same n-gram
    whatever the word, so that the model can tell repetition as such."""
    text = (text or b"").lower()
    bins, counts, last, at = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), 0
    while at < len(text):
        cut = SPACE.search(text, at + PIECE_BYTES) if len(text) - at > PIECE_BYTES else None
        end = cut.end() if cut else len(text)
        words = WORDS.findall(text[at:end])
        one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        row = np.concatenate([last, one])
        two = np.where(row[1:] == row[:-1], np.uint64(1), row[:-1] * np.uint64(0x9E3779B1) + row[1:] + np.uint64(1 << 40))
        bins, place = np.unique(np.concatenate([bins, _bins(one), _bins(two)]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, np.ones(len(one) + len(two), np.int64)])).astype(np.int64)
        last, at = row[-1:], end
    size = np.sqrt((counts.astype(float) ** 2).sum()) or 1.0
    return np.append(bins, BIAS), np.append(counts / size, 1.0)


def _probability(weights: np.ndarray, values: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))))


class Leader:
    """Running sums of FTRL-proximal training."""

    def __init__(self):
        self.pull, self.squares = np.zeros(BINS + 1), np.zeros(BINS + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.pull[at]
        strength = (DAMPING + np.sqrt(self.squares[at])) / RATE + RIDGE
        return np.where(np.abs(pull) > LASSO, (np.sign(pull) * LASSO - pull) / strength, 0.0)

    def learn(self, bins: np.ndarray, values: np.ndarray, label: int) -> None:
        now = self.weights(bins)
        gradient = (_probability(now, values) - label) * values
        grown = self.squares[bins] + gradient ** 2
        self.pull[bins] += gradient - (np.sqrt(grown) - np.sqrt(self.squares[bins])) / RATE * now
        self.squares[bins] = grown


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          most_examples: int = 20_000) -> np.ndarray:
    """Weights learned from labels 0 and 1 (`labels` has the document's id and the label; nulls in
    either are left out).

    Learning is sequential, so it takes a bounded sample: at most `most_examples` labelled ids, by a
    hash of the id. One task reads their vectors once, in the order of another hash, and holds one
    batch of them at a time. Without examples all weights are 0."""
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(most_examples))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")

    def vectors(batches):
        for batch in batches:
            found = [text_vector(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([b for b, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))], ["id", "label", "bins", "values"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("label", T.IntegerType()),
                           T.StructField("bins", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))])
    ordered = texts.mapInArrow(vectors, schema).repartition(1).sortWithinPartitions(F.hash("id"), "id", "label")

    def learn(batches):
        leader = Leader()
        for batch in batches:
            label, bins, values = (batch.column(c) for c in ("label", "bins", "values"))
            for i in range(len(batch)):
                leader.learn(bins[i].values.to_numpy(), values[i].values.to_numpy(), label[i].as_py())
        weights = leader.weights()
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["bin", "weight"])

    learned = ordered.mapInArrow(learn, "bin long, weight double").toArrow()
    weights = np.zeros(BINS + 1)
    weights[learned.column("bin").to_numpy()] = learned.column("weight").to_numpy()
    return weights


def score_texts(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the probability of label 1 (`score`). Null and empty texts get that of a text
    without words; repeated rows score alike; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(column):
        texts = (text_vector(t.as_py()) for t in column.cast(pa.binary()))
        return {"score": np.array([_probability(shared.value[bins], values) for bins, values in texts], float)}

    return annotate(docs, id_col, text_col, [T.StructField("score", T.DoubleType())], judge)
