"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every training text, per language, in a fixed number of
hash bins; the resulting matrix of log-probabilities (bins x languages) has a fixed size and
goes to all executors. A text's score in a language is the sum of its n-grams' entries.

Of the languages it knows, the model is nearly always sure of one, even for a text in none of
them. Such a text shows in its fit: the mean log-probability of its n-grams lies far below that
of the texts the language was learned from.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.llm.texts import annotate, keep_where, per_text, slices

BINS = 1 << 15
SIZES = (2, 3)
UNKNOWN = "und"
# How far below the mean fit of its language a text may lie, in standard deviations of the
# training texts' fits, and the least deviation assumed, for languages with few texts.
MAX_DEVIATIONS = 20
LEAST_DEVIATION = 0.15

FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: the lower-case letter it stands for, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def _ngrams(data: np.ndarray, offsets: np.ndarray):
    """Hash bins of all n-grams of some texts, and the letters per text. For each size the
    bins have one entry per character; an n-gram that would leave its text has bin BINS."""
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = _letters()[points].astype(np.uint64)
    left = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(chars))
    bins = []
    for size in SIZES:
        key = np.zeros(len(chars), np.uint64)
        for i in range(size):
            key[:len(chars) - i] += chars[i:] * np.uint64(0x9E3779B97F4A7C15 * (2 * i + 1) ** 5 % 2**64)
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 15)
        bins.append(np.where(left >= size, key.astype(np.int64), BINS))
    return bins, begins, per_text(chars != 32, begins)


class LanguageModel:
    """Languages in sorted order, their log-probabilities per bin, and their log-priors."""

    def __init__(self, langs: list[str], counts: np.ndarray, texts: np.ndarray):
        self.langs = langs
        smooth = counts + 0.5
        self.weights = np.zeros((len(langs), BINS + 1))
        self.weights[:, :BINS] = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        self.priors = np.log(texts / texts.sum()) if len(langs) else np.zeros(0)

    def judge(self, column: pa.Array) -> dict[str, list]:
        """Best language and its posterior probability per text, and `fit`, the mean
        log-probability of the text's n-grams in it; the first in sorted order wins a tie."""
        langs, scores, fits = [], [], []
        for _, _, data, offsets in slices(column):
            bins, begins, letters = _ngrams(data, offsets)
            if not self.langs:
                langs += [UNKNOWN] * len(letters)
                scores += [0.0] * len(letters)
                fits += [0.0] * len(letters)
                continue
            logs = np.stack([prior + sum(per_text(row[b], begins) for b in bins)
                             for row, prior in zip(self.weights, self.priors)])
            best = logs.argmax(axis=0)
            sure = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
            langs += [self.langs[i] if n else UNKNOWN for i, n in zip(best, letters)]
            scores += np.where(letters > 0, sure, 0.0).tolist()
            grams = sum(per_text(b != BINS, begins) for b in bins)
            fits += ((logs.max(axis=0) - self.priors[best]) / np.maximum(grams, 1)).tolist()
        return {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64()),
                "fit": pa.array(fits, pa.float64())}


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language. Each task sends one count per language
    and bin that it met, so what reaches the driver is bounded by bins x languages (names of
    languages, a small set)."""
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("bin", T.IntegerType()),
                           T.StructField("n", T.LongType())])

    def step(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for row, end, data, offsets in slices(batch.column(0)):
                bins, begins, _ = _ngrams(data, offsets)
                here = sorted(set(names[row:end]))
                code = {name: i for i, name in enumerate(here)}
                place = np.repeat([code[x] for x in names[row:end]], np.diff(begins)) * (BINS + 1)
                found = sum(np.bincount(place + b, minlength=len(here) * (BINS + 1)) for b in bins)
                for name, counts in zip(here, found.reshape(len(here), BINS + 1)):
                    counts[BINS] = names[row:end].count(name)  # the spare bin counts texts
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at)), pa.array(at, pa.int32()), pa.array(counts[at])],
                ["lang", "bin", "n"])

    rows = (labelled.select(F.col(text_col), F.col(lang_col).cast("string"))
            .where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .mapInArrow(step, schema).groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow())
    names = rows.column("lang").to_pylist()
    langs = sorted(set(names))
    code = {name: i for i, name in enumerate(langs)}
    counts = np.zeros((len(langs), BINS + 1))
    if langs:
        counts[[code[x] for x in names], rows.column("bin").to_numpy()] = rows.column("n").to_numpy()
    return LanguageModel(langs, counts[:, :BINS], counts[:, BINS])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Per document its language (`lang_pred`) and how sure the model is (`score`, 0 to 1).

    A null text, or one without any letter, is `und` with score 0, as is every text if the
    model saw no training rows. Repeated rows are judged alike; an empty table gives an
    empty result; columns besides the id and the text are not read, whatever their names.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, id_col, text_col, FIELDS, lambda column: known.value.judge(column))


def least_fits(labelled: DataFrame, model: LanguageModel, text_col: str = "text",
               lang_col: str = "lang") -> dict[str, float]:
    """Per language the least fit of a text in it, from all texts it was learned from that the
    model assigns to it."""
    known = labelled.sparkSession.sparkContext.broadcast(model)

    def step(batches):
        for batch in batches:
            found = known.value.judge(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), found["lang_pred"], found["fit"]], ["lang", "lang_pred", "fit"])

    rows = (labelled.select(F.col(text_col), F.col(lang_col).cast("string"))
            .where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .mapInArrow(step, "lang string, lang_pred string, fit double").where("lang = lang_pred")
            .groupBy("lang").agg(F.avg("fit").alias("mean"), F.stddev_pop("fit").alias("deviation")).collect())
    return {r.lang: r["mean"] - MAX_DEVIATIONS * max(r.deviation, LEAST_DEVIATION) for r in rows}


def keep_identified(docs: DataFrame, model: LanguageModel, least_fit: dict[str, float],
                    text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose language the model can tell and whose text
    fits it as `least_fits` asks."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def judge(column):
        found = known.value.judge(column)
        score, fit = (found[name].to_numpy(zero_copy_only=False) for name in ("score", "fit"))
        langs = found["lang_pred"].to_pylist()
        least = np.array([least_fit.get(x, -np.inf) for x in langs], float)
        return (score >= least_score) & (fit >= least) & np.array([x != UNKNOWN for x in langs], bool)

    return keep_where(docs, text_col, judge)
