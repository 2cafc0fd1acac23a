"""Toxic texts by a chain of linear classifiers.

The categories are predicted one after another.  Each is a logistic regression
on the words and word beginnings of a text and on the probabilities of the
categories before it.  While training, those probabilities are out-of-fold: they
come from models that didn't see the text, as the later texts won't have been
seen either.

The chain is fitted on a bounded sample of labelled texts (``sample`` of them,
chosen by a hash of their ids).  Spark counts the features of the sample and
keeps the most telling ones; the driver receives only which of those each sampled
text has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

SAMPLE, FEATURES, FOLDS = 20_000, 4096, 3
#: A feature has to be in this share of the sampled texts, and in three at least.
MIN_TEXTS_SHARE = 0.0005
BEGINNINGS = (4, 5, 6)
#: Words that a Python worker remembers the features of.
REMEMBERED = 500_000
WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def word_features(word: str) -> list[str]:
    """The word, and its first letters marked with a dash, since endings vary."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class Sparse(NamedTuple):
    """Which features each of ``count`` texts has: pairs of a text's and a feature's number."""

    rows: np.ndarray
    columns: np.ndarray
    count: int

    @staticmethod
    def of(found: Sequence[Sequence[int]]) -> Sparse:
        lengths = [len(f) for f in found]
        return Sparse(np.repeat(np.arange(len(found)), lengths), np.array([c for f in found for c in f], np.int64), len(found))

    def take(self, chosen: np.ndarray) -> Sparse:
        place = np.cumsum(chosen) - 1
        inside = chosen[self.rows]
        return Sparse(place[self.rows[inside]], self.columns[inside], int(chosen.sum()))


class Linear(NamedTuple):
    """A logistic regression: weights of the features, then of the dense columns and the constant."""

    weights: np.ndarray
    dense: np.ndarray

    @staticmethod
    def fit(texts: Sparse, extra: np.ndarray, labels: np.ndarray, features: int, steps: int = 300, decay: float = 1e-3) -> Linear:
        """Full-batch Adam with weight decay on the features."""
        extra = np.column_stack([extra, np.ones(texts.count)])
        values = np.zeros(features + extra.shape[1])
        values[-1] = -3  # a text is clean until the labels say otherwise
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            error = Linear(values[:features], values[features:])._probability(texts, extra) - labels
            slope = np.concatenate([np.bincount(texts.columns, error[texts.rows], features), error @ extra]) / max(1, texts.count)
            slope[:features] += decay * values[:features] / 100
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return Linear(values[:features], values[features:])

    def _probability(self, texts: Sparse, extra: np.ndarray) -> np.ndarray:
        score = np.bincount(texts.rows, self.weights[texts.columns], texts.count) + extra @ self.dense
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    def predict(self, texts: Sparse, extra: np.ndarray) -> np.ndarray:
        return self._probability(texts, np.column_stack([extra, np.ones(texts.count)]))


class Chain(NamedTuple):
    """Fitted classifiers in the order of their categories, and the features they know."""

    features: dict[str, int]
    categories: tuple[str, ...]
    models: tuple[Linear, ...]

    @staticmethod
    def fit(features: dict[str, int], texts: Sparse, labels: dict[str, np.ndarray], folds: int = FOLDS) -> Chain:
        fold = np.arange(texts.count) % folds
        before, models = np.zeros((texts.count, 0)), []
        for values in labels.values():
            models.append(Linear.fit(texts, before, values, len(features)))
            unseen = np.zeros(texts.count)
            for n in range(folds):
                out = fold == n
                part = Linear.fit(texts.take(~out), before[~out], values[~out], len(features))
                unseen[out] = part.predict(texts.take(out), before[out])
            before = np.column_stack([before, unseen])
        return Chain(features, tuple(labels), tuple(models))

    def predict(self, texts: Sparse) -> np.ndarray:
        """The probability of each category for each text."""
        found = np.zeros((texts.count, 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(texts, found)])
        return found


class KnownFeatures(dict):
    """For each word the numbers of its features that the chain knows."""

    def __init__(self, features: dict[str, int]):
        self.features = features

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = tuple(self.features[f] for f in word_features(word) if f in self.features)
        return found

    def of(self, text: str | None) -> list[int]:
        return sorted(set().union(*map(self.__getitem__, words(text))))


def telling_features(sample: DataFrame, limit: int = FEATURES) -> dict[str, int]:
    """The features that speak most for a toxic text, numbered; ``sample`` has text and toxic (0 or 1)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, toxic = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = {f for word in words(text) for f in word_features(word)}
                total.update(found)
                if label:
                    toxic.update(found)
            yield pa.record_batch([pa.array(list(total)), pa.array(list(total.values()), pa.int64()), pa.array([toxic[f] for f in total], pa.int64())], names=["feature", "texts", "toxic"])

    texts, toxic = sample.agg(F.count("*"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    counts = sample.select("text", "toxic").mapInArrow(counted, "feature string, texts long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    # How far the toxic share of its texts lies above the usual one, in standard deviations.
    telling = (F.col("toxic") - toxic * F.col("texts")) / F.sqrt(F.col("texts") * max(toxic * (1 - toxic), 1e-9))
    kept = counts.where(F.col("texts") >= max(3, texts * MIN_TEXTS_SHARE)).where(telling > 2).orderBy(telling.desc(), "feature").limit(limit)
    return {row.feature: n for n, row in enumerate(kept.select("feature").collect())}


def fit_chain(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, text_col: str = "text", id_col: str = "doc_id") -> Chain:
    """A chain of the categories in ``labels``, which has a column (1 or 0) for each besides the ids.

    They are predicted in the order of the columns.  The last one is what the
    chain is for: its features are looked for, and ids without it are left out, as
    are null ids.  Other missing labels count as 0; of repeated ids, the larger
    labels and the last text in alphabetical order count.  Without labelled texts
    nothing is toxic.
    """
    *earlier, last = (c for c in labels.columns if c != id_col)
    known = labels.where(f"`{id_col}` is not null and `{last}` is not null").groupBy(F.col(id_col).alias("id")).agg(
        F.max(last).cast("int").alias("toxic"), F.array(*(F.coalesce(F.max(c).cast("int"), F.lit(0)) for c in earlier)).cast("array<int>").alias("earlier")
    )
    # At most ``sample`` rows of a few numbers.
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    texts = texts.groupBy("id", "toxic", "earlier").agg(F.max("text").alias("text"))
    features = telling_features(texts)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownFeatures(features)
        for batch in batches:
            found = pa.array([known.of(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.record_batch([batch["id"], batch["toxic"], batch["earlier"], found], names=["id", "toxic", "earlier", "features"])

    schema = T.StructType([*texts.select("id", "toxic", "earlier").schema.fields, T.StructField("features", T.ArrayType(T.IntegerType()))])
    rows = sorted(texts.mapInArrow(numbered, schema).collect(), key=lambda row: (row.id, row.features))
    values = np.array([[*row.earlier, row.toxic] for row in rows], float).reshape(-1, len(earlier) + 1)
    return Chain.fit(features, Sparse.of([row.features for row in rows]), dict(zip([*earlier, last], values.T)))


def score(docs: DataFrame, chain: Chain, text_col: str = "text", prefix: str = "p_") -> DataFrame:
    """``docs`` with the probability of every category of ``chain`` (``p_toxic`` and so on), for whole texts; columns of that name are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    docs = docs.drop(*(prefix + c for c in chain.categories))
    at = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(prefix + c, T.DoubleType()) for c in chain.categories)])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownFeatures(shared.value.features)
        for batch in batches:
            found = shared.value.predict(Sparse.of([known.of(t) for t in batch.column(at).to_pylist()]))
            yield pa.record_batch([*batch.columns, *(pa.array(column) for column in found.T)], names=schema.names)

    return docs.mapInArrow(scored, schema)


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts whose probability of being toxic reaches ``threshold``."""
    prefix = "p_" + "_" * max(map(len, docs.columns))
    return score(docs, chain, text_col, prefix).where(F.col(f"{prefix}toxic") < threshold).select(*docs.columns)
