"""Toxicity categories predicted by a chain of linear classifiers.

Each category has a logistic model over word and word-start features.  Later
models also see the earlier categories' probabilities; in training these come
from models that had not seen the document, so they are as uncertain as they
will be on new text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.text import documents, written
from retailstar.sources.tables import read_table

# Plain insults that set open abuse apart from veiled hostility.
INSULTS = ("idiot", "moron", "stupid", "clown", "trash", "scum", "worthless", "pathetic", "disgusting", "loser")
CATEGORIES = ("insult", "hostile", "toxic")
LETTERS = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """Distinct lower-cased words, and their first four to six letters."""
    words = set(LETTERS.findall((text or "").lower()))
    out = {w[:40] for w in words}
    for n in (4, 5, 6):
        out.update([w[:n] + "-" for w in words if len(w) > n])
    return out


def _with_features(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text, toxic) with the text replaced by its features."""
    def find(batches):
        for batch in batches:
            found = [sorted(features(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                             ["doc_id", "toxic", "features"])
    return texts.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(
        find, "doc_id long, toxic int, features array<string>")


def _fit(rows: np.ndarray, cols: np.ndarray, extra: np.ndarray, y: np.ndarray, weight: np.ndarray, width: int,
         steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by Adam: feature weights, then extras, then bias."""
    w, m, v = (np.zeros(width + extra.shape[1] + 1) for _ in range(3))
    total = max(weight.sum(), 1e-9)
    for step in range(1, steps + 1):
        error = weight * (_predict(w, rows, cols, extra, width) - y) / total
        grad = np.concatenate([np.bincount(cols, error[rows], width), error @ extra, [error.sum()]]) + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def _predict(w: np.ndarray, rows: np.ndarray, cols: np.ndarray, extra: np.ndarray, width: int) -> np.ndarray:
    score = np.bincount(rows, w[cols], len(extra)) + extra @ w[width:-1] + w[-1]
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class Chain:
    """The models of all categories in order, over ``vocabulary``."""

    def __init__(self, vocabulary: list[str], weights: list[np.ndarray]):
        self.vocabulary, self.weights = vocabulary, weights

    def probabilities(self, places: list[list[int]]) -> np.ndarray:
        rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
        cols = np.array([c for p in places for c in p], int)
        out = np.zeros((len(places), 0))
        for w in self.weights:
            out = np.column_stack([out, _predict(w, rows, cols, out, len(self.vocabulary))])
        return out


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, n_features: int = 3000, folds: int = 3) -> Chain | None:
    """Fit the chain on at most ``max_rows`` toxic and as many other labelled
    documents, chosen by hash; None without documents of both kinds."""
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    counts = dict(labels.groupBy("toxic").count().collect())
    if not counts.get(0) or not counts.get(1):
        return None
    sample = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id")
    rows = written(spark, _with_features(texts), "toxicity-sample")
    n = {k: min(c, max_rows) for k, c in counts.items()}
    rates = [(F.sum(F.when(F.col("toxic") == k, 1).otherwise(0)) + 0.5) / (n[k] + 1) for k in (1, 0)]
    seen = (rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.count("*").alias("n"), F.log(rates[0] / rates[1]).alias("odds")).where("n >= 3"))
    vocabulary = [r[0] for r in seen.orderBy((F.abs("odds") * F.sqrt("n")).desc(), "feature").limit(n_features).collect()]
    table = rows.select("doc_id", "toxic", F.array_intersect("features", F.array(*map(F.lit, INSULTS))).alias("open"),
                        F.array_intersect("features", F.array(*map(F.lit, vocabulary))).alias("features")).collect()
    table.sort()
    place = {f: i for i, f in enumerate(vocabulary)}
    toxic = np.array([r.toxic for r in table], float)
    insult = toxic * np.array([len(r.open) > 0 for r in table])
    y = np.column_stack([insult, toxic - insult, toxic])
    at = np.repeat(np.arange(len(table)), [len(r.features) for r in table])
    cols = np.array([place[f] for r in table for f in r.features], int)
    # Both kinds weigh as in the labels, so probabilities fit the corpus.
    weight = np.where(toxic > 0, counts[1] / n[1], counts[0] / n[0])
    fold = np.arange(len(table)) % folds
    held_out, weights = np.zeros((len(table), 0)), []
    for k in range(len(CATEGORIES)):
        unseen = np.zeros(len(table))
        for f in range(folds):
            w = _fit(at, cols, held_out, y[:, k], weight * (fold != f), len(vocabulary))
            unseen[fold == f] = _predict(w, at, cols, held_out, len(vocabulary))[fold == f]
        weights.append(_fit(at, cols, held_out, y[:, k], weight, len(vocabulary)))
        held_out = np.column_stack([held_out, unseen])
    return Chain(vocabulary, weights)


def score(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """``doc_id`` and the probability of each category for every row; a text
    without words gets the base rate, and without a chain all are zero."""
    if chain is None:
        return docs.select("doc_id", *(F.lit(0.0).alias(c) for c in CATEGORIES))
    place = {f: i for i, f in enumerate(chain.vocabulary)}

    def predict(batches):
        for batch in batches:
            found = [[place[f] for f in features(t.as_py()) if f in place] for t in batch.column("text")]
            chances = chain.probabilities(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in chances.T)], ["doc_id", *CATEGORIES])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES))


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """The toxic documents with their category probabilities."""
    docs = documents(spark, root)
    chain = train(docs, read_table(spark, root, "labels"))
    return score(docs, chain).where(F.col("toxic") >= threshold)
