"""Toxicity by averaged subword embeddings and a linear softmax, trained together.

A word is the bag of its character n-grams, word ends included, and a text the
average of all their embeddings. A misspelt word shares most n-grams with the
word it comes from, so it lies close to it even if it was never seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import held_out, read_table
from stockcast.llm.labelled import fit_in_task, joined_bytes, ngram_numbers, score_column, sigmoid, training_sample

SIZES = (3, 4)
BUCKETS, DIMENSIONS = 1 << 18, 4
#: At most so many labelled texts of each class are used for fitting.
PER_CLASS = 3000
#: Texts with this score or more count as toxic.
TOXIC = 0.5
PASSES, BATCH, RATE = 8, 64, 2.0
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.frombuffer(bytes(range(256)).lower(), "uint8")


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams that lie within a word and the spaces around it, and the text of each."""
    data, starts = joined_bytes(texts)
    data = np.where(WHITE[data], 0x20, LOWER[data]).astype("uint8")
    spaces = np.concatenate([[0], np.cumsum(data == 0x20)])
    found, of = [], []
    for size in SIZES:
        numbers = ngram_numbers(data, size, BUCKETS)
        inside = np.flatnonzero(spaces[size - 1 : size - 1 + len(numbers)] == spaces[1 : 1 + len(numbers)])
        found.append(numbers[inside])
        of.append(np.searchsorted(starts, inside, side="right") - 1)
    return np.concatenate(found), np.concatenate(of)


def bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, its distinct subwords and their shares."""
    out = []
    for text in texts:
        numbers, counts = np.unique(subwords([text])[0], return_counts=True)
        out.append((numbers.astype("int32"), (counts / max(1, counts.sum())).astype("float32")))
    return out


def fit_toxicity(texts: list[str], y: np.ndarray, shares: dict[int, float]) -> dict:
    """Embeddings and softmax by stochastic gradient descent, with a step size of their own for each embedding.

    The sample may hold more toxic texts than the labels do, so the offset is
    moved back to their share. Without texts of both classes, every score is
    the share of toxic ones.
    """
    share = min(max(shares.get(1, 0.0), 1e-3), 1 - 1e-3)
    if len(set(y.tolist())) < 2:
        return {"toxic": np.zeros(BUCKETS), "offset": float(np.log(share / (1 - share)))}
    order = np.random.default_rng(0)
    vectors = order.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, bias = order.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    seen_vectors, seen_softmax = np.full(BUCKETS, 1e-8), np.full((DIMENSIONS, 2), 1e-8)
    rows = bags(texts)
    for _ in range(PASSES):
        for batch in np.array_split(order.permutation(len(rows)), -(-len(rows) // BATCH)):
            numbers = np.concatenate([rows[i][0] for i in batch])
            weights = np.concatenate([rows[i][1] for i in batch])
            ends = np.cumsum([len(rows[i][0]) for i in batch])
            sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(vectors[numbers] * weights[:, None], axis=0)])
            text = np.diff(sums[np.concatenate([[0], ends])], axis=0)
            logits = text @ softmax + bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong = wrong / wrong.sum(axis=1, keepdims=True) - np.eye(2)[y[batch]]
            back = np.repeat(wrong @ softmax.T, np.diff(np.concatenate([[0], ends])), axis=0) * weights[:, None]
            used, index = np.unique(numbers, return_inverse=True)
            slope = np.stack([np.bincount(index, back[:, d]) for d in range(DIMENSIONS)], axis=1)
            seen_vectors[used] += (slope**2).mean(axis=1)
            vectors[used] -= RATE * slope / np.sqrt(seen_vectors[used])[:, None]
            slope = text.T @ wrong / len(batch)
            seen_softmax += slope**2
            softmax -= 0.1 * slope / np.sqrt(seen_softmax)
            bias -= 0.1 * wrong.mean(axis=0)
    sampled = (y == 1).mean()
    offset = bias[1] - bias[0] + np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return {"toxic": vectors @ (softmax[:, 1] - softmax[:, 0]), "offset": float(offset)}


def toxicity_scores(texts: list[str], model: dict) -> np.ndarray:
    """Averaging and the softmax are linear, so each subword's embedding acts by one number."""
    numbers, of = subwords(texts)
    counts = np.bincount(of, minlength=len(texts))
    return sigmoid(np.bincount(of, model["toxic"][numbers], len(texts)) / np.maximum(counts, 1) + model["offset"])


def toxicity_score(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = PER_CLASS, key: str = "doc_id", text: str = "text") -> Column:
    """Fit the model and return the score of ``text`` in ``docs``: 0 to 1, the likelihood of being toxic.

    ``labels`` has the key and ``toxic`` (0 or 1); ``usable`` says which of its
    rows may be learned from. A null text counts as empty; texts without words
    get a score from the offset alone.
    """
    sample = training_sample(docs, labels, "toxic", usable, per_class, key, text)
    return score_column(docs.sparkSession, fit_in_task(sample, fit_toxicity), toxicity_scores, text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure the model."""
    out = held_out("doc_id", 5, 0)
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    scored = docs.select("doc_id", out.alias("held_out"), toxicity_score(docs, labels, ~out).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
