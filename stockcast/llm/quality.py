"""Text quality by a linear support vector machine on naive Bayes features.

A text is the set of its character n-grams. Each n-gram has the logarithm of
the ratio of how often good and poor texts contain it. A text's vector holds
these ratios for the n-grams it has, scaled to length one, and a linear model
with hinge loss is fitted to it by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import held_out, read_table, slices
from stockcast.llm.labelled import fit_in_task, joined_bytes, ngram_numbers, score_column, sigmoid, training_sample

SIZES = (2, 3, 4)
BUCKETS = 1 << 18
#: At most so many labelled texts of each class are used for fitting.
PER_CLASS = 4000
PASSES, PENALTY, SMOOTHING = 15, 1.0, 1.0
CALIBRATION = 5
#: Texts with this score or more count as good.
GOOD = 0.7


def text_ngrams(texts: list[str]) -> list[np.ndarray]:
    """The distinct n-gram buckets of each text, found for about a million characters at a time to save memory."""
    found = []
    for part in slices(texts, 1 << 20):
        data, starts = joined_bytes(texts[part])
        stops = np.append(starts[1:], len(data) - 1) + 1
        grams = [ngram_numbers(data, size, BUCKETS).astype("int32") for size in SIZES]
        found += [np.unique(np.concatenate([g[a : max(a, b - size + 1)] for g, size in zip(grams, SIZES)])) for a, b in zip(starts, stops)]
    return found


def descend(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights of a hinge-loss model by dual coordinate descent; the last is the bias.

    The vectors are made anew from the n-grams in each pass, as they take much more memory.
    """
    weights, dual = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            values = scaled(rows[i], ratios)
            slope = signs[i] * (weights[rows[i]] @ values + weights[-1]) - 1
            new = min(max(dual[i] - slope / 2, 0.0), PENALTY)  # a row's squared length, bias included, is 2
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values
                weights[-1] += step
                dual[i] = new
    return weights


def scaled(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The vector of a text with length one."""
    values = ratios[row]
    return values / max(np.sqrt(values @ values), 1e-12)


def calibrate(margins: np.ndarray, y: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities, by Newton's method."""
    x, beta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    goal = np.where(y == 1, 1 - 1 / (2 + (y == 1).sum()), 1 / (2 + (y == 0).sum()))
    for _ in range(50):
        p = sigmoid(x @ beta)
        gradient = x.T @ (importance * (p - goal)) + 1e-3 * beta
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return max(float(beta[0]), 1e-6), float(beta[1])


def fit_quality(texts: list[str], y: np.ndarray, shares: dict[int, float]) -> dict:
    """Weights by n-gram and the calibration. Without texts of both classes, every score is the share of good ones."""
    if len(set(y.tolist())) < 2:
        share = shares.get(1, 0.5)
        return {"ratios": np.zeros(BUCKETS, "float32"), "weights": np.zeros(BUCKETS + 1), "slope": 1.0, "offset": float(np.log((share + 1e-3) / (1 - share + 1e-3)))}
    rows = text_ngrams(texts)
    counts = np.stack([np.bincount(np.concatenate([r for r, c in zip(rows, y) if c == label]), minlength=BUCKETS) for label in (0, 1)]) + SMOOTHING
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(y == 1, 1.0, -1.0)
    apart = np.arange(len(rows)) % CALIBRATION == 0
    tested, fitted = np.flatnonzero(apart), np.flatnonzero(~apart)
    trial = descend([rows[i] for i in fitted], ratios, signs[fitted])
    margins = np.array([trial[rows[i]] @ scaled(rows[i], ratios) + trial[-1] for i in tested])
    importance = np.array([shares[int(c)] / (y == c).mean() for c in y[tested]])
    slope, offset = calibrate(margins, y[tested], importance)
    return {"ratios": ratios.astype("float32"), "weights": descend(rows, ratios, signs), "slope": slope, "offset": offset}


def quality_scores(texts: list[str], model: dict) -> np.ndarray:
    ratios, weights = model["ratios"].astype("float64"), model["weights"]
    margins = [weights[r] @ scaled(r, ratios) + weights[-1] for r in text_ngrams(texts)]
    return sigmoid(model["slope"] * np.array(margins) + model["offset"])


def quality_score(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = PER_CLASS, key: str = "doc_id", text: str = "text") -> Column:
    """Fit the model and return the score of ``text`` in ``docs``: 0 to 1, the likelihood of good quality.

    ``labels`` has the key and ``quality`` (0 or 1); ``usable`` says which of
    its rows may be learned from. A null text counts as empty and gets the
    score of a text without n-grams.
    """
    sample = training_sample(docs, labels, "quality", usable, per_class, key, text)
    return score_column(docs.sparkSession, fit_in_task(sample, fit_quality), quality_scores, text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to measure the model."""
    out = held_out("doc_id", 4, 2)
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    scored = docs.select("doc_id", out.alias("held_out"), quality_score(docs, labels, ~out).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
