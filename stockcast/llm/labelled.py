"""What the two text classifiers share: a bounded training sample, and fitting and applying a model."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.llm.common import release_memory, slices, whole_text
from stockcast.session import ship_package


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None, per_class: int, key: str, text: str) -> DataFrame:
    """Texts with ``y`` (their 0/1 label) and ``share`` (of their class among all usable labels).

    Takes up to ``per_class`` labels of each class, those with the smallest
    hashes of the key; only the texts of these are read. Labels other than 0
    and 1, and null keys, are left out.
    """
    ship_package(docs.sparkSession)
    found = labels.where((F.lit(True) if usable is None else usable) & F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("of"), F.col(label).cast("int").alias("y"))
    total = found.groupBy("y").agg(F.count("*").alias("n"))
    total = total.select(F.col("y"), (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    order = [F.xxhash64("of"), F.col("of")]
    chosen = [found.where(F.col("y") == y).orderBy(*order).limit(per_class) for y in (0, 1)]
    sample = chosen[0].unionByName(chosen[1]).join(F.broadcast(total), "y")  # two rows
    return docs.select(F.col(key).alias("of"), whole_text(text).alias("text")).join(F.broadcast(sample), "of").select("of", "text", "y", "share")


def fit_in_task(sample: DataFrame, fit: Callable[[list[str], np.ndarray, dict[int, float]], dict]) -> dict:
    """Fit a model in one task on a bounded sample; ``fit`` gets texts, labels and the share of each class."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"of": [], "text": [], "y": [], "share": []}), *batches]).sort_values(["of", "text", "y"])
        shares = dict(zip(rows["y"], rows["share"]))
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows["text"].tolist(), rows["y"].to_numpy("int64"), shares))]})
        del rows
        release_memory()

    fitted = sample.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], np.zeros(0, "int64"), {})  # no task runs without rows


def score_column(spark: SparkSession, model: dict, score: Callable[[list[str], dict], np.ndarray], text: str) -> Column:
    """The score of a text column. The model has a fixed size and is broadcast."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        return pd.Series(np.concatenate([score(rows[part], shared.value) for part in slices(rows, 1 << 20)] or [np.zeros(0)]))

    return scores(whole_text(text))


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one array of bytes with a space before each and one at the end, and where each begins."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", "uint8")
    lengths = np.fromiter(map(len, encoded), "int64", len(encoded)) + 1
    return data, np.cumsum(lengths) - lengths


def ngram_numbers(data: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """The bucket of the byte n-gram at each position."""
    count = max(0, len(data) - size + 1)
    total = np.full(count, size, "uint64")
    with np.errstate(over="ignore"):
        for i in range(size):
            total = total * np.uint64(0x100000001B3) + data[i : i + count]
        total = (total ^ total >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (total >> np.uint64(32)).astype("int64") % buckets


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
