"""Operators called on their own from a folder in which the package doesn't lie."""

import os
import subprocess
import sys

import stockcast

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from stockcast.llm import infill, near_vectors, simhash
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
docs = spark.createDataFrame([(1, "some words here"), (2, "some words here")], "doc_id long, text string")
vectors = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1)], "vec_id long, embedding array<float>, label int")
print("FOUND", infill.fill_in_middle(docs).count(), simhash.near_duplicates(docs).where("component = 1").count(), near_vectors.near_vectors(vectors).where("n_links = 1").count())
"""


def test_workers_get_the_package(tmp_folder):
    root = os.path.dirname(os.path.dirname(stockcast.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_folder, env=env, capture_output=True, text=True, timeout=200)
    assert "FOUND 2 2 2" in done.stdout, done.stderr[-2000:]
