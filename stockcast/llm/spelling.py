"""Group the spelling variants of words: find near words, and the common form that each stands for.

Two words are near if one inserted, deleted or replaced character turns one
into the other. All words form a trie, and all words read backward another.
Each node of a trie stands for one prefix, or one suffix, and gets a number, so
a pair of numbers says exactly what lies before and after a place in a word.
A word has such a pair for each character left out, and one for each gap
between characters. Two words that meet under the same pair are near, and all
near words meet, so nothing needs to be compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common import whole_text
from stockcast.session import reuse, ship_package

#: What words are made of; only A to Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
SHORTEST, LEAST = 7, 2
#: A form is so many times as frequent as its variant.
TIMES = 10
#: Nodes that begin in different partitions differ in the bits from here on.
PART_BITS = 40


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, text: str = "text") -> DataFrame:
    """Words of at least ``shortest`` characters that occur ``least`` times or more, with their number ``n``. A null text has none."""
    capitals = ascii_uppercase, ascii_lowercase
    words = F.regexp_extract_all(whole_text(text), F.lit(f"[A-Z{LETTERS}]{{{shortest},}}"), F.lit(0))
    counts = docs.select(F.explode(words).alias("word")).groupBy(F.translate("word", *capitals).alias("word")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least)


def trie_paths(words: list[str], before: list[int], after: tuple[str, list[int]], fresh: Iterator[int]) -> Iterator[list[int]]:
    """The numbers of the trie nodes on the way to each of some sorted words, the root included.

    ``before`` is the path of the first word. ``after`` is a word that follows
    the last one, with its path, as the last words may share nodes with it.
    """
    path, last = before, words[0]
    for word in words:
        shared = len(commonprefix((last, word))) + 1
        path = path[:shared]
        if len(path) <= len(word):
            path += after[1][len(path) : len(commonprefix((after[0], word))) + 1]
            path += [next(fresh) for _ in range(len(word) + 1 - len(path))]
        yield path
        last = word


def number_nodes(words: DataFrame) -> DataFrame:
    """Per row of ``id`` and ``word``: the ``id`` and ``path``, the numbers of the trie nodes from the root to the word.

    The words are sorted, so that those below a node follow each other, and
    each partition numbers its own nodes. A node may reach over the border of
    two partitions. Then it also lies on the way to the first word after the
    border; the paths of these few words are numbered beforehand.
    """
    ship_package(words.sparkSession)
    ordered = reuse(words.select("id", "word").repartitionByRange("word").sortWithinPartitions("word").withColumn("part", F.spark_partition_id()))
    firsts = ordered.groupBy("part").agg(F.min("word").alias("word")).orderBy("part").collect()  # one word for each partition
    numbers = iter(range(-1, -(1 << 62), -1))
    paths = list(trie_paths([r["word"] for r in firsts], [next(numbers)], ("", []), numbers)) if firsts else []
    borders = {r["part"]: (path, after) for r, path, after in zip(firsts, paths, [*((r["word"], p) for r, p in zip(firsts[1:], paths[1:])), ("", [])])}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, last, fresh = [], "", None
        for batch in batches:
            own = batch.column(1).to_pylist()
            if not own:
                continue
            part = batch.column(2)[0].as_py()
            if fresh is None:
                path, last, fresh = borders[part][0], own[0], iter(range(part << PART_BITS, part + 1 << PART_BITS))
            found = list(trie_paths([last, *own], path, borders[part][1], fresh))[1:]
            path, last = found[-1], own[-1]
            ends = np.concatenate([[0], np.cumsum([len(p) for p in found])])
            flat = pa.array(np.fromiter((n for p in found for n in p), "int64", int(ends[-1])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], names=["id", "path"])

    return ordered.mapInArrow(number, "id long, path array<long>")


def places(count: Column, place) -> Column:
    """One row for each place from 0 to ``count - 1``."""
    return F.explode(F.transform(F.sequence(F.lit(0), count - 1), place)).alias("at")


def near_words(words: DataFrame) -> DataFrame:
    """All near pairs among distinct words (``id``, ``word``, ``n``), in both directions: ``id``, ``near`` and its ``near_n``.

    A pair of nodes holds at most one word for each letter that can stand
    between them, so no group grows with the number of words. Of equal letters
    in a row only the first is left out, so each pair is found once.
    """
    forward = number_nodes(words).withColumnRenamed("path", "starts")
    backward = number_nodes(words.select("id", F.reverse("word").alias("word"))).withColumnRenamed("path", "ends")
    known = reuse(words.join(forward, "id").join(backward, "id"))
    size = F.size("starts") - 1
    letter = lambda i: F.substring("word", i + 1, F.lit(1))
    skipped = known.select("id", "n", places(size, lambda i: F.struct(
        F.get("starts", i).alias("start"), F.get("ends", size - 1 - i).alias("end"), ((i == 0) | (letter(i) != letter(i - 1))).alias("first"))))
    gaps = known.select("id", "n", places(size + 1, lambda i: F.struct(F.get("starts", i).alias("start"), F.get("ends", size - i).alias("end"))))
    skipped, gaps = skipped.select("id", "n", "at.*"), gaps.select("id", "n", "at.*")
    pair = lambda a, b: [F.col(f"{a}.id").alias("id"), F.col(f"{b}.id").alias("near"), F.col(f"{b}.n").alias("near_n")]
    meet = (F.col("x.start") == F.col("y.start")) & (F.col("x.end") == F.col("y.end"))
    replaced = skipped.alias("x").join(skipped.alias("y"), meet & (F.col("x.id") != F.col("y.id"))).select(*pair("x", "y"))
    longer = skipped.where("first").alias("x").join(gaps.alias("y"), meet).select(F.explode(F.array(F.struct(*pair("x", "y")), F.struct(*pair("y", "x")))).alias("pair"))
    return replaced.unionByName(longer.select("pair.*"))


def follow(links: DataFrame) -> DataFrame:
    """Per ``id``: the end of the chain of links ``id`` to ``form``. Each step doubles the distance covered."""
    links = reuse(links.select("id", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = reuse(links.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, times: int = TIMES, text: str = "text") -> DataFrame:
    """Per word of the texts: ``form``, ``root``, ``n``, ``n_near`` (number of near words) and ``form_n``.

    The form is the most frequent near word (the first in code-point order of
    several), if it occurs at least ``times`` as often as the word, else null.
    The root is reached by going on from form to form; a word without a form is
    its own root. Null and empty texts have no words, repeated rows count again,
    and other columns don't matter. A table without words gives no rows.
    """
    counted = count_words(docs, shortest, least, text)
    words = reuse(counted.repartitionByRange("word").sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id()))  # in order of the words
    best = F.max(F.struct(F.col("near_n").alias("n"), (-F.col("near")).alias("back")))
    near = near_words(words).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.join(words.select("id", "n"), "id").withColumn("usable", F.col("best.n") >= times * F.col("n"))
    near = reuse(near.select("id", "n_near", F.when(F.col("usable"), -F.col("best.back")).alias("form"), F.when(F.col("usable"), F.col("best.n")).alias("form_n")))
    roots = follow(near.where("form is not null"))
    named = lambda column: words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))
    chains = near.where("form is not null").join(roots, "id").join(named("form"), "form").join(named("root"), "root").select("id", "form_word", "root_word", "form_n")
    found = words.join(near.select("id", "n_near"), "id", "left").join(chains, "id", "left")
    return found.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
