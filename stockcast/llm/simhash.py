"""Near-duplicate texts by SimHash, found with Golay-code fuzzy hashing.

A fingerprint takes the majority of each bit over the hashes of all word
shingles of a text. Two texts are linked if their fingerprints differ in few
bits. To find such pairs, a fingerprint is cut into three segments, each read
as a word of the perfect binary Golay code. The codewords to which a segment
and its one-bit neighbours decode are its keys. Segments that differ in at
most two bits have a one-bit neighbour in common, hence a key. With at most
four differing bits, at least two of the three segments differ in two or less,
so the two texts meet under a pair of keys. The full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import read_table, whole_text
from stockcast.llm.components import connected_components
from stockcast.session import reuse, ship_package

#: Generator polynomial of the binary Golay code of length 23 and dimension 12.
GENERATOR = 0b101011100011
#: First bit and width of the three segments of a 64-bit fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MOST_BITS = 4


def text_fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    import xxhash

    words = text.encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), "int64", len(words)) - 1).tolist()
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts, last)), "uint64", len(last))
    totals = np.zeros(64, "int64")
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(totals * 2 > len(hashes), bitorder="little").view("int64")[0])


def fingerprint(text: str, shingle: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=None)
def key_patterns(width: int) -> tuple[np.ndarray, np.ndarray]:
    """By syndrome, what to add to a word to get the codewords of the word and its one-bit neighbours.

    Every syndrome belongs to exactly one error of weight three or less. The
    word's own codeword comes first. The second array marks the columns in
    use: a word has one codeword, or up to six if it lies three bits off.
    """
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    leader = np.zeros(1 << 11, "int64")
    leader[syndrome(errors)] = errors
    flips = np.array([0, *(1 << b for b in range(width))])
    near = leader[np.arange(1 << 11)[:, None] ^ syndrome(flips)] ^ flips
    rows = [list(dict.fromkeys(row)) for row in near.tolist()]
    most = max(map(len, rows))
    return np.array([row + [0] * (most - len(row)) for row in rows]), np.array([[i < len(row) for i in range(most)] for row in rows])


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of fingerprints: index of the fingerprint, key, and which halves of the key are its own codewords.

    A key holds the number of a pair of segments and a codeword index for each
    of the two. Bit 0 of the last array marks an own codeword in the first
    segment of the pair, bit 1 in the second.
    """
    codes = []
    for start, width in SEGMENTS:
        words = (fingerprints.view("uint64") >> np.uint64(start)).astype("int64") & ((1 << width) - 1)
        patterns, used = key_patterns(width)
        codes.append(((words[:, None] ^ patterns[syndrome(words)]) >> 11, used[syndrome(words)]))
    index, keys, own = [], [], []
    for n, ((a, a_used), (b, b_used)) in enumerate(combinations(codes, 2)):
        i, j, k = np.nonzero(a_used[:, :, None] & b_used[:, None, :])
        index.append(i)
        keys.append(n << 24 | a[i, j] << 12 | b[i, k])
        own.append((j == 0) | (k == 0) << 1)
    return np.concatenate(index), np.concatenate(keys), np.concatenate(own)


def met_once(x: str, y: str) -> Column:
    """Whether a key is the one under which a near pair is reported, as it usually shares several.

    The segment that differs most is left out. In the other two, the codeword
    is the one of ``x`` itself, unless the segments differ in two bits.
    """
    differ = F.col(f"{x}.fp").bitwiseXOR(F.col(f"{y}.fp"))
    d = [F.bit_count(F.shiftrightunsigned(differ, start).bitwiseAND(F.lit((1 << width) - 1))) for start, width in SEGMENTS]
    pair = F.shiftright(f"{x}.key", 24)
    own = F.col(f"{x}.own")
    holds = lambda i, bit: (d[i] == 2) | (own.bitwiseAND(F.lit(bit)) > 0)
    last, middle = (d[2] >= d[1]) & (d[2] >= d[0]), d[1] >= d[0]
    return (
        F.when(last, (pair == 0) & holds(0, 1) & holds(1, 2))
        .when(middle, (pair == 1) & holds(0, 1) & holds(2, 2))
        .otherwise((pair == 2) & holds(1, 1) & holds(2, 2))
    )


def fingerprint_links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) that differ in at most ``bits`` bits."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fp"].to_numpy()
            for i in range(0, len(own), 4096):
                index, keys, main = fuzzy_keys(own[i : i + 4096])
                yield pd.DataFrame({"key": keys.astype("int32"), "own": main.astype("int32"), "fp": own[i : i + 4096][index]})

    keys = fingerprints.mapInPandas(keyed, "key int, own int, fp long")
    near = (F.col("x.fp") < F.col("y.fp")) & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= bits)
    pairs = keys.alias("x").join(keys.alias("y"), (F.col("x.key") == F.col("y.key")) & near & met_once("x", "y"))
    return pairs.select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = MOST_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``fp`` (its fingerprint) and ``component`` (smallest key it can reach by links).

    Texts with equal fingerprints are one class, and only classes are compared.
    A null text counts as empty; texts without words have fingerprint 0 and are
    linked like any other. ``bits`` can be at most 4, as far as the keys reach.
    """
    if bits > MOST_BITS:
        raise ValueError(f"the keys find pairs of at most {MOST_BITS} differing bits")
    ship_package(docs.sparkSession)
    prints = reuse(docs.select(F.col(key), whole_text(text).alias("text")).select(key, fingerprint("text", shingle).alias("fp")))
    classes = reuse(prints.groupBy("fp").agg(F.min(key).alias("first")))
    links = fingerprint_links(classes.select("fp"), bits)
    for end in ("a", "b"):
        links = links.join(classes.select(F.col("fp").alias(end), F.col("first").alias(f"first_{end}")), end)
    linked = connected_components(links, "first_a", "first_b")
    of_class = classes.join(linked, classes["first"] == linked["node"], "left").select("fp", F.coalesce("component", "first").alias("component"))
    return prints.join(of_class, "fp").select(key, "fp", "component")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: each with its fingerprint and the first document of its group."""
    found = near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
