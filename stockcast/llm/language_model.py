"""Score texts with a probabilistic suffix tree that is learned from a part of them.

The tree's states are contexts of one or more preceding words. A longer context
becomes a state only if what follows it differs enough from what follows the
context without its first word. The next word is predicted by the longest
suffix of the text so far that is a state, smoothed with its shorter suffixes
and at last with the frequencies of single words.

The tree grows with the documents and is never in one place. Documents are
dealt to blocks. A block asks for what all documents together know of its own
word sequences: each distinct one is sent once, as a hash with the block's own
counts, to the bucket that adds it up, and the sum comes back. The counts of
longer sequences are only asked for where the shorter one is frequent, so each
level of the tree needs a round of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import held_out, read_table, release_memory, slices, whole_text
from stockcast.session import ship_package

#: Words in the longest context, and how often a context must occur to be tested.
DEPTH, LEAST = 2, 20
#: A state must make what follows it more likely by so many nats a word than the shorter context does.
DIVERGENCE = 0.01
#: Bytes of text in a block. A bucket adds up what about so many blocks send.
BLOCK_BYTES, BLOCKS_A_BUCKET = 3_000_000, 2
#: Hashes of longer sequences have so many bits more than the size of all texts, so that less than one in ten thousand is taken for another.
SPARE_BITS = 12
MULTIPLIER, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
END = np.uint64(0x5851F42D4C957F2D)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.frombuffer(bytes(range(256)).lower(), "uint8")
#: Logarithms are added up as integers, in this part of a nat, as such sums don't depend on their order.
UNIT = 1 << 10


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MIXER
    return values ^ values >> np.uint64(32)


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of each text and of its end, and their number by text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", "uint8")
    white = WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))  # words up to the end of each text
    words = np.zeros(0, "uint64")
    if len(starts):
        begins = np.cumsum(lengths) - lengths
        powers = np.multiply.accumulate(np.full(int(lengths.max()), MULTIPLIER))
        place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        words = mixed(np.add.reduceat((LOWER[data[~white]] + np.uint64(1)) * powers[place], begins))
    return np.insert(words, ends, END), np.diff(ends, prepend=0) + 1


def all_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    found = [text_tokens(texts[part]) for part in slices(texts, 1 << 19)]
    return np.concatenate([t for t, _ in found]), np.concatenate([n for _, n in found])


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed by byte position: the bytes of small numbers that are zero lie together and need next to no space.

    The sign comes last, so that the leading bytes of small negative numbers are zero too.
    """
    values = values.view("int64")
    places = (values << 1 ^ values >> 63).view("uint8").reshape(-1, 8).T.tobytes()
    return len(places).to_bytes(8, "little") + pa.compress(places, "zstd", asbytes=True)


def unpacked(data: bytes, kind: str = "int64") -> np.ndarray:
    places = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    values = np.ascontiguousarray(np.frombuffer(places, "uint8").reshape(8, -1).T).view("uint64").ravel()
    return (values >> np.uint64(1) ^ -(values & np.uint64(1))).view(kind)


def first_places(index: np.ndarray, size: int, counted: np.ndarray) -> np.ndarray:
    """Marks the first counted place of each of the numbers below ``size``."""
    places = np.flatnonzero(counted)[::-1]
    first = np.full(size, -1)
    first[index[places]] = places  # of several places, the last one written stays
    marks = np.zeros(len(index), bool)
    marks[first[first >= 0]] = True
    return marks


class Questions(dict):
    """What is known to all documents by ``(kind, level)``, and what a block still has to ask."""

    def __init__(self, bits: int, answers: pd.DataFrame | None = None):
        super().__init__()
        self.bits = bits
        self.asked: list[tuple[str, int, np.ndarray, np.ndarray]] = []
        self.total = self.distinct = 0
        if answers is not None:
            self.total, self.distinct = int(answers["total"].sum()), int(answers["distinct"].sum())
            for name, rows in answers.sort_values("bucket").groupby(["kind", "level"]):
                self[name] = np.concatenate([unpacked(a) for a in rows["answer"]])

    def ask(self, kind: str, level: int, keys: np.ndarray, *values: np.ndarray) -> np.ndarray | None:
        """The answer for each key, or None if this is asked for the first time. Values are added up by key.

        For sequences it is twice their count. One is added at one place of all
        the places in all blocks where the sequence is learned from, so that
        adding up these ones counts different sequences.
        """
        if (kind, level) != ("sequence", 0):
            keys = keys >> np.uint64(64 - self.bits) << np.uint64(64 - self.bits)
        distinct, index = np.unique(keys, return_inverse=True)
        if (kind, level) in self:
            found = self[kind, level][index]
            return found - (found & 1 & ~first_places(index, len(distinct), values[0])) if kind == "sequence" else found
        if not len(keys):
            return np.zeros(0, "int64")
        sums = np.stack([np.bincount(index, v, len(distinct)) for v in values]).astype("int64")
        self.asked.append((kind, level, distinct, sums))
        return None

    def messages(self, buckets: int) -> list[tuple]:
        """Sorted keys are sent as the steps between them. Every bucket is asked for single tokens, as it also tells their total."""
        out = []
        for kind, level, keys, sums in self.asked:
            bounds = np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(buckets)], "uint64")).tolist()
            for bucket, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(keys)])):
                if a < b or (kind, level) == ("sequence", 0):
                    out.append((kind, level, bucket, packed(np.diff(keys[a:b], prepend=np.uint64(0))), [packed(s[a:b]) for s in sums]))
        return out


def walk(tokens: np.ndarray, sizes: np.ndarray, learned: np.ndarray, known: Questions, depth: int, least: int) -> tuple[np.ndarray, ...] | None:
    """Counts of all tokens, and their probabilities without and with context; None while something has to be asked first."""
    learn = np.repeat(learned, sizes)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    after = lambda values: np.concatenate([values[:1], values[:-1]])  # what stands at the position before
    sequence = lambda context: mixed(context * MULTIPLIER + tokens)

    counts = known.ask("sequence", 0, tokens, learn)
    context, at = after(tokens), np.flatnonzero(place >= 1)
    longer = sequence(context)
    seen = known.ask("sequence", 1, longer[at], learn[at]) if depth else None
    if counts is None:
        return None
    counts = counts >> 1
    alone = (counts + 1) / (known.total + known.distinct + 1)
    likely, context_count = alone.copy(), after(counts)
    for level in range(1, depth + 1):
        if seen is None:
            return None
        count, fresh = np.zeros(len(tokens), "int64"), np.zeros(len(tokens), bool)
        count[at], fresh[at] = seen >> 1, seen & 1
        at = at[context_count[at] >= least]
        own, parent = np.maximum(count[at], 1), likely[at]
        gain = np.where(own > 1, np.log(np.maximum(own - 1, 1) / parent), 0)
        values = np.ones(len(at)), own == 1, fresh[at], np.rint(UNIT * gain)
        types = known.ask("context", level, context[at], *(v * learn[at] for v in values))
        next_context, next_count = after(longer), after(count)
        next_at = np.flatnonzero((place > level) & (next_count >= least))
        next_longer = sequence(next_context)
        seen = known.ask("sequence", level + 1, next_longer[next_at], learn[next_at]) if level < depth else None
        if types is None:
            return None
        state = types > 0
        at, types = at[state], types[state]
        likely[at] = (count[at] + types * likely[at]) / (context_count[at] + types)
        context, context_count, longer, at = next_context, next_count, next_longer, next_at
    return counts, alone, likely


def added_up(group: pd.DataFrame, divergence: float) -> pd.DataFrame:
    """Of one bucket: the answers for each block, in the order of its keys.

    A sequence gets twice its count, and one more for the first block that learns from it. A context gets the number of different words
    that follow it if it is a state, else 0. The gain of a state is estimated
    as if each word were predicted from all the others: a word that follows
    the context only here counts as unseen.
    """
    release_memory()
    steps = [unpacked(k, "uint64") for k in group["keys"]]
    keys = np.concatenate([np.cumsum(s, dtype="uint64") for s in steps])
    distinct, index = np.unique(keys, return_inverse=True)
    values = [np.concatenate([unpacked(v) for v in column]) for column in zip(*group["sums"])]
    sums = [np.bincount(index, v, len(distinct)) for v in values]
    kind, level = group[["kind", "level"]].iloc[0]
    if kind == "sequence":
        found = sums[0].astype("int64")
        answers = 2 * found[index] + first_places(index, len(distinct), values[0])
    else:
        times, once, types, gain = *sums[:3], sums[3] / UNIT
        total = gain + once * np.log(np.maximum(types, 1)) - times * np.log(np.maximum(times - 1 + types, 1))
        answers = np.where(total > divergence * times, types, 0).astype("int64")[index]
    answers = [packed(a) for a in np.split(answers, np.cumsum([len(s) for s in steps])[:-1])]
    single = (kind, level) == ("sequence", 0)
    return group[["block", "kind", "level", "bucket"]].assign(answer=answers, total=int(found.sum()) if single else 0, distinct=int((found > 0).sum()) if single else 0)


def packed_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Rows of ``key``, ``text`` (bytes) and ``learn`` packed into blocks, each a row with its texts compressed together."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, codec = 0, pa.Codec("zstd", compression_level=6)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices(texts, block_bytes):
                keys, sizes = batch.column("key")[part], np.array([len(t) for t in texts[part]])
                yield pa.RecordBatch.from_pydict({
                    "block": [(batch.column("part")[0].as_py() << 32) + number],
                    "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                    "sizes": [sizes.tobytes()],
                    "learn": [np.array(batch.column("learn")[part].to_pylist(), "bool").tobytes()],
                    "texts": [codec.compress(b"".join(texts[part]), asbytes=True)],
                })
                number += 1

    schema = f"block long, keys array<{docs.schema['key'].dataType.simpleString()}>, sizes binary, learn binary, texts binary"
    return docs.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(pack, schema)


def read_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of a block, their number by text, and which texts to learn from."""
    sizes, learned, texts = (block.column(c)[0].as_py() for c in ("sizes", "learn", "texts"))
    ends = np.cumsum(np.frombuffer(sizes, "int64")).tolist()
    whole = pa.decompress(texts, ends[-1], "zstd", asbytes=True)
    tokens, counts = all_tokens([whole[a:b] for a, b in zip([0, *ends], ends)])
    return tokens, counts, np.frombuffer(learned, "bool")


def score_texts(
    docs: DataFrame, learn: Column | None = None, depth: int = DEPTH, least: int = LEAST, divergence: float = DIVERGENCE,
    key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per row: the key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the lower-cased words (A to Z only) and the end of each text.
    The model learns from the rows that ``learn`` selects, or from all.
    ``score`` is the log10 probability of the text, ``base_score`` that by
    single tokens with one added to their counts, ``n_known`` the tokens that
    the learned texts have and ``train_tokens`` their number there. A null text
    counts as empty and has one token. Rows with null or repeated keys are
    scored like any other, and other columns are left out. One task handles a
    text as a whole; it needs about 20 times its size in memory.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.col(key).alias("key"), whole_text(text).cast("binary").alias("text"), F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"))
    size = own.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    buckets = -(-size // (block_bytes * BLOCKS_A_BUCKET)) or 1
    bits = min(64, size.bit_length() + SPARE_BITS)
    blocks = packed_blocks(own, block_bytes).repartition("block")  # once, for all rounds

    def known_to(block: pa.Table) -> Questions:
        rounds = [pa.Table.from_struct_array(block.column(c).combine_chunks().flatten()) for c in block.column_names if c.startswith("round")]
        return Questions(bits, pa.concat_tables(rounds).to_pandas() if rounds else None)

    def ask(block: pa.Table) -> pa.Table:
        release_memory()
        known = known_to(block)
        walk(*read_block(block), known, depth, least)
        columns = list(zip(*known.messages(buckets))) or [()] * 5
        types = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.binary())]
        return pa.table([*map(pa.array, columns, types), pa.array([block.column("block")[0].as_py()] * len(columns[0]), pa.int64())], ["kind", "level", "bucket", "keys", "sums", "block"])

    def score(block: pa.Table) -> pa.Table:
        release_memory()
        known = known_to(block)
        tokens, sizes, learned = read_block(block)
        counts, *chances = walk(tokens, sizes, learned, known, depth, least)
        starts = np.cumsum(sizes) - sizes
        base, full = (np.add.reduceat(np.log10(p), starts) for p in chances)
        seen = np.add.reduceat((counts > 0).astype("int64"), starts)
        keys = block.column("keys").combine_chunks().flatten()
        return pa.table([keys, *map(pa.array, (sizes, seen, np.full(len(sizes), known.total), base, full))], ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    question = "kind string, level int, bucket int, keys binary, sums array<binary>, block long"
    answer = "block long, kind string, level int, bucket int, answer binary, total long, distinct long"
    for number in range(depth + 1):
        asked = blocks.groupBy("block").applyInArrow(ask, question)
        found = asked.groupBy("kind", "level", "bucket").applyInPandas(lambda group: added_up(group, divergence), answer)
        heard = found.groupBy("block").agg(F.collect_list(F.struct("kind", "level", "bucket", "answer", "total", "distinct")).alias(f"round{number}"))
        blocks = blocks.join(heard, "block", "left")
    result = f"key {own.schema['key'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").applyInArrow(score, result).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out to measure the model."""
    out = held_out("doc_id", 7, 2)
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    scores = score_texts(docs, ~out)
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
