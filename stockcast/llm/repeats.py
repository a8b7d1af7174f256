"""Remove passages that an earlier document already has, byte for byte.

A suffix array of the whole corpus would bring equal passages together, but it
fits on no machine. Prefix-free parsing cuts the text into phrases at places
that a rolling hash chooses, sorts the suffixes of the distinct phrases, and
carries that order over to the corpus by the parse, the list of where each
phrase occurs. Here it is done with bounded tasks:

* The trigger of a 50-byte string is the smallest rolling hash in it. A phrase
  is a run of such strings with one trigger, so equal strings always lie in
  phrases with equal triggers, and the triggers deal the phrases into buckets.
* Phrases reach 49 bytes into the next one. The suffixes of the dictionary thus
  hold all 50 bytes that count, and no suffix array of the parse is needed to
  order them further.
* First only the triggers travel. Phrases follow if their trigger also occurs
  in another document, each distinct one once for a block of documents.
* At the edges of a passage that many documents share, nearly every document
  has another phrase with the same trigger. The strings of such a trigger are
  dealt on by their own hash, each distinct one once for a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import read_table, release_memory, whole_text
from stockcast.session import ship_package

#: About how many bytes of text a task handles at a time.
BLOCK_BYTES = 2_000_000
#: The strings of so many positions are hashed at once.
PART_BYTES = 1 << 18
#: A trigger with so many phrases has its strings dealt out one by one.
HOT_PHRASES = 10_000
#: Multiplier of the rolling hash (modulo 2**64), an odd number without pattern.
BASE = 0x9E3779B97F4A7C15
RUN = np.dtype([("start", "<u4"), ("length", "<u4"), ("owner", "<i8")])
COUNT = np.dtype([("trigger", "<u4"), ("phrases", "<u4")])
LAST = np.iinfo("int64").max


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of the ``width`` bytes from each position, built from those of half the width."""
    with np.errstate(over="ignore"):
        parts, size, step = [], 1, data.astype("uint64") + np.uint64(1)
        while True:
            if width & size:
                parts.append((size, step))
            if size * 2 > width:
                break
            step = step[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + step[size:]
            size *= 2
        size, total = parts.pop()
        count = len(data) - width + 1
        total, at = total[:count].copy(), size
        while parts:
            size, step = parts.pop()
            total *= np.uint64(pow(BASE, size, 1 << 64))
            total += step[at : at + count]
            at += size
        total ^= total >> np.uint64(32)
        total *= np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return total


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def in_parts(data: np.ndarray, size: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Apply a function of each string of ``size`` bytes to a part of the data at a time, as it needs many times their memory."""
    out = np.empty(len(data) - size + 1, "uint64")
    for start in range(0, len(out), PART_BYTES):
        out[start : start + PART_BYTES] = work(data[start : start + PART_BYTES + size - 1])
    return out


def string_positions(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of ``counts`` consecutive strings from each start."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class Block:
    """Some documents as one array of bytes, cut into phrases. Documents are in order of their id."""

    def __init__(self, texts: pd.DataFrame, size: int):
        release_memory()
        self.size = size
        self.rows = texts.sort_values("id", kind="stable")
        encoded = [t.encode() for t in self.rows["text"]]
        self.bytes = b"".join(encoded)
        self.data = np.frombuffer(self.bytes, "uint8")
        self.lengths = np.fromiter(map(len, encoded), "int64", len(encoded))
        self.ends = np.cumsum(self.lengths)
        self.ids = self.rows["id"].to_numpy("int64")
        if len(self.data) < size:
            self.starts = self.counts = np.zeros(0, "int64")
            self.triggers = np.zeros(0, "uint64")
            self.docs = self.starts
            return
        gram = max(1, size // 2 - 1)
        low = in_parts(self.data, size, lambda part: sliding_minimum(rolling_hash(part, gram), size - gram + 1))
        fits = np.ones(len(low), bool)  # strings that end within their document
        for end in self.ends[:-1].tolist():
            fits[max(0, end - size + 1) : end] = False
        first = fits.copy()
        first[1:] &= ~fits[:-1] | (low[1:] != low[:-1])
        self.starts = np.flatnonzero(first)
        stops = np.flatnonzero(fits & np.append(first[1:] | ~fits[1:], True)) + 1
        self.counts = stops - self.starts
        self.triggers = low[self.starts]
        self.docs = np.searchsorted(self.ends, self.starts, side="right")

    def keys(self, buckets: int) -> np.ndarray:
        """Bucket and 32 more bits of each phrase's trigger."""
        return (self.triggers % np.uint64(buckets)) << np.uint64(32) | self.triggers >> np.uint64(32)

    def phrase(self, i: int) -> bytes:
        start = int(self.starts[i])
        return self.bytes[start : start + int(self.counts[i]) + self.size - 1]


def by_bucket(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Buckets in sorted keys, with where each one's keys are."""
    buckets = (keys >> np.uint64(32)).astype("int64")
    cuts = np.append(np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])), len(keys)) if len(keys) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(buckets[a]), slice(int(a), int(b))


def send_triggers(block: Block, buckets: int) -> list[tuple]:
    """The block's distinct triggers by bucket, and how many phrases those with several have.

    Triggers of several documents are sent twice.
    """
    keys = block.keys(buckets)
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], block.docs[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, "int64")
    phrases = np.diff(np.append(first, len(keys)))
    last = first + phrases - 1
    several = keys[first][phrases > 1]
    counts = np.zeros(len(several), COUNT)
    counts["trigger"], counts["phrases"] = several.astype("<u4"), phrases[phrases > 1]
    keys = np.repeat(keys[first], 1 + (docs[first] != docs[last])) if len(keys) else keys
    out = []
    for bucket, part in by_bucket(keys):
        own = slice(*np.searchsorted(several, np.array([bucket << 32, (bucket + 1) << 32], "uint64")))
        out.append((bucket, keys[part].astype("<u4").tobytes(), counts[own].tobytes()))
    return out


def shared_triggers(group: pd.DataFrame, hot: int = HOT_PHRASES) -> pd.DataFrame:
    """Of one bucket: for each block, those of its triggers that occur in more than one document, and the hot ones of them."""
    own = [np.unique(np.frombuffer(v, "<u4")) for v in group["sent"]]
    values, counts = np.unique(np.concatenate([np.frombuffer(v, "<u4") for v in group["sent"]]), return_counts=True)
    several = np.concatenate([np.frombuffer(v, COUNT) for v in group["counts"]])
    phrases = counts + np.bincount(np.searchsorted(values, several["trigger"]), several["phrases"], len(values))
    shared, crowded = values[counts > 1], values[(counts > 1) & (phrases >= hot)]
    back = [np.intersect1d(v, shared, assume_unique=True).tobytes() for v in own]
    dealt_on = [np.intersect1d(v, crowded, assume_unique=True).tobytes() for v in own]
    out = pd.DataFrame({"block": group["block"].to_numpy(), "bucket": group["bucket"].to_numpy(), "shared": back, "hot": dealt_on})
    return out[out["shared"].map(len) > 0]


def send_phrases(block: Block, shared: pd.DataFrame, buckets: int) -> list[tuple]:
    """The block's distinct phrases with shared triggers, by bucket: text, lengths, starts and first documents.

    Of hot triggers the distinct strings are sent instead, each as a phrase of
    its own to the bucket that its hash names.
    """
    if not len(shared):
        return []
    wanted, hot = (np.concatenate([np.frombuffer(v, "<u4").astype("uint64") | np.uint64(b << 32) for b, v in zip(shared["bucket"], shared[c])]) for c in ("shared", "hot"))
    keys = block.keys(buckets)
    first: dict[bytes, int] = {}
    for i in map(int, np.flatnonzero(np.isin(keys, wanted))):
        first.setdefault(block.phrase(i), i)
    index = np.fromiter(first.values(), "int64", len(first))
    crowded = np.isin(keys[index], hot)
    strings: dict[bytes, int] = {}
    for i in index[crowded].tolist():
        phrase, start = block.phrase(i), int(block.starts[i])
        for at in range(len(phrase) - block.size + 1):
            strings.setdefault(phrase[at : at + block.size], start + at)
    phrases = [p for p, c in zip(first, crowded.tolist()) if not c] + list(strings)
    own = np.fromiter(strings.values(), "int64", len(strings))
    targets = keys[index[~crowded]] >> np.uint64(32)
    if len(own):
        targets = np.append(targets, rolling_hash(block.data, block.size)[own] % np.uint64(buckets))
    starts = np.append(block.starts[index[~crowded]], own)
    order = np.argsort(targets, kind="stable")
    ids = block.ids[np.searchsorted(block.ends, starts, side="right")]
    out = []
    for bucket, part in by_bucket(targets[order] << np.uint64(32)):
        texts = [phrases[i] for i in order[part]]
        out.append((bucket, b"".join(texts), np.array([len(t) for t in texts], "<u4").tobytes(), starts[order[part]].astype("<u4").tobytes(), ids[order[part]].tobytes()))
    return out


def smallest_of_equal(data: np.ndarray, at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For the string of ``size`` bytes at each position, the smallest value that an equal one has.

    Strings whose hash is unique keep their value; the others are put in the
    order of a suffix array, in which equal ones are neighbours.
    """
    hashes = in_parts(data, size, lambda part: rolling_hash(part, size))[at]
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    found = order[np.append(same, False) | np.append(False, same)]
    if len(found):
        offsets = [*range(0, size - 7, 8), size - 8] if size >= 8 else range(size)
        width = 8 if size >= 8 else 1
        words = [np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, width)[at[found] + o]).view(f">u{width}").ravel() for o in offsets]
        suffixes = np.lexsort(words[::-1])
        found = found[suffixes]
        starts = np.flatnonzero(np.append(True, np.any([w[suffixes][1:] != w[suffixes][:-1] for w in words], axis=0)))
        values[found] = np.repeat(np.minimum.reduceat(values[found], starts), np.diff(np.append(starts, len(found))))
    return values


def first_owners(phrases: list[bytes], owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per string of ``size`` bytes in distinct phrases, the smallest owner of a phrase that holds it.

    Also returns where the strings of each phrase begin.
    """
    data = np.frombuffer(b"".join(phrases) + bytes(8), "uint8")
    lengths = np.fromiter(map(len, phrases), "int64", len(phrases))
    counts = lengths - size + 1
    at = string_positions(np.cumsum(lengths) - lengths, counts)
    return smallest_of_equal(data, at, np.repeat(owners, counts), size), np.cumsum(counts) - counts


def find_owners(group: pd.DataFrame, size: int) -> pd.DataFrame:
    """Of one bucket: for each block, the runs of strings that an earlier document has than the first in the block."""
    release_memory()
    dictionary: dict[bytes, int] = {}
    owners: list[int] = []
    parse = []
    for text, lengths, ids in zip(group["text"], group["lengths"], group["ids"]):
        stops = np.cumsum(np.frombuffer(lengths, "<u4").astype("int64")).tolist()
        own = np.frombuffer(ids, "int64")
        numbers = []
        for start, stop, owner in zip([0, *stops], stops, own.tolist()):
            number = dictionary.setdefault(text[start:stop], len(owners))
            if number == len(owners):
                owners.append(owner)
            elif owner < owners[number]:
                owners[number] = owner
            numbers.append(number)
        parse.append((np.array(numbers), own))
    phrases = list(dictionary)
    firsts, begins = first_owners(phrases, np.array(owners), size)
    counts = np.fromiter(map(len, phrases), "int64", len(phrases)) - size + 1
    out = []
    for block, starts, (numbers, own) in zip(group["block"], group["starts"], parse):
        n = counts[numbers]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = firsts[np.repeat(begins[numbers], n) + inside]
        at = np.repeat(np.frombuffer(starts, "<u4").astype("int64"), n) + inside
        earlier = np.flatnonzero(first < np.repeat(own, n))
        if len(earlier):
            at, first = at[earlier], first[earlier]
            cuts = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + 1) | (first[1:] != first[:-1])))
            runs = np.zeros(len(cuts), RUN)
            runs["start"], runs["owner"] = at[cuts], first[cuts]
            runs["length"] = np.diff(np.append(cuts, len(at)))
            out.append((block, runs.tobytes()))
    return pd.DataFrame(out, columns=["block", "runs"])


def whole_characters(kept: bytes, spans: list[dict]) -> str:
    """The kept bytes as text, without the parts of characters that the removed spans left at their edges."""
    parts, at, removed = [], 0, 0
    for span in spans:
        parts.append(kept[at : span["start"] - removed])
        at = span["start"] - removed
        removed += span["stop"] - span["start"]
    return "".join(p.decode("utf-8", "ignore") for p in [*parts, kept[at:]])


def cut_repeats(block: Block, runs: pd.DataFrame, as_text: bool) -> pd.DataFrame:
    """The block's documents with the spans to remove and what stays."""
    owner = np.full(len(block.data), LAST)
    for start, length, first in np.concatenate([np.frombuffer(r, RUN) for r in runs["runs"]]).tolist() if len(runs) else ():
        owner[start : start + length] = first
    if len(block.starts):  # what the block has more than once was sent once
        at = string_positions(block.starts, block.counts)
        owner[at] = smallest_of_equal(block.data, at, np.minimum(owner[at], np.repeat(block.ids[block.docs], block.counts)), block.size)
    removed = np.flatnonzero(owner < np.repeat(block.ids, block.lengths))
    change = np.zeros(len(block.data) + 1, "int32")
    np.add.at(change, removed, 1)
    np.add.at(change, removed + block.size, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans, kept = [], []
    for start, end in zip(block.ends - block.lengths, block.ends):
        own = gone[start:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype("int8")))
        spans.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
        kept.append(block.data[start:end][~own].tobytes())
    out = block.rows[["row"]].assign(n_bytes=block.lengths, spans=spans)
    return out.assign(kept=[whole_characters(k, s) for k, s in zip(kept, spans)] if as_text else kept)


def remove_repeats(docs: DataFrame, size: int = 50, key: str = "doc_id", text: str = "text", as_text: bool = False, block_bytes: int = BLOCK_BYTES, hot: int = HOT_PHRASES) -> DataFrame:
    """Per row: its columns but for the text, ``n_bytes``, ``spans`` to remove and what is ``kept``.

    Removed is every byte covered by a ``size``-byte string that also starts in
    a document with a smaller key; texts are compared as UTF-8 and as they came
    in, not as they are left. A span has the offsets ``start`` and ``stop``.
    ``kept`` has bytes, or with ``as_text`` a text, without what is left of
    characters that were cut in half. A null text counts as empty. Rows that
    share a key don't take from each other; a null key counts as the largest.
    Columns called like one of the results are left out. A text is never split:
    the task that holds it needs about 50 times its size in memory.
    """
    ship_package(docs.sparkSession)
    carried = [c for c in docs.columns if c not in (text, "n_bytes", "spans", "kept")]
    row = F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row")
    own = docs.select(row, F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("id"), whole_text(text).alias("text"))
    blocks = max(1, -(-(own.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    dealt = own.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).groupBy("block")

    def triggers(texts: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(send_triggers(Block(texts, size), blocks), columns=["bucket", "sent", "counts"])
        return out.assign(block=texts["block"].iloc[0])

    def phrases(texts: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(send_phrases(Block(texts, size), shared, blocks), columns=["bucket", "text", "lengths", "starts", "ids"])
        return out.assign(block=texts["block"].iloc[0])

    sent = dealt.applyInPandas(triggers, "bucket int, sent binary, counts binary, block int")
    shared = sent.groupBy("bucket").applyInPandas(lambda group: shared_triggers(group, hot), "block int, bucket int, shared binary, hot binary")
    pieces = dealt.cogroup(shared.groupBy("block")).applyInPandas(phrases, "bucket int, text binary, lengths binary, starts binary, ids binary, block int")
    owners = pieces.groupBy("bucket").applyInPandas(lambda group: find_owners(group, size), "block int, runs binary")
    result = f"row {own.schema['row'].dataType.simpleString()}, n_bytes long, spans array<struct<start:int,stop:int>>, kept {'string' if as_text else 'binary'}"
    cut = dealt.cogroup(owners.groupBy("block")).applyInPandas(lambda texts, runs: cut_repeats(Block(texts, size), runs, as_text), result)
    return cut.select("row.*", "n_bytes", "spans", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What exact removal of repeated passages takes from each document, and a digest of what stays."""
    cut = remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
