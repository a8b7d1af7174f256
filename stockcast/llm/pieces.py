"""Encode text into SentencePiece pieces, with the N best segmentations, and decode it back.

The pieces that match a text form a lattice over its character positions. A
forward Viterbi pass gives the best score from the start to every position.
An A* search then walks backward from the end: what it has collected plus the
Viterbi score of the position it stands on is exactly the best total it can
still reach, so whole segmentations leave the queue in order of their score.

No piece of such a vocabulary runs across the start of a word, so the lattice
falls apart into words. The forward pass runs once for each distinct beginning
of the words of a batch, which form a trie, for all nodes of a depth together.
It also tells how much the second best segmentation loses, so that only the
words of a text that change its N best segmentations need the A* search.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import read_table, release_memory, slices, whole_text
from stockcast.session import ship_package

SPACE_MARK = "▁"
#: A word with the marks before it, or marks at the end of a text.
WORDS = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
#: The N best segmentations of so many words are kept per Python worker.
KEPT_WORDS = 4096
#: Words of more characters are segmented one by one.
LONGEST = 64
#: Multiplier of the polynomial hash (modulo 2**64) of pieces and their ends.
BASE = np.uint64(0x9E3779B97F4A7C15)


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Trie:
    """The prefixes of sorted words as numbered nodes, depth by depth; node 0 is the empty one."""

    def __init__(self, words: list[str]):
        sizes = np.fromiter(map(len, words), "int64", len(words))
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64")
        starts = np.cumsum(sizes) - sizes
        self.last = np.zeros(len(words), "int64")  # the node of each whole word
        self.levels: list[tuple[int, int]] = []  # first node of each depth, and the one after the last
        parents, characters, total = [np.zeros(1, "int64")], [np.zeros(1, "uint64")], 1
        own, node = np.arange(len(words)), np.zeros(len(words), "int64")
        for depth in range(int(sizes.max(initial=0))):
            deeper = sizes[own] > depth
            own, node = own[deeper], node[deeper]
            character = text[starts[own] + depth]
            new = np.append(True, (node[1:] != node[:-1]) | (character[1:] != character[:-1]))
            parents.append(node[new])
            characters.append(character[new])
            self.levels.append((total, total + len(parents[-1])))
            node = np.cumsum(new) + total - 1
            total = self.levels[-1][1]
            self.last[own] = node
        self.parents, self.characters = np.concatenate(parents), np.concatenate(characters)


def text_hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(BASE) + ord(c) + 1) % (1 << 64)
    return value


class PieceModel:
    """The piece lattice of a SentencePiece model.

    Unigram models store log-probabilities. BPE models store merge ranks as
    negative scores; a piece of rank r then gets the log-probability of a Zipf
    law, -log(r + 1) and a constant.
    """

    def __init__(self, path: str, n_best: int):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.n_best = n_best
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.unknown = model.unk_id()
        usable = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in usable}
        if all(s <= 0 and s == int(s) for s in scores.values()):
            norm = math.log(sum(1 / (1 - s) for s in scores.values()))
            scores = {i: -math.log(1 - s) - norm for i, s in scores.items()}
        self.score: dict[str, tuple] = {p[k:]: () for p in (self.pieces[i] for i in usable) for k in range(1, len(p))}
        self.score |= {self.pieces[i]: (s, i) for i, s in scores.items()}  # and () for the mere end of a piece
        endings = sorted((text_hash(p), *(found or (-math.inf, 0))) for p, found in self.score.items())
        self.endings = np.array([h for h, *_ in endings] + [(1 << 64) - 1], "uint64")
        self.ending_scores, self.ending_ids = np.array([s for _, s, _ in endings] + [-math.inf]), np.array([i for *_, i in endings] + [0])
        self.longest = max(map(len, self.score), default=0)
        self.ranked = lru_cache(KEPT_WORDS)(self.segment)
        self.lowest = min(scores.values(), default=0.0) - 1
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.prefix = SPACE_MARK if self.encodes_dummy_prefix(model) else ""
        raw = {i: bytes([b]) for b, i in self.byte_ids.items()}
        silent = {i for i in range(size) if model.is_control(i)}
        self.raw = [raw.get(i) or (b"" if i in silent else " ⁇ ".encode() if i == self.unknown else p.replace(SPACE_MARK, " ").encode()) for i, p in enumerate(self.pieces)]

    @staticmethod
    def encodes_dummy_prefix(model) -> bool:
        """Whether the model puts a space before each text."""
        return "".join(model.encode("a", out_type=str)).startswith(SPACE_MARK)

    def character(self, char: str) -> tuple[float, tuple[int, ...]]:
        """The edge of a character that is no piece of its own: its bytes, or the unknown piece."""
        data = char.encode()
        if self.byte_ids:
            return self.lowest * len(data), tuple(self.byte_ids[b] for b in data)
        return self.lowest - 9, (self.unknown,)

    def edges(self, text: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """The lattice edges that enter a position: start, score, ids."""
        for start in range(end - 1, -1, -1):
            found = self.score.get(text[start:end])
            if found:
                yield start, found[0], found[1:]
            elif start == end - 1:
                yield start, *self.character(text[start])
            if found is None:
                return  # no piece ends like this

    def segment(self, text: str) -> list[tuple[float, tuple[int, ...]]]:
        """The N best segmentations of a text as (score, ids), best first."""
        best, entering = [0.0], [[]]
        for end in range(1, len(text) + 1):
            entering.append(list(self.edges(text, end)))
            best.append(max(best[start] + step for start, step, _ in entering[end]))
        order = count(0, -1)  # of equally good ways the latest goes on, so that ties don't pile up
        queue, found = [(-best[-1], next(order), len(text), 0.0, None)], []
        while queue and len(found) < self.n_best:
            _, _, at, behind, path = heapq.heappop(queue)
            if not at:
                ids: list[int] = []
                while path:
                    own, path = path
                    ids += own
                found.append((behind, tuple(ids)))
                continue
            for start, step, own in entering[at]:
                heapq.heappush(queue, (-round(best[start] + step + behind, 9), next(order), start, step + behind, (own, path)))
        return found

    def best_of(self, words: Numbers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The best segmentation of distinct words, by their numbers: all ids, how many each word has, scores, and losses.

        A loss is what the second best segmentation scores less. It is the
        least that any other way to enter a position on the best path loses.
        """
        usual = sorted(w for w in words if len(w) <= LONGEST)
        order = np.fromiter(map(words.__getitem__, usual), "int64", len(usual))
        trie = Trie(usual)
        best, loss, back, ids, width = self.viterbi(trie)
        scores, losses, sizes = np.zeros(len(words)), np.zeros(len(words)), np.zeros(len(words), "int64")
        total = np.zeros(len(best), "int64")
        for a, b in trie.levels:
            total[a:b] = total[back[a:b]] + width[a:b]
        scores[order], losses[order], sizes[order] = best[trie.last], loss[trie.last], total[trie.last]
        longer = {words[w]: self.ranked(w) for w in words if len(w) > LONGEST}
        for i, found in longer.items():
            scores[i], losses[i], sizes[i] = found[0][0], found[0][0] - found[1][0] if len(found) > 1 else math.inf, len(found[0][1])
        starts = np.cumsum(sizes) - sizes
        flat = np.zeros(int(sizes.sum()), "int32")
        for i, found in longer.items():
            flat[starts[i] : starts[i] + sizes[i]] = found[0][1]
        node, start = trie.last, starts[order]
        while len(node := node[(on := node > 0)]):
            start = start[on]
            for k in range(ids.shape[1]):
                some = width[node] > k
                flat[start[some] + total[back[node[some]]] + k] = ids[node[some], k]
            node = back[node]
        return flat, sizes, scores, losses

    def viterbi(self, trie: Trie) -> tuple[np.ndarray, ...]:
        """For each node of a trie, at once for all of a depth: best score, loss, the node before on the best path, and ids and their number from there."""
        size = len(trie.parents)
        best, loss, back = np.zeros(size), np.full(size, math.inf), np.zeros(size, "int64")
        ids, width, hashes = np.zeros((size, 4), "int32"), np.ones(size, "int64"), np.zeros(size, "uint64")
        single = {c: self.character(chr(c)) for c in np.unique(trie.characters[1:]).tolist() if not self.score.get(chr(c))}
        for depth, (a, b) in enumerate(trie.levels, 1):
            hashes[a:b] = hashes[trie.parents[a:b]] * BASE + trie.characters[a:b] + np.uint64(1)
            first, second = np.full(b - a, -math.inf), np.full(b - a, -math.inf)
            for i in np.flatnonzero(np.isin(trie.characters[a:b], list(single))).tolist():
                step, own = single[int(trie.characters[a + i])]
                first[i], back[a + i], width[a + i] = best[trie.parents[a + i]] + step, trie.parents[a + i], len(own)
                ids[a + i, : len(own)] = own
            live = before = np.arange(a, b)
            for length in range(1, min(depth, self.longest) + 1):
                before = trie.parents[before]
                ending = hashes[live] - hashes[before] * np.uint64(pow(int(BASE), length, 1 << 64))
                at = np.searchsorted(self.endings, ending)
                known = self.endings[at] == ending
                live, before, at = live[known], before[known], at[known]
                score, place = best[before] + self.ending_scores[at], live - a
                better = score > first[place]
                second[place] = np.where(better, first[place], np.maximum(second[place], score))
                found = live[better]
                first[found - a], back[found], ids[found, 0], width[found] = score[better], before[better], self.ending_ids[at[better]], 1
            best[a:b], loss[a:b] = first, np.minimum(loss[back[a:b]], first - second)
        return best, loss, back, ids, width

    def n_best_of(self, words: list[str], scores: np.ndarray, losses: np.ndarray) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
        """The N best segmentations of a text as (score, ids of the words that differ from the best one).

        Only the N - 1 words that lose least by a change can differ from the
        best segmentation in any of them. They are combined one by one.
        """
        combined: list[tuple[float, tuple]] = [(0.0, ())]
        for i in np.argsort(losses, kind="stable")[: self.n_best - 1].tolist():
            changes = [(scores[i] - s, ((i, r),) if r else ()) for r, (s, _) in enumerate(self.ranked(words[i]))]
            combined = heapq.nsmallest(self.n_best, ((a + b, x + y) for a, x in combined for b, y in changes))
        total = float(scores.sum())
        return [(total - lost, {i: self.ranked(words[i])[r][1] for i, r in changes}) for lost, changes in combined]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, list[float], list[list[dict]]]]:
        """Per text: ids of the best segmentation, scores of the N best, and what the others change.

        A change puts other ``ids`` in the place of the ``size`` ids from
        ``at``. The changes of a segmentation are listed from the last to the
        first, so that they can be made in this order.
        """
        words = Numbers()
        numbers = [np.array(list(map(words.__getitem__, WORDS.findall(self.prefix + t.replace(" ", SPACE_MARK)))) if t else [], "int64") for t in texts]
        ids, sizes, scores, losses = self.best_of(words)
        starts, names = np.cumsum(sizes) - sizes, list(words)
        for own in numbers:
            size = sizes[own]
            ends = np.cumsum(size)
            best = ids[np.arange(size.sum()) + np.repeat(starts[own] - (ends - size), size)]
            nearest = np.argpartition(losses[own], self.n_best - 1)[: self.n_best] if len(own) > self.n_best else np.arange(len(own))
            ranked = self.n_best_of([names[i] for i in own[nearest]], scores[own[nearest]], losses[own[nearest]])
            rest = float(scores[own].sum() - scores[own[nearest]].sum())
            changes = [[{"at": int(ends[i] - size[i]), "size": int(size[i]), "ids": new} for i, new in sorted(((nearest[i], new) for i, new in c.items()), reverse=True)] for _, c in ranked[1:]]
            yield best, [rest + s for s, _ in ranked], changes

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_model(path: str, n_best: int) -> PieceModel:
    return PieceModel(path, n_best)


def encode_pieces(docs: DataFrame, model: str, n_best: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``ids`` of the best segmentation, ``n_pieces``, ``scores``, ``others`` and ``restored``.

    ``scores`` holds the log-probabilities of the ``n_best`` best segmentations
    of the whole text, best first (fewer if it has fewer). ``others`` tells for
    all but the first how their ids differ; ``segmentation`` gives them in full.
    ``restored`` tells whether decoding ``ids`` gives the text back. A null text
    counts as empty: no ids, one score of 0. Spaces at the ends and repeated
    spaces are kept. Rows with null or repeated keys are encoded like any other;
    other columns are left out. Texts are never cut, so one task holds the
    longest as a whole.
    """
    ship_package(docs.sparkSession)
    change = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_model(model, n_best)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts):
                ids, scores, others = zip(*known.encode(texts[part]))
                restored = [known.decode(i) == t for i, t in zip(ids, texts[part])]
                counts = np.array([len(i) for i in ids], "int32")
                ends = np.concatenate([[0], np.cumsum(counts)]).astype("int32")
                columns = [
                    batch.column(0)[part], pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(counts), pa.array(scores, pa.list_(pa.float64())),
                    pa.array(others, pa.list_(pa.list_(change))), pa.array(restored),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "ids", "n_pieces", "scores", "others", "restored"])
        release_memory()

    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    others = "array<array<struct<at:int,size:int,ids:array<int>>>>"
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, n_pieces int, scores array<double>, others {others}, restored boolean"
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def segmentation(rank: int, ids: str = "ids", others: str = "others") -> Column:
    """The ids of a text's segmentation of a rank, from 0 for the best; null if the text has fewer."""
    if not rank:
        return F.col(ids)
    put = lambda all_ids, c: F.concat(F.slice(all_ids, F.lit(1), c["at"]), c["ids"], F.slice(all_ids, c["at"] + c["size"] + 1, F.size(all_ids)))
    return F.aggregate(F.get(others, F.lit(rank - 1)), F.col(ids), put)


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the decoded text of a column of id arrays; a null array gives a null text."""

    ship_package(encoded.sparkSession)

    @F.pandas_udf("string")
    def decode(column):
        known = load_model(model, 1)
        return column.map(lambda x: None if x is None else known.decode(np.asarray(x, "int64")))

    return encoded.withColumn(text, decode(ids))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids, ready for training, with its four best segmentations."""
    return encode_pieces(read_table(spark, data_dir, "documents", "doc_id", "text"), model or default_model())
