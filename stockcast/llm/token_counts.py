"""Count byte-level BPE tokens without producing token ids.

A text is cut into words by the tokenizer's split pattern. Within a word the
adjacent pair with the lowest merge rank is merged again and again: a heap
yields the pair, a linked list keeps the neighbours. The number of tokens is
the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import read_table, whole_text
from stockcast.session import ship_package

#: The split pattern of byte-level BPE, with white space spelled out as the
#: Unicode property because Python's ``\s`` holds four control characters more.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Counts of words are kept per Python worker, up to this many words.
KEPT_WORDS = 1_000_000
LONGEST_KEPT = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordCounts(dict):
    """Tokens by word, worked out when a word is first asked for."""

    def __init__(self, merges: list):
        super().__init__()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in merges)
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> int:
        count = self.merged(word.encode())
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count

    def merged(self, data: bytes) -> int:
        parts: list = [self.symbols[b] for b in data]
        n, ranks = len(parts), self.ranks
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(ranks[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has been merged since
            merges += 1
            parts[i], parts[j] = left + right, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (rank, i, parts[i], parts[k]))
            h = before[i]
            if h >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
                heapq.heappush(heap, (rank, h, parts[h], parts[i]))
        return n - merges


class TokenCounter:
    """Counts the tokens of whole texts for a ``tokenizers`` JSON file of byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.words = WordCounts(spec["model"]["merges"])
        self.split = regex.compile(SPLIT).findall
        added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def count(self, text: str) -> int:
        """An added token's string in the text is one token, as the tokenizer treats it by default."""
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.words.__getitem__, self.split(part))) for part in parts)


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    A null text counts as empty: no bytes and no tokens. Rows with a null or
    repeated key are counted like any other. Nothing is shuffled.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = load_counter(tokenizer)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.select(key, whole_text(text).alias("text")).select(
        key, F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, to plan how documents fill a context of 1,024 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents", "doc_id", "text"), path)
