"""What the text operators share: reading tables, word patterns and hold-out rules."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.session import ship_package

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table; the package is made importable for Python stages."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def whole_text(name: str = "text") -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the test part: CRC-32 of its key as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def slices(texts: list, max_chars: int = 1 << 22) -> Iterator[slice]:
    """Cut a batch of texts into consecutive slices of about ``max_chars`` characters.

    A longer text forms a slice of its own, so no text is ever cut.
    """
    start, before = 0, 0
    for i, total in enumerate(accumulate(map(len, texts))):
        if total - before > max_chars and i > start:
            yield slice(start, i)
            start, before = i, total - len(texts[i])
    if start < len(texts):
        yield slice(start, len(texts))


def release_memory() -> None:
    """Give freed memory back to the system, as Spark keeps Python workers, and what they hold, for later tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)
