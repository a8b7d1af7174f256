"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the
middle is moved to the end, behind markers. Cuts are found in the UTF-8 bytes,
while lengths and cuts by character count code points. Most text is ASCII,
where the two agree, so only the exceptions are indexed: where the multibyte
characters stand and how many bytes they have had too many so far. A binary
search in this short list turns code points into bytes and back; everything
between two exceptions is plain addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import read_table, whole_text
from stockcast.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many are rearranged, and of 100 of these, so many have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])


class Characters:
    """Where the code points of a UTF-8 text lie, from an index of its multibyte characters alone."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)  # first bytes of the multibyte characters
        first = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.points = self.bytes - self.excess[:-1]
        self.count = len(data) - int(self.excess[-1])

    def to_bytes(self, points: np.ndarray) -> np.ndarray:
        """Byte offsets of code points."""
        return points + self.excess[np.searchsorted(self.points, points)]

    def to_points(self, offsets: np.ndarray) -> np.ndarray:
        """Code points that begin at byte offsets."""
        return offsets - self.excess[np.searchsorted(self.bytes, offsets)]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets of the units of a text: runs of ASCII letters, and all other characters one by one."""
    letters = LETTER[data]
    starts = data & 0xC0 != 0x80
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return np.flatnonzero(starts)


def cut_in_three(text: bytes, first: int, second: int, by_words: bool) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of units, and the ends of prefix, middle and suffix in bytes and in code points.

    The two random numbers choose among all places between units, both ends included.
    """
    data = np.frombuffer(text, "uint8")
    characters = Characters(data)
    starts = word_starts(data) if by_words else None
    units = len(starts) if by_words else characters.count
    cuts = np.sort([first % (units + 1), second % (units + 1), units])
    ends = np.append(starts, len(data))[cuts] if by_words else characters.to_bytes(cuts)
    return units, ends, characters.to_points(ends)


def random_numbers(key: str, seed: int) -> list[Column]:
    """Four numbers of 32 bits that depend on the seed and a row's key; a null key counts as the empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, by_words: bool = True, seed: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: the key, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Form ``psm`` is prefix, suffix, middle, each behind its marker; ``spm`` has
    the suffix first. ``plain`` texts stay as they are and have null lengths:
    ``100 - rearranged`` percent of all, empty texts, and those that contain a
    marker. A null text counts as empty. Cuts lie between words or other
    characters, or with ``by_words=False`` between any two characters. Rows
    with equal keys get the same random numbers, whatever their text. Other
    columns are left out, and nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    prefix, suffix, middle = markers

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for whole, a, b, chance, order in zip(*(batch.column(i).to_pylist() for i in range(1, 6))):
                units, ends, points = cut_in_three(whole, a, b, by_words)
                if not whole or chance % 100 >= rearranged or any(m in whole for m in markers):
                    rows.append((units, "plain", None, None, whole))
                    continue
                start, stop = ends[:2].tolist()
                first, second = prefix + whole[:start], suffix + whole[stop:]
                form = "spm" if order % 100 < suffix_first else "psm"
                parts = (second, first) if form == "spm" else (first, second)
                rows.append((units, form, int(points[0]), int(points[1] - points[0]), b"".join([*parts, middle, whole[start:stop]])))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(key).alias("key"), whole_text(text).cast("binary").alias("text"), *(h.alias(f"h{i}") for i, h in enumerate(random_numbers(key, seed))))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output binary"
    found = rows.mapInArrow(rearrange, schema)
    return found.select(F.col("key").alias(key), "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def original_text(output: str = "output", form: str = "form") -> Column:
    """A column with the text that a rearranged one came from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the first part is what lies before the first marker: nothing
    return F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document as rearranged for infilling and as restored from that."""
    found = fill_in_middle(read_table(spark, data_dir, "documents", "doc_id", "text"))
    digest = lambda column: F.sha2(column.cast("binary"), 256)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(original_text()).alias("restored_sha256"))
