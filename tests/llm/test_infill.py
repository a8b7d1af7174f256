"""Rearranging texts for infilling, against a plain version on strings."""

import hashlib
import re

import numpy as np
import pytest

from stockcast.llm import infill

#: Made up for the test: markers in texts, characters of one to four bytes, and a very long text.
TEXTS = [None, "", "a", "two words", "é", "🦙 llama 中文 naïve", "has <M> inside", "<P", "x" * 3000, "ab1 " * 50_000, "two words", "l'été <S", "\n\n"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, form string, n double")


def expected(key, text, by_words):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]" if by_words else r"(?s).", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("by_words", [True, False])
def test_rearranged_texts_equal_a_plain_version_and_can_be_restored(spark, by_words):
    texts = TEXTS * 12
    found = infill.fill_in_middle(documents(spark, texts), by_words=by_words).withColumn("back", infill.original_text()).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:6] == expected(row.doc_id, texts[row.doc_id], by_words)
        assert row.back == (texts[row.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_rows_without_a_key_and_an_empty_table(spark):
    rows = [(None, "one two"), (None, "one two"), (None, None)]
    found = infill.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), rearranged=100).collect()
    assert len(found) == 3 and len({r.output for r in found if r.n}) == 1
    assert infill.fill_in_middle(documents(spark, [])).count() == 0


def test_code_points_and_bytes_convert_both_ways():
    text = "aé中🦙b" * 3
    characters = infill.Characters(np.frombuffer(text.encode(), "uint8"))
    points = np.arange(len(text) + 1)
    offsets = np.array([len(text[:i].encode()) for i in points])
    assert characters.count == len(text)
    assert (characters.to_bytes(points) == offsets).all() and (characters.to_points(offsets) == points).all()
