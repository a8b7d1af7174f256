"""Spelling variants, against a plain version that compares all words with all others."""

import random
import re
from collections import Counter

import pytest

from stockcast.llm import spelling


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts, shortest, least, times):
    ascii_lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", ascii_lower(t)) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("times", [2, 10])
def test_variants_equal_a_comparison_of_all_words(spark, times):
    """The words are made up of few letters, so that many are near, with runs of equal letters and a very long one."""
    chance = random.Random(7)
    words = ["".join(chance.choices("abé", k=chance.randint(2, 6))) for _ in range(150)] + ["aaaa", "aaaaa", "b" * 3000, "b" * 2999]
    texts = [" ".join(chance.choices(words, [1 / (i + 1) for i in range(len(words))], k=100)) for _ in range(60)]
    texts += [None, "", "ABA ab×a", "É" * 9, texts[0], *["b" * 3000 + "," + "b" * 2999] * 3]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(5)
    found = spelling.spelling_variants(docs, 3, 2, times).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(texts, 3, 2, times)


def test_no_words(spark):
    for rows in ([], [(None,), ("",), ("a b c",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0
