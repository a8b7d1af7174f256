"""The suffix tree model, against a plain version with dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockcast.llm import language_model


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def expected(texts, learned, depth, least, divergence):
    """Score all texts with dictionaries of the words that follow each context."""
    train = [tokens_of(t) for t, l in zip(texts, learned) if l]
    counts = Counter(w for t in train for w in t)
    total = sum(counts.values())
    alone = lambda w: (counts[w] + 1) / (total + len(counts) + 1)
    follow = defaultdict(Counter)
    for t in train:
        for i, w in enumerate(t):
            for k in range(1, min(depth, i) + 1):
                follow[tuple(t[i - k : i])][w] += 1
    states = {}

    def chance(context, w):
        for start in range(len(context)):
            if (state := context[start:]) in states:
                n, types = follow[state], states[state]
                return (n[w] + types * chance(state[1:], w)) / (n.total() + types)
        return alone(w)

    for k in range(1, depth + 1):
        for context in [c for c in follow if len(c) == k]:
            after = follow[context]
            types, times = len(after), after.total()
            gain = sum(n * (math.log((n - 1) / chance(context[1:], w)) if n > 1 else math.log(types)) for w, n in after.items()) - times * math.log(times - 1 + types)
            if times >= least and gain > divergence * times:
                states[context] = types
    rows = []
    for text in texts:
        t = tokens_of(text)
        base = sum(math.log10(alone(w)) for w in t)
        full = sum(math.log10(chance(tuple(t[max(0, i - depth) : i]), w)) for i, w in enumerate(t))
        rows.append((len(t), sum(w in counts for w in t), total, base, full))
    return rows, states


@pytest.mark.parametrize("depth", [0, 1, 2, 3])
def test_scores_equal_those_of_a_plain_version(spark, depth):
    """The texts are made up of words that mostly follow each other in a fixed order."""
    chance = random.Random(3)
    words = ["The", "cat", "sat", "on", "a", "mat.", "été", "x" * 2000]
    texts = []
    for _ in range(80):
        at = [0]
        for _ in range(chance.randint(0, 60)):
            at.append((at[-1] * 2 + 1) % 7 if chance.random() < 0.7 else chance.randrange(8))
        texts.append(chance.choice([" ", "\n", "\t "]).join(words[i] for i in at))
    texts += [None, "", "  ", texts[0], texts[0], "the cat sat " * 20_000, "unseen words"]
    learned = [i % 4 > 0 and t != "unseen words" for i, t in enumerate(texts)]
    rows = [(i, t, l, 0.5) for i, (t, l) in enumerate(zip(texts, learned))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double").repartition(3)
    found = language_model.score_texts(docs, docs["learn"], depth, 5, block_bytes=3000).orderBy("doc_id").collect()
    rows, states = expected(texts, learned, depth, 5, language_model.DIVERGENCE)
    assert len(found) == len(texts) and (not depth or {len(s) for s in states} >= {1, min(depth, 2)})
    for row, wanted in zip(found, rows):
        assert tuple(row)[1:4] == wanted[:3]
        assert row.base_score == pytest.approx(wanted[3], rel=1e-9)
        assert row.score == pytest.approx(wanted[4], rel=1e-9)


def test_no_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(None, None), (None, "a b")], "doc_id long, text string")
    assert language_model.score_texts(docs.where("text = 'c'")).count() == 0
    found = language_model.score_texts(docs, docs["text"] == "c").collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in found) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]


def test_messages_take_little_more_space_than_their_numbers_need():
    draw = np.random.default_rng(5)
    small = draw.integers(-8, 8, 50_000)  # four bits each
    assert len(language_model.packed(small)) < 0.6 * len(small)
    steps = np.array([0, 1, 1 << 63, (1 << 64) - 1], "uint64")
    assert (language_model.unpacked(language_model.packed(small)) == small).all()
    assert (language_model.unpacked(language_model.packed(steps), "uint64") == steps).all()
    assert len(language_model.unpacked(language_model.packed(small[:0]))) == 0
