"""Near-duplicate operators against brute force on small rows."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockcast.llm import components, near_vectors, repeats, simhash


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (5, 3), (3, 5), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    usable = [(a, b) for a, b in links if a is not None and a != b]
    assert found == smallest_reachable({n for pair in usable for n in pair}, usable)


def test_fingerprint_links_miss_no_pair_and_repeat_none(spark):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 300, dtype="uint64")
    for _ in range(5):
        near = prints[:300].copy()
        for i in range(300):
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                near[i] ^= np.uint64(1 << int(bit))
        prints = np.concatenate([prints, near])
    prints = np.unique(prints)
    rows = spark.createDataFrame([(int(p),) for p in prints.view("int64")], "fp long")
    found = sorted(tuple(r) for r in simhash.fingerprint_links(rows, 4).collect())
    signed = prints.view("int64")
    expected = [(int(signed[i]), int(signed[j])) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints) <= 4) if signed[i] < signed[j]]
    assert found == sorted(expected)


def test_near_duplicate_texts_share_their_first_key(spark):
    rng = random.Random(1)
    long = " ".join(rng.choices(["ab", "cd", "ef", "gh", "ij", "kl"], k=900))
    rows = [(5, long), (2, long.upper()), (9, long + " end"), (7, None), (3, " \n"), (1, "other words here now"), (4, "other words here now")]
    found = {r.doc_id: (r.fp, r.component) for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: c for i, (_, c) in found.items()} == {5: 2, 2: 2, 9: 2, 7: 3, 3: 3, 1: 1, 4: 1}
    assert found[7][0] == 0
    word_hash = spark.range(1).select(F.xxhash64(F.lit("other words here now"))).first()[0]
    assert found[1][0] == word_hash


def cut_by_hand(rows, size):
    first, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        for p in range(len(data) - size + 1):
            first.setdefault(data[p : p + size], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - size + 1):
            if first[data[p : p + size]] < i:
                gone[p : p + size] = b"\1" * size
        out[i] = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest(), sum(gone)
    return out


@pytest.mark.parametrize("size", [9, 17, 50])
def test_repeats_are_cut_as_by_hand(spark, size):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(["ab", "é", "x", "a" * 10], k=rng.randint(0, 60)))) for i in range(60)]
    rows += [(100, None), (101, "a" * 500), (102, "a" * 90), (103, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("kept as it is"))
    found = repeats.remove_repeats(docs, size, block_bytes=700).collect()
    assert {r.doc_id: (hashlib.sha256(bytes(r.kept)).hexdigest(), sum(s.stop - s.start for s in r.spans)) for r in found} == cut_by_hand(rows, size)
    assert {r.row for r in found} == {"kept as it is"}


def texts_around_a_passage(count):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=120)) + "-" * 70
    return [(i, "".join(rng.choices("ijklmnop ", k=80)) + passage * (i % 3 > 0) + "".join(rng.choices("ijklmnop ", k=80))) for i in range(count)]


@pytest.mark.parametrize("hot", [2, 40])
def test_a_passage_of_many_documents_is_cut_as_by_hand(spark, hot):
    rows = texts_around_a_passage(90)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=4000, hot=hot).collect()
    assert {r.doc_id: (hashlib.sha256(bytes(r.kept)).hexdigest(), sum(s.stop - s.start for s in r.spans)) for r in found} == cut_by_hand(rows, 50)


def test_edges_of_a_common_passage_are_spread_over_the_buckets():
    buckets, rows = 16, pd.DataFrame(texts_around_a_passage(1600), columns=["id", "text"])
    blocks = [repeats.Block(rows[rows["id"] % buckets == b], 50) for b in range(buckets)]
    sent = pd.DataFrame([(b, *row) for b, block in enumerate(blocks) for row in repeats.send_triggers(block, buckets)], columns=["block", "bucket", "sent", "counts"])
    shared = pd.concat([repeats.shared_triggers(group, 100) for _, group in sent.groupby("bucket")])
    sizes = [0] * buckets
    for b, block in enumerate(blocks):
        for bucket, text, *_ in repeats.send_phrases(block, shared[shared["block"] == b], buckets):
            sizes[bucket] += len(text)
    assert 0 < max(sizes) < 2 * sum(sizes) / buckets


def test_near_vectors_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    vectors = (base[rng.integers(0, 12, 150)] + rng.normal(size=(150, 16)) * 0.12).astype("float32")
    labels = rng.integers(0, 3, 150)
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, labels))]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [None] * 16, 0), (205, [], 0)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), tile=20).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = [(i, j) for i in range(150) for j in range(150) if i != j and labels[i] == labels[j] and units[i] @ units[j] >= 0.93]
    root = smallest_reachable(range(150), links)
    assert links and all((found[i].n_links, found[i].component) == (sum(a == i for a, _ in links), root[i]) for i in range(150))
    assert all((found[i].n_links, found[i].component, found[i].kept) == (0, i, True) for i, *_ in odd)
