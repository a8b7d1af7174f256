"""Classifiers, fingerprints, mixing, empty tables and the whole pipeline."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from stockcast.llm import fingerprints, html_text, mixing, near_vectors, pieces, quality, repeats, simhash, token_counts, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(count, slip=lambda word, rng: word, seed=0):
    """Texts of invented words; every second one holds invented insults, which ``slip`` may misspell."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(400)]
    for i in range(count):
        text = rng.choices(words, k=60)
        if i % 2:
            for at in rng.sample(range(60), 5):
                text[at] = slip(rng.choice(["grumblefink", "wobblehead", "snortbucket"]), rng)
        yield i, " ".join(text), i % 2


def test_toxicity_knows_misspelt_words(spark):
    def slip(word, rng):
        at = rng.randrange(1, len(word) - 1)
        return word[:at] + word[at + 1 :]

    seen, unseen = list(made_up_texts(1000)), list(made_up_texts(100, slip))
    model = toxicity.fit_toxicity([t for _, t, _ in seen], np.array([y for *_, y in seen]), {0: 0.5, 1: 0.5})
    scores = toxicity.toxicity_scores([t for _, t, _ in unseen], model)
    toxic, clean = scores[1::2], scores[::2]
    assert (toxic[:, None] > clean).mean() >= 0.95  # how often a misspelt insult outranks a clean text


@pytest.mark.parametrize("score, label", [(quality.quality_score, "quality"), (toxicity.toxicity_score, "toxic")])
def test_scores_follow_the_labels_on_held_out_texts(spark, score, label):
    rows = list(made_up_texts(240))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], f"doc_id long, {label} int")
    found = docs.select("doc_id", score(docs, labels, labels["doc_id"] < 160).alias("score")).collect()
    assert len(found) == 242 and all(0 <= r.score <= 1 for r in found)
    tested = [(r.score >= 0.5) == r.doc_id % 2 for r in found if r.doc_id is not None and 160 <= r.doc_id < 240]
    assert sum(tested) >= 0.95 * len(tested)


def digests_by_hand(terms, lexicon):
    """The digests of a set of words: one for each density and subset of which it has a lexicon term."""
    hashes = [xxhash.xxh64_intdigest(t.encode(), seed=42) for t in terms & lexicon]
    found = []
    for density in range(fingerprints.DENSITIES):
        for subset in range(fingerprints.SUBSETS):
            chosen = [h for h in hashes if h % 32 == subset and (h >> 8) % 4**density == 0]
            digest = 42
            for h in sorted(chosen):
                digest = xxhash.xxh64_intdigest((h % 32 << 59 | h >> 5).to_bytes(8, "little"), seed=digest)
            if chosen:
                found.append((density * 32 + subset) * 65536 + digest % 65536)
    return sorted(found)


def test_fingerprints_hash_the_sorted_terms_of_each_subset(spark):
    words = [f"word{i}" for i in range(3000)]
    rows = [(1, words[:2000]), (2, words[500:2500] * 2), (3, ["unknown"]), (4, []), (5, words[7:8])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "id long, text string").select("id", fingerprints.terms_of("text").alias("terms"))
    lexicon = set(words[::2])
    known = spark.createDataFrame([(w,) for w in sorted(lexicon)], "word string").select(F.xxhash64("word").alias("term"))
    found = {r.id: sorted(r.print.digests) for r in fingerprints.fingerprint(docs, known, ["id"]).collect()}
    assert found == {i: digests_by_hand(set(w), lexicon) for i, w in rows}


def test_fingerprints_tell_edited_texts_from_others(spark):
    rows = [(i * 3, t) for i, t, _ in made_up_texts(60)] + [(500, None), (501, "ab"), (502, "ab")]
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[501].fingerprint == found[502].fingerprint and found[501].near_next == 1
    assert sum(found[i * 3].near_edited - found[i * 3].near_next for i in range(60)) / 60 > 0.3


def test_mix_meets_its_targets_without_repeating_a_text_too_often(spark):
    rows = [(i, "w " * (i % 50), ["b", "a", None, "c"][i % 4]) for i in range(400)] + [(1000, "only words", "tiny"), (1001, None, "void")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=16).collect()
    source = {i: s for i, _, s in rows}
    taken = {}
    for r in found:
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    targets = {source[r.doc_id]: r.target for r in found}
    sizes = {source[r.doc_id]: r.source_size for r in found}
    assert len(found) == len(rows) and all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["void"] == 0
    assert abs(targets["c"] / targets["a"] - 3) < 1e-9 and abs(sum(targets.values()) - sum(sizes.values())) < 1e-6


def test_targets_equal_those_of_filling_up_step_by_step(spark):
    rng = random.Random(1)
    sizes = {name: rng.choice([0, 1, 5, 40, 300]) for name in "zyxwvutsrq"} | {None: 17}
    rows = [(name, size) for name, total in sizes.items() for size in (total // 2, total - total // 2)]
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    names = [*sorted(n for n in sizes if n), None]
    weights, targets, left = {n: i % 3 + 1 for i, n in enumerate(names)}, {}, sum(sizes.values())
    while weights:  # those that would get too much stop at three times their size, until none would
        share = left / sum(weights.values())
        full = [n for n, w in weights.items() if share * w > 3 * sizes[n]]
        for n in full or list(weights):
            targets[n] = 3 * sizes[n] if full else share * weights[n]
            left -= targets[n]
            del weights[n]
    assert found == pytest.approx(targets)


def test_every_stretch_of_the_mix_has_the_sources_in_their_shares(spark):
    targets = {0: 5000.0, 1: 10000.0, 2: 15000.0, 3: 3000.0}
    sources = spark.createDataFrame(list(targets.items()), "place long, target double")
    order = [r.place for r in mixing.slot_schedule(sources, 10).orderBy("slot").collect()]
    for start in range(0, len(order) - 100, 50):
        stretch = order[start : start + 100]
        assert all(abs(stretch.count(p) - 100 * t / 33000) <= 4 for p, t in targets.items())


def test_documents_stand_where_the_schedule_puts_them(spark):
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(100)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=10).collect()
    slots = {r.slot: "ab"[r.doc_id % 2] for r in found if r.taken}
    schedule = mixing.slot_schedule(spark.createDataFrame([(0, 1000 / 3), (1, 2000 / 3)], "place long, target double"), 10)
    places = {r.slot: "ab"[r.place] for r in schedule.collect()}
    assert all((r.slot is None) == (r.taken == 0) for r in found) and len(slots) > 80
    assert all(places[slot] == source for slot, source in slots.items())


def test_repeated_text_has_as_many_words_as_taken(spark):
    row = spark.createDataFrame([(" a b c ", 3, 7), ("a b", 2, 1)], "text string, size long, taken long").select(mixing.repeat_text("text", "size", "taken").alias("text")).collect()
    assert [r.text.split() for r in row] == [["a", "b", "c", "a", "b", "c", "a"], ["a"]]


def test_mix_takes_the_same_documents_however_they_are_split(spark):
    docs = spark.createDataFrame([(i, "some words " * (i % 7 + 1), "ab"[i % 2]) for i in range(200)], "doc_id long, text string, source string")
    one, many = (sorted((r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(n)).collect()) for n in (1, 7))
    assert one == many


def test_cut_texts_lose_halves_of_characters_only(spark, small_dir):
    passage = "a passage that two of the documents have, é, and so on for long"
    # Made up for the test: the second text came with a replacement character, and its è shares a first byte with é.
    rows = [(1, passage + "é", "en", "s", 0), (2, "own \ufffd " + passage + "è end", "en", "s", 0)]
    found = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, DOCUMENTS), small_dir).collect()
    assert {r.doc_id: r.text for r in found} == {1: passage + "é", 2: "own \ufffd  end"}


def test_mixed_texts_stay_whole(spark, small_dir):
    rows = [(i, f"{i}  " + "some  words\n" * 20, "en", "ab"[i % 2], 0) for i in range(40)]
    mixed = corpus_pipeline.mix_to_targets(spark, spark.createDataFrame(rows, DOCUMENTS), small_dir).collect()
    assert mixed and all(r.text in ("\n".join([rows[r.doc_id][1]] * n) for n in (1, 2, 3)) for r in mixed)


def test_empty_tables_give_empty_results(spark, tokenizers):
    docs = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        token_counts.count_tokens(docs, f"{tokenizers}/byte_bpe_50k.json"),
        pieces.encode_pieces(docs, f"{tokenizers}/piece_bpe_32k.model"),
        repeats.remove_repeats(docs),
        simhash.near_duplicates(docs),
        mixing.mix_sources(docs),
        fingerprints.fingerprint_documents(docs),
        docs.select(quality.quality_score(docs, labels)),
        docs.select(toxicity.toxicity_score(docs, labels)),
        html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
        near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_the_columns_and_ends_in_ids(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
    ids = corpus_pipeline.run(spark, small_dir)
    assert ids.where("restored").count() == ids.count() > 0


def test_stages_keep_documents_without_id_and_repeated_rows_apart(spark, small_dir):
    (_, a, _), (_, b, _), (_, c, _) = made_up_texts(3)
    rows = [(5, a, None, "s", 1), (5, a, None, "s", 1), (None, b, "en", None, None), (7, None, None, "s", 0), (8, "", "en", "s", 0), (9, c, None, None, 3)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("size", "taken", "row", "first", "fp", "component", "kept", "n_bytes", "spans"):
        docs = docs.withColumn(name, F.lit("clashes"))
    texts = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    assert texts(corpus_pipeline.keep_first_copies(spark, docs, small_dir)) == sorted([(5, a), (None, b), (7, None), (9, c)], key=str)
    assert texts(corpus_pipeline.cut_repeated_passages(spark, docs, small_dir)) == sorted([(5, a), (5, a), (None, b), (7, ""), (8, ""), (9, c)], key=str)
    one_source = docs.withColumn("source", F.lit("s"))  # takes each text once
    assert texts(corpus_pipeline.mix_to_targets(spark, one_source, small_dir)) == sorted([(5, a), (5, a), (None, b), (9, c)], key=str)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == list(corpus_pipeline.COLUMNS)
        assert stage(spark, docs.limit(0), small_dir).count() == 0
