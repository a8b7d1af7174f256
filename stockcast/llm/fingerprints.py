"""I-Match fingerprints: digests of a text's terms in randomised parts of a lexicon.

The lexicon holds the terms that occur in a middling share of the documents.
Frequent terms say little about a text, and rare ones are often slips. Each of
several random subsets of the lexicon gives one digest of the distinct terms
that a text has from it. Small edits change some digests and leave the others,
so the share of equal digests tells how alike two texts are. The subsets come
in five densities, as a long text would fill every small subset with terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.llm.common import read_table, whole_text
from stockcast.session import reuse

#: Terms are runs of letters and digits, compared in lower case.
BETWEEN_TERMS = r"[^\p{L}\p{N}]+"
#: Shares of the documents between which a lexicon term occurs; a band of inverse document frequency.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
#: Subsets of each density. Each density has a quarter of the terms of the one before.
SUBSETS, DENSITIES = 32, 5
#: A lexicon of up to so many terms is broadcast (16 bytes each), a larger one is joined by shuffling.
MOST_BROADCAST = 2_000_000
FIRST_ID = -(1 << 63)


def terms_of(text: str | Column) -> Column:
    """Hashes of the distinct terms of a text, sorted."""
    words = F.filter(F.split(F.lower(text), BETWEEN_TERMS), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def build_lexicon(terms: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """Terms whose inverse document frequency lies within the band, from rows with a column ``terms``.

    As each term is in at least the share ``least`` of the texts, there are at
    most 1 / ``least`` times as many as a text has terms on average.
    """
    texts = terms.count()
    found = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    return found.where((F.col("texts") >= least * texts) & (F.col("texts") <= max(1, most * texts))).select("term")


def fingerprint(rows: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Per row of ``keys``: ``print``, with ``all`` (digest of all terms) and ``digests``, one integer for each subset.

    An integer holds density, number of the subset and 16 bits of digest, the
    hash of the sorted distinct terms that the text has from the subset.
    Term 0 stands for no term; it keeps texts without lexicon terms.
    """
    lexicon = lexicon.unionByName(lexicon.sparkSession.range(1).select(F.col("id").alias("term")))
    if lexicon.count() <= MOST_BROADCAST:
        lexicon = F.broadcast(lexicon)
    keys = [*keys, "all"]
    terms = rows.withColumn("all", F.xxhash64("terms")).select(*keys, F.explode(F.array_append("terms", F.lit(0).cast("long"))).alias("term"))
    # The last five bits of a term tell its subset. Moved to the front, they sort the terms by subset.
    turned = F.when(F.col("term") != 0, F.shiftleft("term", 59).bitwiseOR(F.shiftrightunsigned("term", 5)))
    known = terms.join(lexicon, "term").groupBy(*keys).agg(F.array_sort(F.collect_list(turned)).alias("known"))
    subset = lambda term: F.shiftrightunsigned(term, 59).cast("int")
    dense = F.array(*[F.filter("known", lambda term: F.shiftrightunsigned(term, 3) % 4**density == 0) for density in range(DENSITIES)])
    last = lambda terms: F.filter(F.transform(terms, lambda term, i: F.when(~subset(term).eqNullSafe(subset(F.get(terms, i + 1))), i)), lambda i: i.isNotNull())
    parts = known.select(*keys, dense.alias("dense")).withColumn("last", F.transform("dense", last))

    def digests(part: Column, density: Column) -> Column:
        """One integer for each run of terms of the same subset."""
        def digest(end: Column, i: Column) -> Column:
            start = F.when(i > 0, F.get(part.last, i - 1) + 1).otherwise(0)
            hashed = F.xxhash64(F.slice(part.dense, start + 1, end - start + 1))
            return (density * SUBSETS + subset(F.get(part.dense, end))) * 65536 + F.pmod(hashed, F.lit(65536)).cast("int")

        return F.transform(part.last, digest)

    found = parts.select(*keys, F.flatten(F.transform(F.arrays_zip("dense", "last"), digests)).alias("digests"))
    return found.select(*keys[:-1], F.struct("all", "digests").alias("print"))


def likeness(a: str, b: str) -> Column:
    """Share of equal digests (0 to 1) at the first density at which both texts leave half of the subsets empty.

    Texts without lexicon terms are alike only if all of their terms are equal.
    """
    def at(column: str, density: int) -> Column:
        return F.filter(F.col(f"{column}.digests"), lambda x: F.floor(x / (65536 * SUBSETS)) == density)

    result = None
    for density in reversed(range(DENSITIES)):
        x, y = at(a, density), at(b, density)
        most = F.greatest(F.size(x), F.size(y))
        share = F.when(most > 0, F.size(F.array_intersect(x, y)) / most).otherwise(0.0)
        result = share if result is None else F.when(most <= SUBSETS // 2, share).otherwise(result)
    return F.when(F.col(f"{a}.all") == F.col(f"{b}.all"), 1.0).otherwise(result)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits: the digest of all terms, then those of the subsets."""
    digits = lambda x, n: F.lpad(F.lower(F.hex(x)), n, "0")
    return F.concat(digits(F.col(f"{fingerprint}.all"), 16), F.array_join(F.transform(f"{fingerprint}.digests", lambda x: digits(x, 6)), ""))


def following(docs: DataFrame) -> DataFrame:
    """Per distinct ``id``: the ``next`` one in ascending order, after the last the first, without one big sort task."""
    ids = docs.select("id").distinct()
    parts = reuse(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()))
    firsts = parts.groupBy("part").agg(F.min("id").alias("first"))
    order = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy())).alias("after"))
    inside = F.lead("id").over(Window.partitionBy("part").orderBy("id"))
    return parts.withColumn("inside", inside).join(firsts, "part").select("id", F.coalesce("inside", "after").alias("next"))


def edited_documents(docs: DataFrame) -> DataFrame:
    """Add ``next`` and ``edited`` to rows of ``id`` and ``text``: the last quarter replaced by the start of the next text."""
    texts = docs.select("id", "text").repartition("id")  # alike for both uses, so that Spark shuffles the texts once
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    needed = texts.groupBy("id").agg(F.max(quarter).alias("most")).join(following(docs), "id")
    starts = texts.join(needed.select(F.col("id").alias("of"), F.col("next").alias("id"), "most"), "id")
    starts = starts.select(F.col("of").alias("id"), F.col("id").alias("next"), F.expr("substring(text, 1, most)").alias("start"))
    starts = starts.groupBy("id", "next").agg(F.min("start").alias("start"))
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - quarter), F.substring("start", F.lit(1), quarter))
    return texts.join(starts, "id").withColumn("edited", edited).drop("start")


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike each is to its edited and its next text.

    Returns the key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text
    counts as empty. A null key comes first in the order of keys. Rows that
    share a key are all kept; for its neighbours such a key has the text that
    sorts first.
    """
    own = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(FIRST_ID)).alias("id"), whole_text(text).alias("text"))
    lexicon = reuse(build_lexicon(own.select(terms_of("text").alias("terms"))))
    edited = edited_documents(own).withColumn("row", F.monotonically_increasing_id())
    both = edited.select(
        "id", "next", "row", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(False).alias("changed"), terms_of("text").alias("terms")), F.struct(F.lit(True).alias("changed"), terms_of("edited").alias("terms")))).alias("side"),
    )
    keys = ["id", "next", "row", "n_chars", "edited_sha256", "changed"]
    prints = fingerprint(both.select("*", "side.*").drop("side"), lexicon, keys)
    pairs = prints.groupBy(*keys[:-1]).agg(F.max(F.when(~F.col("changed"), F.col("print"))).alias("own"), F.max(F.when(F.col("changed"), F.col("print"))).alias("edited"))
    pairs = reuse(pairs)
    nexts = pairs.groupBy("id").agg(F.min("own").alias("after")).withColumnRenamed("id", "next")
    return pairs.join(nexts, "next").select(
        F.nullif("id", F.lit(FIRST_ID)).alias(key), "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "after").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited form and to an unrelated neighbour."""
    return fingerprint_documents(read_table(spark, data_dir, "documents", "doc_id", "text"))
