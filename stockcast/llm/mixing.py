"""Mix sources to target weights with an evenly spread schedule.

The mix is a sequence of slots, each a block of equally many words. The
golden-ratio sequence gives each slot a point between 0 and 1, and the
cumulated target shares tell whose interval the point falls in. Such points
spread so evenly that every stretch of the mix has the sources in close to
their target shares. The n-th slot of a source takes the n-th block of its
documents, which lie in shuffled order and start again when all are used. So
the schedule decides where in the mix a document stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.llm.common import SPACE, WORD, read_table, whole_text
from stockcast.session import reuse

#: Weights of the sources in order of their names, repeated.
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 64
#: The schedule runs on for so many slots a source, so that all reach their target. A source that has reached it leaves its slots empty.
MORE_SLOTS = 4
#: 2**32 divided by the golden ratio, as an odd number: its multiples modulo 2**32 are the points.
GOLDEN = 2654435769
CELLS = 1024
#: Slots and documents are numbered in groups of about so many.
SLOTS_AT_ONCE, DOCS_AT_ONCE = 1 << 14, 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: number of documents, words, weight and target words.

    The targets share all words by weight. None exceeds ``repeats`` times its
    source's words; the excess goes to the others by weight. With the sources
    sorted by how soon they reach their limit, each number of limited sources
    gives a level for the others, and the right level is the highest of these.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("place", place).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    limit = F.col("words") * repeats
    before = Window.orderBy(limit / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(limit / F.col("weight"), "place").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("words").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.col("level")))
        .select("source", "place", "docs", "words", "target")
    )


def slot_schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as slots: ``slot`` (its position), ``place`` of the source, and ``turn``, its how manieth slot this is.

    A source with a target so small that no point falls in its interval is
    given one slot at the end.
    """
    spark = sources.sparkSession
    shares = sources.where("target > 0").select("place", "target", F.sum("target").over(Window.orderBy("place")).alias("high"), F.sum("target").over(Window.partitionBy()).alias("all"))
    shares = shares.select("place", ((F.col("high") - F.col("target")) / F.col("all")).alias("low"), (F.col("high") / F.col("all")).alias("high"))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    total, count = sources.agg(F.coalesce(F.sum("target"), F.lit(0)), F.count("*")).first()
    point = (F.col("slot") % (1 << 31) * GOLDEN % (1 << 32) + 0.5) / (1 << 32)
    slots = spark.range(-(-int(total) // block_words) + MORE_SLOTS * count).withColumnRenamed("id", "slot").withColumn("point", point)
    dealt = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell").where("point >= low and point < high")
    dealt = dealt.select("slot", "place", F.floor(F.col("slot") / SLOTS_AT_ONCE).alias("part"))
    counts = dealt.groupBy("place", "part").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("place").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("place", "part").orderBy("slot")) - 1
    numbered = dealt.withColumn("within", within).join(counts.withColumn("before", so_far), ["place", "part"])
    missed = shares.join(counts, "place", "left_anti").select((F.lit(1 << 62) + F.col("place")).alias("slot"), "place", F.lit(0).cast("long").alias("turn"))
    return numbered.select("slot", "place", (F.col("before") + F.col("within")).alias("turn")).unionByName(missed)


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row: key, ``size`` in words, its source's ``source_size`` and ``target``, ``taken`` words and ``slot``.

    ``taken`` counts repeats: a document that the mix holds twice counts twice.
    It is a multiple of ``size`` for all but the document at which a source
    reaches its target. ``slot`` is the first slot of the mix that has some of
    the document, null if it isn't taken. A null text counts as empty, null
    sources are one source, and rows are told apart even if they share a key.
    Which documents are taken does not depend on how the rows are split.
    """
    words = F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")
    sizes = reuse(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size"), F.xxhash64(F.col(key), F.col(source), whole_text(text)).alias("order"), F.monotonically_increasing_id().alias("row")))
    sources = reuse(source_targets(sizes))
    slots = reuse(slot_schedule(sources, block_words))
    turns = slots.groupBy("place").agg(F.count("*").alias("slots"))
    reach = F.least(F.round("target").cast("long"), F.col("slots") * block_words)
    plan = sources.join(turns, "place").withColumn("wanted", reach)

    parts = F.ceil(F.col("docs") / DOCS_AT_ONCE)
    shuffled = sizes.where("size > 0").join(plan, sizes["source"].eqNullSafe(plan["source"])).where("wanted > 0")
    shuffled = shuffled.select("row", "size", "place", "words", "wanted", "order", F.pmod("order", parts).alias("part"))
    sums = shuffled.groupBy("place", "part").agg(F.sum("size").alias("n"))
    sums = sums.select("place", "part", (F.sum("n").over(Window.partitionBy("place").orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("place", "part").orderBy("order", "row")) - F.col("size")
    lying = shuffled.withColumn("within", within).join(sums, ["place", "part"]).withColumn("start", F.col("before") + F.col("within"))

    repeats = F.sequence(F.lit(0).cast("long"), F.floor((F.col("wanted") - 1) / F.col("words")))
    copies = lying.withColumn("repeat", F.explode(repeats)).withColumn("start", F.expr("start + repeat * words")).where("start < wanted")
    copies = copies.withColumn("stop", F.least(F.col("start") + F.col("size"), "wanted")).withColumn("turn", F.expr(f"start div {block_words}"))
    taken = copies.join(slots, ["place", "turn"]).groupBy("row").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"), F.min("slot").alias("slot"))

    found = sizes.join(taken, "row", "left").join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return found.select(F.col("key").alias(key), "size", F.col("words").alias("source_size"), "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "slot")


def repeat_text(text: str, size: str, taken: str):
    """A text as often as the mix takes it, and its first words for a part; copies are joined by line breaks."""
    whole = F.array_repeat(F.col(text), F.expr(f"cast({taken} div {size} as int)"))
    part = F.expr(f"cast({taken} % {size} as int)")
    first = F.array_join(F.slice(F.split(F.regexp_replace(text, f"^{SPACE}", ""), SPACE), F.lit(1), part), " ")
    return F.array_join(F.when(part > 0, F.array_append(whole, first)).otherwise(whole), "\n")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from each document and where it first has them, with its source's size and target."""
    return mix_sources(read_table(spark, data_dir, "documents", "doc_id", "source", "text"))
