"""From raw documents to token ids ready for training, in five stages.

Each stage takes the documents that the one before left and returns documents
with the same columns; the last returns their token ids. ``run`` writes each
result to the shared folder before the next stage reads it, so that a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import read_table
from stockcast.llm.mixing import mix_sources, repeat_text
from stockcast.llm.pieces import default_model, encode_pieces
from stockcast.llm.quality import GOOD, quality_score
from stockcast.llm.repeats import remove_repeats
from stockcast.llm.simhash import near_duplicates
from stockcast.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality. A null or empty text has the score of a text without n-grams, and is kept or dropped by it."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality")
    return docs.where(quality_score(docs, labels) >= GOOD).select(*COLUMNS)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows that repeat another one wholly go too.

    A null id comes after all others. Rows that share an id but not the text
    stay if one of them is the first of its group.
    """
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component"))).select(F.col("doc_id").alias("first"))
    return docs.select(*COLUMNS).join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").distinct()


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing stays.

    Passages are cut by bytes; what is left of a character cut in half goes too.
    """
    cut = remove_repeats(docs.select(*COLUMNS), as_text=True).withColumnRenamed("kept", "text")
    return cut.where("n_bytes = 0 or text != ''").withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring each source to its target: a document's text is repeated as often as the mix takes it, or left out.

    The text at which a source reaches its target is taken whole or not at all,
    whichever is nearer to the target. Rows that repeat id, source and text
    share evenly what the mix takes of them. Texts without words are left out.
    The documents lie in the order of the mix.
    """
    alike = F.struct("doc_id", "source", F.xxhash64("text"))  # equal even where a field is null
    known = docs.select(*COLUMNS, alike.alias("row"))
    copies = F.round(F.try_divide(F.avg("taken"), F.max("size"))).cast("long")
    taken = mix_sources(known, key="row").groupBy("row").agg(F.max("size").alias("size"), (copies * F.max("size")).alias("taken"), F.min("slot").alias("slot"))
    mixed = known.join(taken.where("taken > 0"), "row").repartitionByRange("slot").sortWithinPartitions("slot")
    mixed = mixed.withColumn("text", repeat_text("text", "size", "taken"))
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into piece ids; a null or empty text has none."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_first_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_targets),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
