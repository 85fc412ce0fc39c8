"""From raw documents to token files: clean, deduplicate, mix and tokenize a corpus.

Each stage takes (spark, docs, folder) and returns documents again, apart from
the last, which returns what it wrote. ``folder`` holds the tables that a
stage learns from or compares with: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.jaccard import similar_documents
from ledgerlens.llm.leaks import benchmark_leaks
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.tokens import tokenize_corpus
from ledgerlens.llm.toxicity import score_toxicity
from ledgerlens.operators.sizing import measured_join_side
from ledgerlens.session import checkpoint_root, scratch_folder


def _shared_ids(docs: DataFrame) -> DataFrame:
    """The ids that several rows have."""
    return measured_join_side(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), [])


def _judged(docs: DataFrame, rejects: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents whose texts are not rejected; ``rejects`` gives the ``doc_id`` of those that are.

    Rows without an id, and rows that share one, go by a hash of their text
    instead, so that each is judged by itself. Texts are only shuffled if the
    rejected ones are many.
    """
    shared = _shared_ids(docs).withColumn("_shared", F.lit(True))
    alone = F.col("doc_id").isNotNull() & F.col("_shared").isNull()
    rows = docs.join(shared, "doc_id", "left").withColumn("_row", F.when(alone, F.col("doc_id")).otherwise(F.xxhash64("text")))
    rejected = rejects(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(measured_join_side(rejected, []), "_row", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model doesn't reject, with or without an id of their own."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _judged(docs, lambda rows: score_toxicity(rows, labels).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Of several rows with one id, the first in the order of their columns stays. Rows without an id all stay.
    """
    copies = measured_join_side(similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct(), [])
    kept, shared = docs.join(copies, "doc_id", "left_anti").select(docs.columns), _shared_ids(docs)
    one = kept.join(shared, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return kept.join(shared, "doc_id", "left_anti").select(docs.columns).unionAll(one)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item, with or without an id of their own."""
    return _judged(docs, lambda rows: benchmark_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target sizes.

    Rows without an id, and rows that share one, are documents of their own.
    """
    checkpoint_root(spark)
    # Numbers of rows hold only once they are stored. Other documents go by their ids, so that reruns agree.
    shared = _shared_ids(docs).withColumn("_shared", F.lit(True))
    number = F.when(F.col("doc_id").isNull() | F.col("_shared"), F.monotonically_increasing_id()).otherwise(-1)
    rows = (docs.join(shared, "doc_id", "left").withColumn("_row", F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), number.alias("number")))
            .select("_row", *docs.columns).checkpoint())
    copies = (mix_sources(rows.select(F.col("_row").alias("doc_id"), "text", "source")).where("taken > 0")
              .select(F.col("doc_id").alias("_row"), (F.col("taken") / F.col("size")).cast("int").alias("_copies")))
    repeated = rows.join(measured_join_side(copies, []), "_row")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return tokenize_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is written and read again."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
