"""Exact duplicates by recipes of content-defined chunks, with built-in functions only.

A normalised text is cut where its own characters say so. Each chunk becomes a
64-bit identifier that is verified against the SHA-256 digests of all chunks
that have it; texts with an identifier that two digests share are compared by
digests too. A text is then the ordered list of its chunks' identifiers, and
equal lists mean equal texts. Only identifiers are moved, never texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends after the space behind a sentence whose last letter and whose
#: follower's first letter are in these ranges: every few hundred characters of prose.
_CUT = r"(?<=[a-hA-H][.!?] )(?=[A-Ea-e])"


def exact_duplicates(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal up to white space.

    Each run of ASCII white space counts as one space; null counts as empty.
    Returns one row per row of ``docs``: doc_id, keep_id (smallest id of the
    group), group_size, kept and text_sha256 (lower-case hex digest of the
    normalised text). Of repeated ids, all rows are marked as kept; rows
    without an id are kept only in groups without any id. Columns besides
    doc_id and text are ignored. ``identifier`` makes a long from a chunk; a
    poor one costs time, not correctness.
    """
    checkpoint_root(docs.sparkSession)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _SPACE, " ")
    chunk = lambda c: F.struct(identifier(c).cast("long").alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))
    rows = (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                    F.transform(F.split("text", _CUT, -1), chunk).alias("chunks")).checkpoint())
    unverified = (rows.select(F.explode("chunks").alias("chunk")).groupBy("chunk.id")
                  .agg(F.min("chunk.digest").alias("low"), F.max("chunk.digest").alias("high"))
                  .where("low <> high").select("id").checkpoint())
    recipes = rows.select("doc_id", "text_sha256", F.col("chunks.id").alias("recipe"), F.lit(None).cast("array<binary>").alias("digests"))
    if not unverified.isEmpty():
        doubtful = (rows.select("text_sha256", F.explode("chunks.id").alias("id")).join(unverified, "id", "left_semi")
                    .select("text_sha256", F.lit(True).alias("doubtful")).distinct())
        recipes = (rows.join(doubtful, "text_sha256", "left")
                   .select("doc_id", "text_sha256", F.col("chunks.id").alias("recipe"),
                           F.when(F.col("doubtful"), F.col("chunks.digest")).alias("digests")))
    recipes = recipes.withColumn("recipe", F.struct("recipe", F.coalesce("digests", F.array().cast("array<binary>")))).drop("digests")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among the ``documents`` of a folder."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
