"""Mix sources to target sizes by repeating or dropping whole documents.

Every document of a source should appear ``target / source size`` times. The
whole part is taken as is; the rest is a probability that pivotal rounding
turns into 0 or 1: of two documents, one hands mass to the other until one of
them is settled, so what one loses the other gains. Small blocks of documents
of similar size are settled at once; each leaves at most one document open,
and those meet in larger blocks, level by level, until none is left to pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

#: Documents that are settled together in one block, on average.
BLOCK = 64
#: Size classes per doubling of the size: documents of one class are paired first.
_CLASSES = 4
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in order of code points, null last, weigh 1, 2, 3, 1, 2, ... and
    share the total size. No target exceeds ``most_repeats`` times its
    source's size; what is over is shared by the other sources, by weight. The
    ordered window below has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    cap = F.col("source_size") * most_repeats
    # Sources fill up in the order of cap / weight. The share per weight is set
    # by the first source at which all from it on could still take their part.
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weights = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    share = weighed.withColumn("share", left / weights)
    fits = F.when(cap / F.col("weight") >= F.col("share"), F.col("share"))
    level = F.max(fits).over(everything)
    return (share.withColumn("level", level)
            .select("source", "source_size",
                    F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap.cast("double"))).alias("target")))


def _chance(seed: str, *columns: str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle(blocks: DataFrame) -> DataFrame:
    """Settle the documents of each block in order of size; returns them with the chance that is left."""

    def meet(state: Column, new: Column) -> Column:
        """The open document meets the next one; one of them is settled."""
        held, total = state["open"], state["open"]["part"] + new["part"]
        over = total >= 1
        # The chance that the held document is the one that keeps the larger part.
        keeps = F.when(over, (1 - new["part"]) / (2 - total)).otherwise(held["part"] / total)
        winner = new["chance"] < keeps
        as_ = lambda doc, part: F.struct(doc["size"].alias("size"), doc["doc_id"].alias("doc_id"), doc["whole"].alias("whole"),
                                         doc["chance"].alias("chance"), part.alias("part"))
        settled, rest = F.when(over, F.lit(1.0)).otherwise(0.0), F.when(over, total - 1).otherwise(total)
        # Below 1, the winner keeps all and stays open; from 1 on, the winner is settled as taken.
        closes_held = F.when(over, winner).otherwise(~winner)
        closed = F.when(closes_held, as_(held, settled)).otherwise(as_(new, settled))
        opened = F.when(closes_held, as_(new, rest)).otherwise(as_(held, rest))
        return F.struct(F.concat(state["done"], F.array(closed)).alias("done"), opened.alias("open"))

    first = F.struct(F.slice("docs", 1, 0).alias("done"), F.col("docs")[0].alias("open"))
    folded = F.aggregate(F.slice("docs", F.lit(2), F.greatest(F.size("docs") - 1, F.lit(0))), first, meet,
                         lambda state: F.concat(state["done"], F.array(state["open"])))
    return blocks.select("source", F.explode(folded).alias("doc")).select("source", "doc.*")


def mix_sources(docs: DataFrame, most_repeats: int = 3, seed: str = "mix") -> DataFrame:
    """Choose how often each document is taken, so that sources come near their targets.

    A document's size is its number of words. Returns doc_id, size,
    source_size, target (of its source) and taken (words the mix takes of it,
    repeats counted, a multiple of size) for every row of ``docs``. Reruns with
    the same seed agree. Null and empty texts have size 0 and take nothing. A
    null source is a source. Ids should be unique: they are all that tells
    documents of one size and source apart. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sized, most_repeats)
    copies = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_repeats)))).otherwise(0.0)
    rows = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.source", "doc_id", "size", copies.alias("copies"))
            .select("source", "doc_id", "size", F.floor("copies").alias("whole"), (F.col("copies") - F.floor("copies")).alias("part")))
    is_open = (F.col("part") > 1e-9) & (F.col("part") < 1 - 1e-9)
    open_, done, level, left = rows, [], 0, None
    while True:
        done.append(open_.where(~is_open).select("source", "doc_id", "size", "whole", "part"))
        open_ = open_.where(is_open)
        # Blocks of one size class at first; the classes grow until a source has one block.
        scale = F.floor(F.log2(F.col("size")) * _CLASSES / (1 << min(level * 2, 30)))
        classed = open_.withColumn("class", scale)
        counts = classed.groupBy("source", "class").agg(F.count(F.lit(1)).alias("n"))
        found = counts.agg(F.sum("n").alias("open"), F.max("n").alias("most"), F.count(F.lit(1)).alias("groups"),
                           F.count_distinct(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("sources")).first()
        if not found["open"] or found["open"] == found["sources"]:
            break
        blocks = (classed.alias("o").join(counts.alias("c"), F.col("o.source").eqNullSafe(F.col("c.source")) & (F.col("o.class") == F.col("c.class")))
                  .select("o.source", "o.class", "doc_id", "size", "whole", "part", _chance(f"{seed}{level}", "doc_id", "size").alias("chance"),
                          F.pmod(F.xxhash64(F.lit(f"{seed}-{level}"), "doc_id", "size"), F.ceil(F.col("n") / BLOCK)).alias("block"))
                  .groupBy("source", "class", "block")
                  .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "whole", "chance", "part"))).alias("docs")))
        open_, level = _settle(blocks).checkpoint(), level + 1
    last = open_.select("source", "doc_id", "size", "whole", (_chance(seed, "doc_id") < F.col("part")).cast("double").alias("part"))
    taken = reduce(DataFrame.unionAll, [*done, last])
    return (taken.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target",
                    ((F.col("whole") + F.round("part").cast("long")) * F.col("size")).alias("taken")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the ``documents`` of a folder."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
