"""Exact Jaccard join of documents on their sets of word shingles.

Only texts that can have a partner are compared. Three steps narrow them down,
none of which can lose a link:

1. Of each set, the shingles in a fixed quarter of the hash range are counted
   over the corpus. A text with more shingles of its own than a partner could
   lack is alone.
2. Equal sets become one set with members.
3. The shingles of each remaining set are put in rare-first order. Two similar
   sets share one of their first few shingles, so sets meet on those only.

Sets that meet on a shingle are first compared with one of them, the hub. A
large group of near copies is thereby linked without listing all its pairs.
Only sets that are then still in different components are paired, filtered by
length, position and a bitmap of their shingles, and verified once per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import shingle_sets
from ledgerlens.operators.sizing import measured_join_side, stored
from ledgerlens.session import checkpoint_root

#: Classes of shingles, by hash, whose counts bound the overlap of two sets.
_CLASSES = 16
#: Bits that tell whether a set has an odd number of shingles in each of as many classes. Sets differ in at least as
#: many shingles as their bits differ.
_BITS = 512


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))


def _shingles(docs: DataFrame, words: int, share: float) -> DataFrame:
    """(doc_id, size, shingles): set size and the shingles in the first ``share`` of the hash range."""
    top = np.uint64(min(int(share * 2.0 ** 64), 2 ** 64 - 1))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept = [], []
            for found in shingle_sets(batch["text"], words):
                sizes.append(len(found))
                kept.append(found[:np.searchsorted(found, top, "right")].copy() if share < 1 else found)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), _lists(kept)],
                                  ["doc_id", "size", "shingles"])

    return docs.mapInArrow(extract, "doc_id long, size long, shingles array<long>")


def _whole_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, size, shingles, classes, bits, key): all shingles, their number in each class, odd classes, and a digest."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], words))
            classes = [np.bincount((s & np.uint64(_CLASSES - 1)).astype(np.int64), minlength=_CLASSES).tolist() for s in sets]
            yield pa.record_batch([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), _lists(sets),
                                   pa.array(classes, pa.list_(pa.int32())), _lists([_odd_classes(s) for s in sets]),
                                   pa.array([hashlib.sha256(s.tobytes()).digest() for s in sets], pa.binary())],
                                  ["doc_id", "size", "shingles", "classes", "bits", "key"])

    return docs.mapInArrow(extract, "doc_id long, size long, shingles array<long>, classes array<int>, bits array<long>, key binary")


def _odd_classes(shingles: np.ndarray) -> np.ndarray:
    counts = np.bincount((shingles >> np.uint64(8) & np.uint64(_BITS - 1)).astype(np.int64), minlength=_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _close_bits(x: Column, y: Column, total: Column, percent: int) -> Column:
    """Whether sets with these bits and this total size can link."""
    differ = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(_BITS // 64)), F.lit(0))
    return differ * (100 + percent) <= total * (100 - percent)


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether a set of group ``x`` can link with one of group ``y``, both groups having a certain shingle.

    A group has the ``least`` and ``most`` shingles of its sets, the fewest that a set has for its ``own``, the most
    that follow the common one (itself included) as ``rest``, the number of ``sets``, and ``bits`` if it is one set.
    At the first shingle that two sets share, all others that they share follow in both.
    """
    x, y = F.col(x), F.col(y)
    shared = F.least(x["most"] - x["own"], y["most"] - y["own"])
    return ((x["most"] * 100 >= y["least"] * percent) & (y["most"] * 100 >= x["least"] * percent)
            & ((x["own"] + y["own"]) * percent <= shared * (100 - percent))
            & (F.least(x["rest"], y["rest"]) * (100 + percent) >= (x["least"] + y["least"]) * percent)
            & ((x["sets"] > 1) | (y["sets"] > 1) | _close_bits(x["bits"], y["bits"], x["most"] + y["most"], percent)))


def _least_overlap(size: Column, percent: int) -> Column:
    """Shingles that a set of this size shares with any partner, at least."""
    return F.ceil(size * percent / F.lit(100))


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets link; the intersection is only made where class counts allow it."""
    total = F.col(f"{a}.size") + F.col(f"{b}.size")
    bound = F.aggregate(F.zip_with(f"{a}.classes", f"{b}.classes", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    enough = lambda common: common * (100 + percent) >= total * percent
    return F.when(enough(bound), enough(F.size(F.array_intersect(f"{a}.shingles", f"{b}.shingles")))).otherwise(False)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets link."""
    left = pairs.join(sets.select(F.col("id").alias("a"), F.struct("size", "classes", "shingles").alias("x")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.struct("size", "classes", "shingles").alias("y")), "b")
    return both.where(_similar("x", "y", percent)).select("a", "b")


def _candidates(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sizes of all sets, and the documents whose shingles are not mostly their own."""
    part = stored(_shingles(docs, words, 0.25))
    own = (part.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count(F.lit(1)).alias("texts"), F.min("doc_id").alias("doc_id")).where("texts = 1")
           .groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")))
    sizes = part.select("doc_id", "size")
    open_ = (sizes.where("size > 0").join(own, "doc_id", "left")
             .where(F.coalesce("own", F.lit(0)) <= F.col("size") - _least_overlap(F.col("size"), percent)))
    return sizes, docs.join(measured_join_side(open_.select("doc_id"), []), "doc_id", "left_semi")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that are linked by similarity.

    Two documents link when the Jaccard similarity of their sets of distinct
    ``words``-word shingles is at least ``percent`` / 100. Returns
    (doc_id, n_shingles, component_id) for every document; ``component_id`` is
    the smallest id that links lead to. A text with fewer words has its whole
    sequence as its one shingle. Null texts and texts without words have no
    shingles and link with nothing. Ids must be unique; rows without an id are
    left out. Columns besides doc_id and text are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes, open_ = _candidates(docs, words, percent)
    full = stored(_whole_sets(open_, words))
    groups = full.groupBy("key").agg(F.min("doc_id").alias("id"))
    member = stored(full.select("doc_id", "key").join(groups, "key").select("doc_id", "id"))
    copies = measured_join_side(member.where("doc_id <> id").select("doc_id"), [])
    sets = (full.join(copies, "doc_id", "left_anti")
            .select(F.col("doc_id").alias("id"), "size", "classes", "bits", "shingles"))

    each = sets.select("id", "size", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ordered = (each.join(shared, "shingle").groupBy("id", "size")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
               .withColumn("own", F.col("size") - F.size("shared")))
    first = F.col("size") - _least_overlap(F.col("size"), percent) + 1 - F.col("own")
    prefix = stored(ordered.where(first > 0).select("id", "size", "own", F.posexplode(
        F.slice("shared", F.lit(1), F.least(first, F.size("shared")).cast("int"))).alias("place", "x"))
        .select("id", "size", "own", (F.col("own") + F.col("place")).alias("place"), F.col("x.shingle").alias("shingle")))

    # The hub is the set with the fewest shingles of its own: of near copies, the one that most others are similar to.
    hubs = (prefix.groupBy("shingle").agg(F.min(F.struct("own", "size", "id")).alias("hub"),
                                          F.count(F.lit(1)).alias("sets")).where("sets > 1"))
    near = (prefix.join(hubs, "shingle").where("id <> hub.id")
            .where(F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent)
            .groupBy("id").agg(F.mode("hub.id").alias("a")).select("a", F.col("id").alias("b")))
    links = stored(_verified(near, sets, percent))
    part = connected_components(links)

    # Shingles that only one of two sets has count against both. A set whose own ones leave no room for those of the
    # set with the fewest, in whatever component, has no partner elsewhere.
    placed = stored(prefix.join(part, "id", "left").withColumn("component", F.coalesce("component", "id")))
    fewest = (placed.groupBy("shingle").agg(F.min(F.struct("own", "component")).alias("least"), F.min("component").alias("one"),
                                            F.max("component").alias("other")).where("one <> other").select("shingle", "least"))
    against = F.col("own") + F.when(F.col("component") != F.col("least.component"), F.col("least.own")).otherwise(0)
    placed = stored(placed.join(fewest, "shingle").where(against * percent <= (F.col("size") - F.col("own")) * (100 - percent))
              .drop("least").join(sets.select("id", "bits"), "id"))
    placed = placed.select("shingle", "component", "id", F.struct(
        F.col("size").alias("least"), F.col("size").alias("most"), "own", (F.col("size") - F.col("place")).alias("rest"),
        F.lit(1).cast("long").alias("sets"), "bits").alias("x"))
    meeting = placed.groupBy("shingle", "component").agg(F.struct(
        F.min("x.least").alias("least"), F.max("x.most").alias("most"), F.min("x.own").alias("own"), F.max("x.rest").alias("rest"),
        F.count(F.lit(1)).alias("sets"), F.first("x.bits").alias("bits")).alias("x"))
    side = lambda df, component, *names: df.toDF("shingle", component, *names)
    # A set is first held against all of another component together, then against its sets one by one.
    across = (side(meeting, "one", "l").join(side(meeting, "two", "r"), "shingle").where("one < two")
              .where(_may_link("l", "r", percent)).select("shingle", "one", "two", "r"))
    pairs = (across.join(side(placed, "one", "a", "x"), ["shingle", "one"]).where(_may_link("x", "r", percent)).drop("r")
             .join(side(placed, "two", "b", "y"), ["shingle", "two"]).where(_may_link("x", "y", percent))
             .select("a", "b").distinct())
    more = _verified(pairs, sets, percent)
    final = connected_components(links.union(more))
    grouped = (member.join(final, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component_id")))
    return (sizes.join(grouped, "doc_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups among the ``documents`` of a folder: four-word shingles, similarity of 85%."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)
