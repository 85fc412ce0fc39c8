"""Merkle trees over a dataset: one digest that stands for all rows, and a short proof for each row.

The rows of each group (a language, say) are the leaves of one tree, in the
order of their ids; the groups' roots are the leaves of a last tree. Every
level is one self-join: nodes look up their siblings by computed places, and
the first node of every run emits the parent. Nothing is gathered but the
siblings of a node, so a tree of any size is built by many tasks.

Whoever holds the root can check a single row with its proof, without the
other rows: :func:`folded_root` gives the root again if the row is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import measured_join_side
from ledgerlens.session import checkpoint_root

_ADDED = ["subroot", "root", "proof"]
_PROOF = "array<struct<left: binary, right: binary>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in lower-case hex.

    A null counts as ``-``, any other value as the number of its UTF-8 bytes, a
    colon and the value itself, so that no two rows are spelled alike.
    """
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _parent(*digests: Column) -> Column:
    """The digest of several digests in a row, which count as hex text."""
    return F.sha2(F.concat(*digests), 256)


def _joined(siblings: Column) -> Column:
    """The digests of several nodes in a row."""
    return F.aggregate(siblings, F.lit(b""), lambda done, s: F.concat(done, s["digest"]))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``place`` in their tree, from 0, and the ``count`` of the tree's rows.

    Rows are sorted in ranges that may split a tree. The places in a range then
    only need the number of rows in the ranges before it.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    placed = (rows.checkpoint().repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("_row", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_row", 33)).checkpoint())
    ranges = placed.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_range")) - F.col("_rows")
    ranges = ranges.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("count"))
    return (placed.join(measured_join_side(ranges, ["tree"]), ["tree", "_range"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift"))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes of one level with the digests of their siblings to the left and to the right."""
    place, slot = F.col("place"), F.col("place") % arity
    if arity == 2:
        others = F.array(place.bitwiseXOR(F.lit(1)))
    else:
        others = F.array(*[place - slot + (slot + offset) % arity for offset in range(1, arity)])
    wanted = nodes.select("tree", "place", "count", F.explode(others).alias("sibling")).where("sibling < count")
    found = (wanted.join(nodes.select("tree", F.col("place").alias("sibling"), "digest"), ["tree", "sibling"])
             .groupBy("tree", "place").agg(F.sort_array(F.collect_list(F.struct("sibling", "digest"))).alias("found")))
    side = lambda test: F.coalesce(_joined(F.filter("found", test)), F.lit(b""))
    return nodes.join(found, ["tree", "place"], "left").select(
        "tree", "place", "count", "digest", side(lambda s: s["sibling"] < place).alias("left"),
        side(lambda s: s["sibling"] > place).alias("right"))


def _grow(nodes: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """The roots (tree, digest) of all trees, and each first node's proof (tree, place, proof) up to there."""
    levels, roots = [], nodes.where("count = 1").select("tree", "digest")
    highest = nodes.agg(F.max("count")).first()[0] or 0
    while highest > 1:
        level = _with_siblings(nodes.where("count > 1"), arity).checkpoint()
        levels.append(level)
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree", (F.col("place") / arity).cast("long").alias("place"), F.ceil(F.col("count") / arity).alias("count"),
            F.unhex(_parent(_hex(F.col("digest")), _hex(F.col("right")))).alias("digest"))
        roots = roots.union(nodes.where("count = 1").select("tree", "digest"))
        highest = -(-highest // arity)
    proofs = None
    for level in reversed(levels):
        step = F.array(F.struct("left", "right"))
        if proofs is None:
            proofs = level.select("tree", "place", step.alias("proof"))
        else:
            above = proofs.select("tree", F.col("place").alias("_above"), F.col("proof").alias("_rest"))
            level = level.withColumn("_above", (F.col("place") / arity).cast("long")).join(above, ["tree", "_above"], "left")
            proofs = level.select("tree", "place", F.concat(step, F.coalesce("_rest", F.array().cast(_PROOF))).alias("proof"))
    if proofs is None:
        proofs = nodes.select("tree", "place", F.array().cast(_PROOF).alias("proof")).limit(0)
    return roots, proofs


def merkle_manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf", arity: int = 8) -> DataFrame:
    """Every row with the roots above it and its proof.

    ``leaf`` names the column with each row's digest in lower-case hex (see
    :func:`leaf_digest`). The rows of a ``group`` ascend by ``order``; while
    several nodes remain, each run of ``arity`` nodes (the last may be shorter,
    even one node) becomes the digest of its digests. The groups' roots, null
    first and else in the order of their UTF-8 bytes, are joined likewise.

    Adds ``subroot`` (of the group), ``root`` and ``proof``: for each level, the
    siblings' digests to the left and to the right. Columns of these names are
    replaced, all others kept. Rows without an ``order`` value come first; rows
    that share one are in the order of their digests, so that equal tables have
    equal roots. An empty table has no rows and no root.
    """
    kept = F.struct(*[c for c in rows.columns if c not in _ADDED]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(kept, tree.alias("tree"), F.col(order).alias("order"), F.unhex(leaf).alias("digest")), "order", "digest")
    subroots, proofs = _grow(leaves.select("tree", "place", "count", "digest"), arity)
    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group").checkpoint()
    top, upper = _grow(groups.select("tree", "place", "count", "digest"), arity)
    above = (groups.join(upper, ["tree", "place"], "left").join(top.select("tree", F.col("digest").alias("root")), "tree")
             .select(F.col("group").alias("tree"), _hex(F.col("digest")).alias("subroot"), _hex(F.col("root")).alias("root"),
                     F.coalesce("proof", F.array().cast(_PROOF)).alias("_upper")))
    whole = F.concat(F.coalesce("proof", F.array().cast(_PROOF)), "_upper")
    return (leaves.select("row", "tree", "place").join(proofs, ["tree", "place"], "left").join(measured_join_side(above, ["tree", "subroot", "root"]), "tree")
            .select("row.*", "subroot", "root", whole.alias("proof")))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its siblings' digests lead to."""
    return F.aggregate(proof, leaf, lambda node, level: _parent(_hex(level["left"]), node, _hex(level["right"])))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level from the row up, left to right."""
    return F.sha2(_hex(F.aggregate(proof, F.lit(b""), lambda done, level: F.concat(done, level["left"], level["right"]))), 256)
