"""Passages that occur more than once in a corpus, found by content-defined chunks.

A gear hash rolls over the bytes of each text; where its top bits are zero, a
chunk ends. Boundaries depend on the last 32 bytes alone, so an insertion
moves the chunks around it and leaves all others as they were. Chunks are
compared by a 64-bit digest of their bytes and those 32 before them.
Neighbouring repeated chunks are joined to passages, which are then extended,
letter by letter, to where the copies really differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import BYTE_VALUES, find_words, mix, powers_for, text_slices
from ledgerlens.operators.sizing import stored

#: Bytes that the rolling hash looks back on.
WINDOW = 32
#: Chunks have 2**CUT_BITS bytes on average.
CUT_BITS = 5
#: Passages with fewer words are not reported.
LEAST_WORDS = 50
#: Characters that a passage is extended by at most, at either end. What chunks leave unseen is longer once in 100
#: ends; such a passage is reported without the words beyond.
EDGE = 192

_GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def cut_positions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks: where the gear hash says so between characters, and the end of each text."""
    gear = _GEAR[data]
    span = 1
    while span < WINDOW:
        gear[span:] += gear[:-span] << np.uint32(span)
        span *= 2
    cut = gear < np.uint32(1 << (32 - CUT_BITS))
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    ends = np.flatnonzero(cut) + 1
    begun = offsets[np.searchsorted(offsets, ends, "left") - 1]
    texts = offsets[1:][np.diff(offsets) > 0]
    return np.union1d(ends[ends - begun >= WINDOW], texts)


def chunk_texts(docs: DataFrame) -> DataFrame:
    """Every chunk as (doc_id, start, end, words, digest): positions in characters, and the words that begin in it."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch["text"]):
                if not len(data):
                    continue
                ends = cut_positions(data, offsets)
                starts = np.concatenate([[0], ends[:-1]])
                owner = np.searchsorted(offsets, starts, "right") - 1
                seen = np.maximum(starts - WINDOW, offsets[owner])
                up, down = powers_for(len(data))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:len(data)])])
                digest = mix((sums[ends] - sums[seen]) * down[seen] + (ends - seen).astype(np.uint64))
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                begun = characters[offsets[owner]]
                words = find_words(data, offsets)[0]
                yield pa.record_batch(
                    [pa.array(ids[row + owner]), pa.array((characters[starts] - begun).astype(np.int32)),
                     pa.array((characters[ends] - begun).astype(np.int32)),
                     pa.array((np.searchsorted(words, ends) - np.searchsorted(words, starts)).astype(np.int32)),
                     pa.array(digest.view(np.int64))], ["doc_id", "start", "end", "words", "digest"])

    return (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(chunk, "doc_id long, start int, end int, words int, digest long"))


def _chunk_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """Runs of neighbouring repeated chunks, each either all new or all seen before.

    ``head`` and ``tail`` are the places (doc_id, at) where the first chunk begins and the last ends in another copy.
    """
    chunks = chunk_texts(docs)
    spot = F.struct("doc_id", "start")
    repeated = (chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min(spot).alias("origin"), F.max(spot).alias("latest"))
                .where("copies > 1"))
    original = F.col("origin") == spot
    found = chunks.join(repeated, "digest").select(
        "doc_id", "start", "end", "words", "copies", F.col("origin.doc_id").alias("first_doc_id"), original.alias("original"),
        F.when(original, F.col("latest")).otherwise(F.col("origin")).alias("other"))
    in_text = Window.partitionBy("doc_id").orderBy("start")
    begins = lambda flag: F.coalesce((F.lag("end").over(in_text) != F.col("start")) | (F.lag(flag).over(in_text) != F.col(flag)),
                                     F.lit(True)).cast("int")
    place = lambda at: F.struct(F.col("other.doc_id").alias("doc_id"), at.alias("at"))
    stretches = (found.withColumn("begins", begins("original")).withColumn("stretch", F.sum("begins").over(in_text))
                 .groupBy("doc_id", "stretch")
                 .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                      F.first("original").alias("original"),
                      F.max(F.struct("words", "start", "copies", "first_doc_id")).alias("longest"),
                      F.min_by(place(F.col("other.start")), "start").alias("head"),
                      F.max_by(place(F.col("other.start") + F.col("end") - F.col("start")), "start").alias("tail")))
    # Neighbouring stretches differ in being original, so an old one that touches another touches a new one.
    touches = (F.lag("end").over(in_text) == F.col("start")) | (F.lead("start").over(in_text) == F.col("end"))
    return (stretches.withColumn("first", F.col("original") | ((F.col("words") < least_words // 4) & F.coalesce(touches, F.lit(False))))
            .withColumn("begins", begins("first")).withColumn("run", F.sum("begins").over(in_text))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                 F.max("longest").alias("longest"), F.first("first").alias("first"),
                 F.min_by("head", "start").alias("head"), F.max_by("tail", "start").alias("tail"))
            .select("doc_id", "start", "end", "words", "longest.copies", "longest.first_doc_id", "first", "head", "tail"))


def _common_length(a: Column, b: Column) -> Column:
    """Characters that two strings of up to ``EDGE`` characters have in common from their beginning."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(EDGE.bit_length()))])
    shorter = F.least(F.length(a), F.length(b))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (n + step <= shorter) & (F.substr(a, F.lit(1), n + step) == F.substr(b, F.lit(1), n + step)), n + step).otherwise(n))


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, at, after, near): the text after each place, or that before it from its end to its beginning.

    The text after a place begins one character earlier, which tells whether the place is inside a word.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
                text, places = text.as_py(), places.as_py()
                near = [text[p["at"] - 1:p["at"] - 1 + EDGE] if p["after"] else text[max(p["at"] - EDGE, 0):p["at"]][::-1]
                        for p in places]
                yield pa.record_batch([pa.array([doc_id.as_py()] * len(places), pa.int64()), pa.array([p["at"] for p in places], pa.int32()),
                                       pa.array([p["after"] for p in places]), pa.array(near, pa.string())],
                                      ["doc_id", "at", "after", "near"])

    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("at", "after")).alias("places"))
    return (docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id")
            .select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, at int, after boolean, near string"))


def _shared_beyond(docs: DataFrame, ends: DataFrame) -> DataFrame:
    """(doc_id, at, after, more): the ``letters`` and ``words`` that a passage goes on for, before or after a place.

    ``ends`` has places, each with the same one in another copy. What is found for a place counts for both.
    """
    texts = _surroundings(docs, ends.select("doc_id", "at", "after").union(ends.select("other.doc_id", "other.at", "after")))
    near, far = texts, texts.select(F.col("doc_id").alias("other_id"), F.col("at").alias("other_at"), "after", F.col("near").alias("far"))
    same = (ends.join(near, ["doc_id", "at", "after"])
            .select("*", F.col("other.doc_id").alias("other_id"), F.col("other.at").alias("other_at"))
            .join(far, ["other_id", "other_at", "after"])
            .withColumn("n", _common_length(F.col("near"), F.col("far")))
            .withColumn("same", F.substr("near", F.lit(1), F.col("n"))))
    # A word that goes on in one of the copies is not part of the passage, nor is white space at its ends.
    goes_on = lambda text: F.substr(text, F.col("n") + 1, F.lit(1)).rlike(r"\S")
    whole = F.when(goes_on("near") | goes_on("far") | (F.col("n") == EDGE), F.regexp_replace("same", r"\S+$", "")).otherwise(F.col("same"))
    # The text after a place has one character too many in front.
    letters = F.greatest(F.length("same") - F.col("after").cast("int"), F.lit(0))
    words = F.regexp_count("same", F.when(F.col("after"), F.lit(r"\s\S")).otherwise(F.lit(r"\S+")))
    return (same.withColumn("same", F.regexp_replace(whole, r"\s+$", ""))
            .select("after", F.struct(letters.alias("letters"), words.alias("words")).alias("more"),
                    F.explode(F.array(F.struct("doc_id", "at"), "other")).alias("place"))
            .groupBy("place.doc_id", "place.at", "after").agg(F.max("more").alias("more")))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every occurrence of a repeated passage.

    Returns (doc_id, start, end, words, copies, first_doc_id, first):
    positions in characters, end exclusive; ``copies`` counts the occurrences
    of its longest chunk and ``first_doc_id`` is the smallest id that has this
    chunk. ``first`` says that the passage did not occur before. Where old and
    new passages meet, each is a passage of its own, and they may share the
    words in between; old stretches that show less than a quarter of
    ``least_words`` in whole chunks count as new beside new ones. Passages end with whole words, unless a chunk ends
    inside the last one. Each end is compared with few other copies, so where
    copies of different extent overlap, some words at the ends can be missing,
    or a passage that is then too short. Ids must be unique; rows without an id are left out.
    Null and empty texts have no passages. A text that repeats itself counts
    too.
    """
    runs = stored(_chunk_runs(docs, least_words))
    ends = (runs.select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("after"), F.col("start").alias("at"), F.col("head").alias("other")),
        F.struct(F.lit(True).alias("after"), F.col("end").alias("at"), F.col("tail").alias("other")))).alias("x"))
        .select("doc_id", "x.at", "x.after", "x.other"))
    added = _shared_beyond(docs, ends)
    before = added.where("NOT after").select("doc_id", F.col("at").alias("start"), F.col("more").alias("before"))
    behind = added.where("after").select("doc_id", F.col("at").alias("end"), F.col("more").alias("behind"))
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    return (runs.join(before, ["doc_id", "start"], "left").join(behind, ["doc_id", "end"], "left")
            .select("doc_id", (F.col("start") - more("before.letters")).alias("start"), (F.col("end") + more("behind.letters")).alias("end"),
                    (F.col("words") + more("before.words") + more("behind.words")).alias("words"), "copies", "first_doc_id", "first")
            .where(F.col("words") >= least_words))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, text) with every repeated passage cut out but its first occurrence."""
    later = (repeated_passages(docs, least_words).where("NOT first")
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts")))
    kept = F.aggregate("_cuts", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), lambda done, cut: F.struct(
        F.concat(done["text"], F.substr("text", done["at"] + 1, F.greatest(cut["start"] - done["at"], F.lit(0)))).alias("text"),
        F.greatest(done["at"], cut["end"]).alias("at")), lambda done: F.concat(done["text"], F.substr("text", done["at"] + 1)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(later, "doc_id", "left")
    return rows.select("doc_id", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept).alias("text"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in the ``documents`` of a folder."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
