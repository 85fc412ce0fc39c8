"""Spelling variants: words of a corpus that differ by one letter, and the usual form of each.

The beginnings of all words form a trie, their endings read backwards another
one. A node's number follows from its parent's and the letter between them, so
that every task numbers nodes alike. A word cut at some place is then a pair
of integers, and so is a word with the letter at that place skipped. Words are
one letter apart where such pairs are equal: a skipped and a cut one for an
inserted letter, two skipped ones for a replaced letter. No word is compared
with all others, and a word takes space in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix, powers_for
from ledgerlens.operators.sizing import measured_join_side
from ledgerlens.session import checkpoint_root

LETTER = "[A-Za-zÀ-ÿ]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters whose nodes are numbered at a time; a longer word is numbered alone.
_LETTERS = 1 << 18


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and all other letters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def letter_runs(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """Each run of at least ``least_letters`` Latin letters as (doc_id, word), with A-Z in lower case.

    Runs are as long as possible and come from whole texts; a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least_letters},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _node_numbers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of the nodes on each word's way from the root, for all words in a row; the root is 0."""
    depth = np.arange(len(letters)) - np.repeat(starts, lengths)
    steps = mix(letters.astype(np.uint64) + np.uint64(1)) * powers_for(int(lengths.max()))[0][depth]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps, dtype=np.uint64)])
    nodes = np.arange(len(letters) + len(lengths)) - np.repeat(np.arange(len(lengths)), lengths + 1)
    return sums[nodes] - np.repeat(sums[starts], lengths + 1)


def _cuts(words: DataFrame) -> DataFrame:
    """(id, place, before, after, beyond) for every place of every word: the nodes of the letters before the place, of
    those after it, and of those after the next letter (null at the end)."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, first = batch["id"].to_numpy(), batch["word"].to_pylist(), 0
            lengths = np.array([len(t) for t in texts], np.int64)
            so_far = np.cumsum(lengths)
            while first < len(texts):
                done = so_far[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(so_far, done + _LETTERS, "right")))
                size, some = lengths[first:last], texts[first:last]
                starts = np.cumsum(size) - size
                letters = lambda parts: np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
                before = _node_numbers(letters(some), starts, size)
                # All words read backwards, the last one first, give the endings in reverse order.
                after = _node_numbers(letters(some)[::-1], np.cumsum(size[::-1]) - size[::-1], size[::-1])[::-1]
                ends = np.cumsum(size + 1) - 1
                at_end = np.zeros(len(after), bool)
                at_end[ends] = True
                place = (np.arange(len(after)) - np.repeat(ends - size, size + 1)).astype(np.int32)
                yield pa.record_batch([pa.array(np.repeat(ids[first:last], size + 1)), pa.array(place), pa.array(before.view(np.int64)),
                                       pa.array(after.copy().view(np.int64)), pa.array(np.roll(after, -1).view(np.int64), mask=at_end)],
                                      ["id", "place", "before", "after", "beyond"])
                first = last

    return words.select("id", "word").mapInArrow(number, "id long, place int, before long, after long, beyond long")


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs (id, other) of distinct words (id, word) that one inserted, deleted or replaced letter tells apart, both ways."""
    cuts = _cuts(words).checkpoint()
    skipped = cuts.where("beyond IS NOT NULL").select("id", "place", "before", F.col("beyond").alias("after"))
    whole = cuts.select(F.col("id").alias("other"), "before", "after", F.lit(True).alias("cut"))
    either = whole.union(skipped.select("id", "before", "after", F.lit(False)))
    met = skipped.join(either, ["before", "after"]).where("id <> other")
    there, back = F.struct("id", "other", "place"), F.struct(F.col("other").alias("id"), F.col("id").alias("other"), "place")
    pairs = (met.select(F.inline(F.when(F.col("cut"), F.array(there, back)).otherwise(F.array(there))))
             .groupBy("id", "other").agg(F.min("place").alias("place")))
    # Equal numbers of different nodes are possible, though rare, so the letters have the last say.
    text = measured_join_side(words.select("id", "word"), ["word"])
    start = lambda a: F.substr(a, F.lit(1), F.col("place"))
    rest = lambda a, b: F.substr(a, F.col("place") + F.when(F.length(a) < F.length(b), 1).otherwise(2))
    return (pairs.join(text, "id").join(text.select(F.col("id").alias("other"), F.col("word").alias("_word")), "other")
            .where((start("word") == start("_word")) & (rest("word", "_word") == rest("_word", "word"))).select("id", "other"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for words (word, form): where the forms lead in the end. Each round doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = measured_join_side(links.select(F.col("word").alias("root"), F.col("root").alias("next")), ["root", "next"])
        moved = links.join(onward, "root", "left").checkpoint()
        if moved.where("next IS NOT NULL").isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, least_count: int = 5, least_letters: int = 6, ratio: int = 5) -> DataFrame:
    """The frequent words of a corpus with their usual forms.

    ``occurrences`` has a row with a ``word`` for each time that it occurs;
    nulls and other columns are ignored. Words with at least ``least_letters``
    letters and ``least_count`` occurrences are returned as (word, form, root,
    n, n_near, form_n): ``n`` counts occurrences and ``n_near`` the words that
    one inserted, deleted or replaced letter away. ``form`` is the most frequent
    of these (of several, the first in code-point order), if it occurs at least
    ``ratio`` times as often, and ``form_n`` its count. ``root`` is where the
    forms lead in the end, the word itself if it has none. ``ratio`` must be
    above 1, so that forms never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    checkpoint_root(occurrences.sparkSession)
    words = (occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= least_count).withColumn("id", F.monotonically_increasing_id()).checkpoint())
    other = words.select(F.col("id").alias("other"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = (neighbours(words).join(other, "other").groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n")).alias("best")))
    usual = F.col("best.form_n") >= F.col("n") * ratio
    found = (words.join(near, "id", "left")
             .select("word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                     F.when(usual, F.col("best.form_n")).alias("form_n")).checkpoint())
    roots = measured_join_side(_last_forms(found.where("form IS NOT NULL")), ["word", "root"])
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
