"""Benchmark passages in a corpus, found in a latent space and confirmed word by word.

Texts and items are read in overlapping passages of words; passages are
shorter where items are. TF-IDF vectors of passages are projected to the
leading singular directions of the benchmark and the corpus, found by a
distributed randomised decomposition. Passages whose cosine with one of an
item's passages is high are candidates; their words are compared with the
item's by longest common subsequence, and a paraphrase must hold the item's
answer too.

The decomposition is fitted on a bounded random sample of the corpus's
passages and on all items; the search covers every passage. The items' own
passages always lie in the space, so the sample does not decide what is found.

A passage is only projected if enough of its weight lies on words of the
benchmark: the share bounds the cosine, so nothing is lost by leaving out the
others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import find_words, hash_words, text_slices
from ledgerlens.session import checkpoint_root

#: Most words of a passage. The next passage starts half a passage later.
PASSAGE = 32
#: Items' passages that share a latent space, its dimensions, and spaces that one pass over the corpus searches. With
#: more dimensions than passages, cosines in the space are those of the whole vectors.
BLOCK_PASSAGES, RANK, BLOCKS_PER_PASS = 128, 160, 16
#: About so many passages of the corpus, at most, are used to fit the spaces; each passage has the same chance.
FITTED_PASSAGES = 1 << 18
#: Tasks that share the fitting, and numbers in one matrix of passages.
_FITTING_TASKS, _MATRIX = 16, 1 << 22
#: Last words of an item that count as its answer.
ANSWER_WORDS = 5
_COUNT_BITS, _SLOT_BITS = 16, 20


def _slots(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class Space:
    """Latent space of some items: dense numbers of their words, directions, and the places of the items' passages in it.

    ``first`` is the number of each item's first passage; ``width`` is the length of passages to compare.
    """

    width: int
    ids: list[int]
    items: list[np.ndarray]
    first: np.ndarray
    passages: list[np.ndarray]
    column: np.ndarray
    directions: np.ndarray
    places: np.ndarray | None = None


def word_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of each word bucket in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _COUNT_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                total += np.bincount(_slots(hash_words(data, find_words(data, offsets)[0]), _COUNT_BITS), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << _COUNT_BITS)
    out[sums["bucket"].to_numpy(np.int64)] = sums["n"]
    return out


def passage_width(size: int) -> int:
    """Words of the passages in which to look for an item of ``size`` words; a short item fills most of one."""
    return PASSAGE if 2 * size >= PASSAGE else 1 << (size.bit_length() - 1)


def passage_bounds(first: np.ndarray, width: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of every passage. The last passage of a text ends with it."""
    sizes, stride = np.diff(first), max(1, width // 2)
    each = np.where(sizes > 0, np.maximum(0, -(-(sizes - width) // stride)) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), each)
    number = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    end = np.minimum(first[text] + number * stride + width, first[text + 1])
    return text, np.maximum(end - width, first[text]), end


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of stretches, one stretch after the other."""
    return np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def sampled_passages(docs: DataFrame, share: float) -> DataFrame:
    """A random ``share`` of all passages, stored, with the leading bits of each word's hash as ``words``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                starts, first = find_words(data, offsets)
                _, begin, end = passage_bounds(first)
                kept = np.flatnonzero(random.random(len(begin)) < share)
                if len(kept):
                    sizes = (end - begin)[kept]
                    words = _slots(hash_words(data, starts), _SLOT_BITS)[_places(begin[kept], sizes)]
                    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                    yield pa.record_batch([pa.ListArray.from_arrays(ends, words.astype(np.int32))], ["words"])

    return docs.select("text").mapInArrow(choose, "words array<int>").repartition(_FITTING_TASKS).checkpoint()


def _vectors(words: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray, space: Space,
             least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """In parts: passages with at least ``least`` of their length on the items' words, and their unit vectors on these words."""
    column = space.column[_slots(words, _SLOT_BITS)]
    sums = lambda x: np.concatenate([[0.0], np.cumsum(x)])
    whole, known = sums(weights ** 2), sums(np.where(column >= 0, weights ** 2, 0))
    length = np.sqrt(np.maximum(whole[ends] - whole[starts], 1e-12))
    enough = np.flatnonzero(known[ends] - known[starts] >= (least * length) ** 2)
    step = max(1, _MATRIX // len(space.directions))
    for at in range(0, len(enough), step):
        kept = enough[at:at + step]
        vectors = np.zeros((len(kept), len(space.directions)), np.float32)
        sizes = (ends - starts)[kept]
        place = _places(starts[kept], sizes)
        row, col = np.repeat(np.arange(len(kept)), sizes), column[place]
        inside = col >= 0
        np.add.at(vectors, (row[inside], col[inside]), (weights[place] / length[kept][row])[inside])
        yield kept, vectors


def _start_space(width: int, block: list[tuple[int, np.ndarray, int, int]], random: np.random.Generator) -> Space:
    """A space of (item id, item's words, start, end of a passage) with random directions."""
    passages = [words[a:b] for _, words, a, b in block]
    first = [k for k in range(len(block)) if not k or block[k][1] is not block[k - 1][1]]
    slots = np.unique(_slots(np.concatenate(passages), _SLOT_BITS))
    column = np.full(1 << _SLOT_BITS, -1, np.int32)
    column[slots] = np.arange(len(slots))
    start = random.standard_normal((len(slots), min(RANK, len(slots))))
    return Space(width, [block[k][0] for k in first], [block[k][1] for k in first], np.array(first), passages, column,
                 np.linalg.qr(start)[0].astype(np.float32))


def _fit_spaces(sample: DataFrame, blocks: list[tuple[int, list]], idf: np.ndarray, weight: float) -> list[Space]:
    """Leading right singular vectors of each block's passages and the sample, by subspace iteration from a random start.

    ``weight`` is that of the items: with at least the number of passages in the sample, none is pushed out of the space.
    """
    spark, random = sample.sparkSession, np.random.default_rng(0)
    spaces = [_start_space(width, block, random) for width, block in blocks]

    def own(space: Space) -> np.ndarray:
        words = np.concatenate(space.passages)
        ends = np.cumsum([len(w) for w in space.passages])
        starts = np.concatenate([[0], ends[:-1]])
        return np.concatenate([v for _, v in _vectors(words, idf[_slots(words, _COUNT_BITS)], starts, ends, space, 0.0)])

    def products() -> list[np.ndarray]:
        """A'AQ of each space, with A the passages of the sample and the items."""
        shared = spark.sparkContext.broadcast((spaces, idf))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            spaces, idf = shared.value
            total = [np.zeros_like(s.directions) for s in spaces]
            for batch in batches:
                words = batch["words"].flatten().to_numpy().astype(np.uint64) << np.uint64(64 - _SLOT_BITS)
                first = np.concatenate([[0], np.cumsum(batch["words"].value_lengths().to_numpy())])
                weights = idf[_slots(words, _COUNT_BITS)]
                for s, z in zip(spaces, total):
                    _, begin, end = passage_bounds(first, s.width)
                    for _, a in _vectors(words, weights, begin, end, s, 0.3):
                        z += a.T @ (a @ s.directions)
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array([z.tobytes() for z in total])], ["space", "z"])

        def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for part in parts:
                for space, z in zip(part["space"].to_pylist(), part["z"]):
                    total[space] = total.get(space, 0) + np.frombuffer(z.as_buffer(), np.float32)
            yield pa.record_batch([pa.array(total, pa.int32()), pa.array([z.tobytes() for z in total.values()], pa.binary())], ["space", "z"])

        out = [weight * (a.T @ (a @ s.directions)).astype(float) for s in spaces for a in [own(s)]]
        # One partial sum for each part of the sample; each space is added up in one place.
        sums = sample.mapInArrow(multiply, "space int, z binary")
        for row in sums.repartition(len(spaces), "space").mapInArrow(add, "space int, z binary").toLocalIterator():
            out[row.space] += np.frombuffer(row.z, np.float32).reshape(out[row.space].shape)
        return out

    for _ in range(2):
        for space, z in zip(spaces, products()):
            space.directions = np.linalg.qr(z)[0].astype(np.float32)
    for space in spaces:
        places = own(space) @ space.directions
        space.places = places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
    return spaces


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each word of ``b``."""
    masks: dict[int, int] = {}
    for i, word in enumerate(b.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    row = (1 << len(b)) - 1
    whole = row
    for word in a.tolist():
        both = row & masks.get(word, 0)
        row = ((row + both) | (row - both)) & whole
    return len(b) - row.bit_count()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.45, similar: float = 0.8,
                    paraphrase: float = 0.6, fitted_passages: int = FITTED_PASSAGES) -> DataFrame:
    """Documents that hold a benchmark item, as (doc_id, item_id, cosine, overlap, answer, word).

    ``overlap`` is the share of the item's words that occur in the document in
    the item's order, within a stretch of about the item's length that
    surrounds the candidate passage; ``answer`` is the share of the item's last
    words found there and ``word`` the number of the passage's first word. A
    pair is returned once, if its overlap is ``similar`` or more, or
    ``paraphrase`` or more with most of the answer. Items are compared in
    blocks, each with every document; only the latent spaces are fitted on a
    sample of about ``fitted_passages`` passages. Null texts and texts without words hold
    nothing. Documents without an id are left out; items without one are
    reported as -1. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    schema = "doc_id long, item_id long, cosine double, overlap double, answer double, word long"
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = word_counts(docs)
    idf = np.log(1 + max(counts.sum(), 1) / PASSAGE / (counts + 1)).astype(np.float32)
    sample = sampled_passages(docs, fitted_passages * PASSAGE / 2 / max(counts.sum(), 1))
    weight = max(1, sample.agg(F.sum(F.size("words"))).first()[0] or 0)
    found, open_, blocks = [], {}, []
    search = lambda blocks: _search(docs, _fit_spaces(sample, blocks, idf, weight), idf, schema, least_cosine, similar, paraphrase)
    asked = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").orderBy("item_id", "text")
    for row in asked.toLocalIterator():
        data = np.frombuffer(row.text.encode(), np.uint8)
        words = hash_words(data, find_words(data, np.array([0, len(data)]))[0]) if len(data) else []
        if not len(words):
            continue
        width = passage_width(len(words))
        for _, start, end in zip(*passage_bounds(np.array([0, len(words)]), width)):
            block = open_.setdefault(width, [])
            block.append((row.item_id if row.item_id is not None else -1, words, start, end))
            if len(block) == BLOCK_PASSAGES:
                blocks.append((width, open_.pop(width)))
            if len(blocks) == BLOCKS_PER_PASS:
                found, blocks = [*found, search(blocks)], []
    blocks += open_.items()
    if blocks:
        found.append(search(blocks))
    result = spark.createDataFrame([], schema)
    for part in found:
        result = result.unionAll(part)
    best = F.max_by(F.struct("cosine", "overlap", "answer", "word"), F.struct("overlap", "answer", "cosine", "word"))
    return result.groupBy("doc_id", "item_id").agg(best.alias("x")).select("doc_id", "item_id", "x.*")


def _search(docs: DataFrame, spaces: list[Space], idf: np.ndarray, schema: str, least_cosine: float, similar: float,
            paraphrase: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((spaces, idf))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces, idf = shared.value
        for batch in batches:
            ids, rows = batch["doc_id"].to_numpy(), []
            for row, data, offsets in text_slices(batch["text"]):
                starts, first = find_words(data, offsets)
                words = hash_words(data, starts)
                weights = idf[_slots(words, _COUNT_BITS)]
                for space in spaces:
                    text, begin, end = passage_bounds(first, space.width)
                    for kept, vectors in _vectors(words, weights, begin, end, space, least_cosine):
                        cosines = np.maximum.reduceat((vectors @ space.directions) @ space.places.T, space.first, axis=1)
                        for p, i in zip(*np.nonzero(cosines >= least_cosine)):
                            doc, item = text[kept[p]], space.items[i]
                            middle, reach = (begin[kept[p]] + end[kept[p]]) // 2, len(item) // 2 + max(1, space.width // 2)
                            low, high = max(first[doc], middle - reach), min(first[doc + 1], middle + reach)
                            if len(item) > PASSAGE:
                                low, high = max(first[doc], end[kept[p]] - len(item)), min(first[doc + 1], begin[kept[p]] + len(item))
                            around = words[low:high]
                            overlap = common_subsequence(around, item) / len(item)
                            answer = float(np.isin(item[-ANSWER_WORDS:], around).mean())
                            if overlap >= similar or overlap >= paraphrase and answer > 0.5:
                                rows.append((int(ids[row + doc]), int(space.ids[i]), float(cosines[p, i]), overlap, answer,
                                             int(begin[kept[p]] - first[doc])))
            if rows:
                columns = ["doc_id", "item_id", "cosine", "overlap", "answer", "word"]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=columns), preserve_index=False)

    return docs.mapInArrow(search, schema)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of a folder's ``benchmark`` in its ``documents``."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
