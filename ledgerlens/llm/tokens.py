"""Token ids of a corpus as Parquet files that can be read selectively.

Each row holds one document: its id, the position of its first token within
the file, its number of tokens and the list of token ids. Rows are in
ascending document order, ids are dictionary-encoded, the other columns are
delta-encoded, and row groups and pages are small enough that the page index
leads a reader to a few pages. A second, small table has the number of tokens
before each file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_folder

#: Byte-level vocabulary file in the folder of tokenizer files.
VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1_000
#: Bytes of pieces and their ids that a Python worker remembers before it keeps only those seen last, and the most bytes
#: that such a piece may have.
_REMEMBERED_BYTES, _SHORT = 32 << 20, 24
_SLICE_BYTES = 2 << 20
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_BYTES = np.arange(256)
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: First bytes of the characters from U+00C0 to U+023F, all letters but two; these end with the bytes 0x97 and 0xB7.
_LATIN = (_BYTES >= 0xC3) & (_BYTES <= 0xC8)
_NOT_TWO_SIGNS = (_BYTES != 0x97) & (_BYTES != 0xB7)
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F) | _LATIN
_MARK = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_ASCII_LETTER & (_BYTES != ord("'")) & ~((_BYTES >= 0x30) & (_BYTES <= 0x39))
#: Byte-level vocabularies write these bytes as themselves and all others, in order, as the characters from U+0100 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_AS_CHARACTER = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in _PLAIN)}
_SPACE = chr(_AS_CHARACTER[0x20])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where byte-level vocabularies always start a new token, and where non-empty texts begin, in UTF-8 bytes.

    They do so between a Latin letter and an ASCII character that is none, between a mark other than an apostrophe and
    an ASCII letter, before a space or line end that a visible character follows, and after such a line end.
    """
    letter = _ASCII_LETTER[data]
    ends = letter.copy()
    ends[1:] |= _LATIN[data[:-1]] & _NOT_TWO_SIGNS[data[1:]]
    visible = _VISIBLE[data]
    visible[offsets[:-1][np.diff(offsets) > 0]] = False  # it follows nothing
    line = data == 10
    start = np.zeros(len(data), bool)
    start[1:] = (ends[:-1] & (data[1:] < 128) & ~letter[1:]) | (_MARK[data[:-1]] & letter[1:]) | (line[:-1] & visible[1:])
    start[:-1] |= (line | (data == 32))[:-1] & visible[1:]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


class WordEncoder:
    """Encodes whole texts with a byte-level tokenizer, each frequent piece once.

    The tokenizer never joins characters across the start of a piece (see
    ``piece_starts``), so the ids of a text are those of its pieces in a row.
    A piece that is one word goes straight to the tokenizer's model.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @property
    def known(self) -> list[str]:
        """The pieces that are remembered."""
        return self._pieces.to_pylist()

    @property
    def known_bytes(self) -> int:
        """Bytes that the remembered pieces and their ids take."""
        return self._pieces.nbytes + self._ids.nbytes

    def _piece_ids(self, piece: str) -> bytes:
        """The ids of a piece as 32-bit integers."""
        word = piece.removeprefix(" ")
        if word.isascii() and word.isalpha():
            return array("i", [token.id for token in self.model.tokenize(word if word == piece else _SPACE + word)]).tobytes()
        if _WORD.fullmatch(piece):
            characters = piece.encode().decode("latin-1").translate(_AS_CHARACTER)
            return array("i", [token.id for token in self.model.tokenize(characters)]).tobytes()
        return array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _ids_of(self, pieces: pa.LargeStringArray) -> tuple[pa.ListArray, np.ndarray]:
        """Lists of ids, and the place of each piece's list among them. Pieces must differ; short ones are remembered."""
        places = pc.index_in(pieces, value_set=self._pieces)
        new = pieces.filter(places.is_null())
        found = list(map(self._piece_ids, new.to_pylist()))
        ends = np.cumsum([0, *map(len, found)]) // 4
        found = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), np.int32))
        ids = pa.concat_arrays([self._ids, found])
        places = places.fill_null(-1).to_numpy().copy()
        places[places < 0] = np.arange(len(self._pieces), len(ids))
        if self.known_bytes > _REMEMBERED_BYTES:
            self._pieces, self._ids, new, found = self._pieces[:0], self._ids[:0], pieces, ids.take(pa.array(places))
        short = pc.less_equal(pc.binary_length(new), _SHORT)
        self._pieces = pa.concat_arrays([self._pieces, new.filter(short)])
        self._ids = pa.concat_arrays([self._ids, found.filter(short)])
        return ids, places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if offsets[0] == offsets[-1]:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        starts = piece_starts(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        known, places = self._ids_of(coded.dictionary)
        listed = known.take(pa.array(places[coded.indices.to_numpy()]))
        before = listed.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return listed.flatten().to_numpy(), np.diff(before).astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Each document as (doc_id, start, n_tokens, token_ids), with ``end_id`` after its last token.

    ``start`` counts the tokens of the documents before it in its partition.
    ``vocabulary`` is a path that every worker can open. Null texts count as
    empty: they have the end id only.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = _encoder(vocabulary), 0
        for batch in batches:
            texts, row = batch["text"].fill_null(""), 0
            ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
            while row < len(texts):
                before = ends[row - 1] if row else 0
                end = max(row + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, "right")))
                ids, sizes = encoder.encode(texts[row:end])
                offsets = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int32)
                whole = np.full(offsets[-1], end_id, np.int32)
                whole[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
                yield pa.record_batch([batch["doc_id"][row:end], pa.array(offsets[:-1].astype(np.int64) + total),
                                       pa.array(sizes + 1), pa.ListArray.from_arrays(offsets, whole)],
                                      ["doc_id", "start", "n_tokens", "token_ids"])
                row, total = end, total + len(whole)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode, "doc_id long, start long, n_tokens long, token_ids array<int>"))


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write ``folder``/tokens and ``folder``/files in ascending document order.

    Rows with equal ids stay next to each other; rows without an id come first.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", "text")
    (encode_documents(ordered, vocabulary, end_id).write
     .option("parquet.writer.version", "v2").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.enable.dictionary#doc_id", "false").option("parquet.enable.dictionary#start", "false")
     .option("parquet.enable.dictionary#n_tokens", "false")
     .parquet(f"{folder}/tokens"))
    spark = docs.sparkSession
    files = (spark.read.parquet(f"{folder}/tokens").select(_file_number().alias("file"), "n_tokens")
             .groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")).orderBy("file").toPandas())
    files["tokens_before"] = files["n_tokens"].cumsum() - files["n_tokens"]
    spark.createDataFrame(files, "file int, n_tokens long, tokens_before long").coalesce(1).write.parquet(f"{folder}/files")


def _file_number():
    """Number of the task that wrote a file, which is in document order."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read written tokens back as (doc_id, start, n_tokens, ids_crc32).

    ``start`` is the number of tokens of all documents before; the checksum is
    over the ids as little-endian unsigned 32-bit integers.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([batch["doc_id"], batch["file"], batch["start"],
                                   pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                                  ["doc_id", "file", "start", "n_tokens", "ids_crc32"])

    rows = (spark.read.parquet(f"{folder}/tokens").select("doc_id", _file_number().alias("file"), "start", "token_ids")
            .mapInArrow(check, "doc_id long, file int, start long, n_tokens long, ids_crc32 long"))
    before = F.broadcast(spark.read.parquet(f"{folder}/files").select("file", "tokens_before"))
    return rows.join(before, "file").select("doc_id", (F.col("start") + F.col("tokens_before")).alias("start"),
                                            "n_tokens", "ids_crc32")


def tokenize_corpus(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write the tokens of all documents to a new folder below the checkpoint folder and check them by reading back.

    Without ``vocabulary``, the file is taken from the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = scratch_folder(docs.sparkSession, "tokens")
    write_tokens(docs, folder, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_checksums(docs.sparkSession, folder)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the ``documents`` of a folder."""
    return tokenize_corpus(spark.read.parquet(f"{folder}/documents.parquet"))
