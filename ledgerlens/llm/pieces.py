"""Encoding and decoding with SentencePiece models that keep track of the source bytes of every piece.

A model first rewrites a text: its compiled character map replaces the longest
prefix it knows, again and again, and white space becomes a visible mark. This
module does that step itself and records where each byte of the result came
from. The model's pieces of the result are then projected back, so that every
token has a span of bytes in the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Model file in the folder of tokenizer files.
MODEL = "piece_bpe_32k.model"
#: The mark that stands for a space.
SPACE = "▁"
#: Tokens after which the rows so far are passed on.
_TOKENS_PER_BATCH = 1 << 20


def character_map(compiled: bytes) -> dict[str, str]:
    """Every prefix that a model rewrites, with its replacement.

    The map is stored as the size of a double-array trie, the trie and the
    replacements, each ended by a zero byte. A unit of the trie holds a label
    in its lowest byte, a flag for keys that end there, and an offset.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64)
    replacements = compiled[4 + size:]
    offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    found, level = {}, [(b"", int(offset(units[0])))]
    while level:
        deeper = []
        for prefix, base in level:
            places = base ^ np.arange(1, 256)
            inside = np.where(places < len(units), places, 0)
            for label in np.flatnonzero((units[inside] & 0x800000FF) == np.arange(1, 256)) + 1:
                place = base ^ int(label)
                child = place ^ int(offset(units[place]))
                key = prefix + bytes([label])
                if units[place] & 0x100:
                    start = int(units[child]) & 0x7FFFFFFF
                    found[key.decode()] = replacements[start:replacements.index(b"\0", start)].decode()
                deeper.append((key, child))
        level = deeper
    return found


def _one_of(characters: set[str]) -> str:
    return "[" + "".join(map(re.escape, sorted(characters))) + "]"


class Normalizer:
    """Rewrites texts as a model does and tells where each byte of the result came from."""

    def __init__(self, model) -> None:
        spec = model.normalizer_spec
        self.prefix, self.squeeze, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.at_end = model.trainer_spec.treat_whitespace_as_suffix
        # Symbols that a model's user defined are never rewritten, so they go first.
        symbols = {p.piece: p.piece for p in model.pieces if p.type == p.USER_DEFINED}
        self.tables = [table for table in (symbols, character_map(spec.precompiled_charsmap)) if table]
        keys = [key for table in self.tables for key in table]
        self.longest = max(map(len, keys), default=0)
        single, pairs = {k for k in keys if len(k) == 1}, [k for k in keys if len(k) > 1]
        places = [_one_of(single)] if single else []
        if pairs:
            places.append(f"{_one_of({k[0] for k in pairs})}(?={_one_of({k[1] for k in pairs})})")
        self.candidate = re.compile("|".join(places)) if places else None

    def _rewritten(self, text: str) -> Iterator[tuple[str, str, bool]]:
        """The text in stretches (source, result, whether the source was replaced as a whole)."""
        done = at = 0
        while self.candidate and (place := self.candidate.search(text, at)):
            start = place.start()
            at = start + 1
            match = next(((text[start:start + n], table) for table in self.tables for n in range(self.longest, 0, -1)
                          if text[start:start + n] in table), None)
            if match:
                if start > done:
                    yield text[done:start], text[done:start], False
                yield match[0], match[1][match[0]], True
                done = at = start + len(match[0])
        yield text[done:], text[done:], False

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The rewritten text, and the source position of each of its UTF-8 bytes and of its end."""
        parts, sources, before = [], [], 0
        for source, result, whole in self._rewritten(text):
            data = np.frombuffer(result.encode(), np.uint8)
            starts = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, np.arange(len(data)), 0))
            parts.append(data)
            sources.append(np.full(len(data), before) if whole else starts + before)
            before += len(source.encode()) if whole else len(data)
        data, source, end = np.concatenate(parts), np.concatenate(sources), before
        space = data == 0x20
        if self.squeeze:
            kept = ~space | ~np.concatenate([[True], space[:-1]])
            data, source, space = data[kept], source[kept], space[kept]
            if len(data) and space[-1]:
                data, source, space, end = data[:-1], source[:-1], space[:-1], source[-1]
        if not len(data):
            return "", np.array([end])
        if self.prefix:
            added = [(data, [0x20]), (space, [True]), (source, [end])] if self.at_end else [([0x20], data), ([True], space), (source[:1], source)]
            data, space, source = map(np.concatenate, added)
        result = data.astype(np.uint8).tobytes().decode()
        if self.escape:
            result, source = result.replace(" ", SPACE), np.repeat(source, np.where(space, len(SPACE.encode()), 1))
        return result, np.append(source, end)


class PieceEncoder:
    """A model that encodes whole texts to ids with their source spans, and decodes ids."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        self.normalize = Normalizer(model)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.fallback = model.trainer_spec.byte_fallback
        #: Bytes that each piece covers in a rewritten text.
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces])
        spec = model.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text, and the start and end of each in the text's UTF-8 bytes."""
        rewritten, source = self.normalize(text)
        ids = np.array(self.plain.encode(rewritten), np.int32)
        if self.fallback:
            sizes = self.sizes[ids]
        else:  # A piece outside the vocabulary has any length.
            sizes = np.array([len(piece.encode()) for piece in self.plain.encode(rewritten, return_type="str")], np.int64)
        ends = np.cumsum(sizes)
        return ids, source[ends - sizes].astype(np.int32), source[ends].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return self.whole.decode(ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(found))


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Each document as (doc_id, token_ids, starts, ends), one row per row of ``docs``.

    The ids are those of the SentencePiece library without begin and end ids;
    ``starts`` and ``ends`` are positions in the text's UTF-8 bytes, end
    exclusive. Of a character that is spelled in bytes, the last one has the
    span. ``model`` is a path that every worker can open. Null and empty texts
    have no tokens. Columns besides doc_id and text are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            texts, first, tokens, found = batch["text"], 0, 0, []
            for row in range(len(texts)):
                found.append(encoder.encode(texts[row].as_py() or ""))
                tokens += len(found[-1][0])
                if tokens >= _TOKENS_PER_BATCH or row == len(texts) - 1:
                    yield pa.record_batch([batch["doc_id"].slice(first, len(found)), *map(_lists, map(list, zip(*found)))],
                                          ["doc_id", "token_ids", "starts", "ends"])
                    first, tokens, found = row + 1, 0, []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, starts array<int>, ends array<int>")


def decode_texts(tokens: DataFrame, model: str) -> DataFrame:
    """Rows (doc_id, token_ids) with the text that the ids spell. Null counts as no ids, which spell an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            texts = [encoder.decode(ids.as_py() or []) for ids in batch["token_ids"]]
            yield pa.record_batch([batch["doc_id"], batch["token_ids"], pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, text string")


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids, comma-joined, and of the text they spell."""
    decoded = decode_texts(encode_texts(docs, model), model)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the ``documents`` of a folder; the model is in the folder that TOKENIZER_DIR names."""
    return piece_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
