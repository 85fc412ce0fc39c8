"""Token files against the tokenizer applied to whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import tokens
from ledgerlens.llm.tokens import VOCABULARY, token_checksums, tokenize_corpus, write_tokens

# Made-up texts with odd spacing, control characters and several scripts.
TEXTS = [None, "", " ", "a  b   c", "\n\n x\t\ty ", "it's  's ' s", "Größe ça 123 4.5", "漢字 かな  한글", "x\0y z",
         "<|endoftext|> tail", " a  b　c", "word " * 3000, "a   b\u0085 c", "last\r\n line "]


@pytest.fixture
def docs(spark):
    rows = [(i * 3 % 14, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def expected(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = True
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_round_trip(docs):
    got = sorted(map(tuple, tokenize_corpus(docs).collect()))
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_files_are_in_order_and_encoded_as_promised(spark, docs, out_dir):
    import pyarrow.parquet as pq
    write_tokens(docs, f"{out_dir}/t", os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    files = sorted(f for f in os.listdir(f"{out_dir}/t/tokens") if f.startswith("part"))
    ids, encodings = [], {}
    for f in files:
        meta = pq.ParquetFile(f"{out_dir}/t/tokens/{f}").metadata
        ids += pq.read_table(f"{out_dir}/t/tokens/{f}", columns=["doc_id"])["doc_id"].to_pylist()
        for c in range(meta.num_columns) if meta.num_row_groups else []:
            column = meta.row_group(0).column(c)
            encodings[column.path_in_schema.split(".")[0]] = column.encodings
            assert column.has_offset_index and column.has_column_index
    assert ids == sorted(ids) and len(ids) == len(TEXTS)
    assert "DELTA_BINARY_PACKED" in encodings["doc_id"]
    assert "RLE_DICTIONARY" in encodings["token_ids"]
    assert token_checksums(spark, f"{out_dir}/t").count() == len(TEXTS)


def test_empty_table(spark):
    assert tokenize_corpus(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_memory_for_known_pieces_is_bounded(monkeypatch):
    """Made-up Cyrillic texts are single long pieces, which are not remembered; short ones only up to the bound."""
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoder, plain = tokens.WordEncoder(path), Tokenizer.from_file(path)
    for k in range(60):
        texts = [f"слово{k}{i} ещё слово " * 20 + f"word{k} and others{i}" for i in range(20)]
        ids, sizes = encoder.encode(pa.array(texts))
        assert ids.tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids] and len(sizes) == 20
        assert encoder.known_bytes < 60_000 and all(len(piece) < 25 for piece in encoder.known)


def test_pieces_never_change_the_ids():
    """Random texts, made up of characters that token borders depend on."""
    rng, path = random.Random(4), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoder, plain = tokens.WordEncoder(path), Tokenizer.from_file(path)
    parts = [*"aZst 09'\"(.,!_-\n\r\t\0\x1c\x7f", "  ", "\n\n", "'s", "'ll", "the", "é", "×", "÷", "ė", "ķ", "ß", "ɏ", "ʰ", "«", "\u00a0", "\u0085",
             "e\u0301", "\u0301", "\u2003", "\u2014", "я", "漢", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(30_000)]
    ids, sizes = encoder.encode(pa.array(texts)[5:])
    found = [plain.encode(t, add_special_tokens=False).ids for t in texts[5:]]
    assert sizes.tolist() == [len(f) for f in found]
    assert ids.tolist() == [i for f in found for i in f]


def test_a_word_is_encoded_once_whatever_surrounds_it(monkeypatch):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded, ids_of = [], encoder._piece_ids
    monkeypatch.setattr(encoder, "_piece_ids", lambda piece: encoded.append(piece) or ids_of(piece))
    for marks in ("***", "###", ")", "\n", "?!", "%"):
        encoder.encode(pa.array([f"some word{marks} and word{marks}"]))
    assert sum("word" in piece for piece in encoded) == 1
