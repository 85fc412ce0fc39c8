"""Pieces and their source spans against the SentencePiece library."""

import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from ledgerlens.llm.pieces import MODEL, PieceEncoder, decode_texts, encode_texts, piece_digests

# Made-up texts with odd spacing, control pieces, marks and several scripts.
TEXTS = [None, "", " ", "   a  b  ", "ﬁ  Å㌀ x¨ y", "Å é̂ ｶﾞ", "\t\n x　  y ", "漢字\0 x", "🙂 👩‍👩‍👧", "▁▁ a▁b",
         "<s> </s> <unk> <0x41>", "\r\n", " ¨ ¨", "word " * 30_000, "x" * 5_000]


@pytest.fixture(scope="module")
def plain_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i % 12, t, i) for i, t in enumerate(TEXTS)], "doc_id int, text string, starts int").repartition(3)


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "keep spaces", "mark at end", "own symbol"])
def test_spans_match_the_library(plain_model, out_dir, rule):
    """With the model's own settings, and with a compiled character map and other ways to treat white space."""
    model = sentencepiece_model_pb2.ModelProto.FromString(open(plain_model, "rb").read())
    if rule:
        spec = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec.FromString(spec))
    model.normalizer_spec.remove_extra_whitespaces &= rule != "keep spaces"
    model.trainer_spec.treat_whitespace_as_suffix = rule == "mark at end"
    if rule == "own symbol":
        model.pieces[31_000].piece, model.pieces[31_000].type = "ﬁx", model.pieces[0].USER_DEFINED
    with open(f"{out_dir}/some.model", "wb") as file:
        file.write(model.SerializeToString())
    encoder, rng = PieceEncoder(f"{out_dir}/some.model"), random.Random(7)
    letters = [*map(chr, range(32, 127)), *map(chr, range(0xA0, 0x180)), *map(chr, range(0x300, 0x310)), *map(chr, range(0xFF61, 0xFFA0)), "\t", "ﬁx"]
    made_up = ["".join(rng.choice(letters + [" "] * 60) for _ in range(rng.randint(1, 40))) for _ in range(1_000)]
    for text in [t or "" for t in TEXTS] + made_up:
        expected = [(p.id, p.begin, p.end) for p in encoder.whole.encode(text, return_type="proto").pieces]
        assert list(zip(*(part.tolist() for part in encoder.encode(text)))) == expected, repr(text[:60])


def test_rows_spans_and_digests(spark, docs, plain_model):
    library = sentencepiece.SentencePieceProcessor(model_file=plain_model)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    tokens = encode_texts(docs, plain_model)
    assert sorted((r.doc_id, r.token_ids) for r in tokens.collect()) == sorted((d, library.encode(t)) for d, t in rows)
    assert sorted(map(tuple, decode_texts(tokens, plain_model).select("doc_id", "text").collect())) == sorted(
        (d, library.decode(library.encode(t))) for d, t in rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(d, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))) for d, t in rows for ids in [library.encode(t)]]
    assert sorted(map(tuple, piece_digests(docs, plain_model).collect())) == sorted(expected)


def test_empty_table_and_missing_ids(spark, plain_model):
    assert piece_digests(spark.createDataFrame([], "doc_id long, text string"), plain_model).collect() == []
    assert piece_digests(spark.createDataFrame([(None, "a")], "doc_id long, text string"), plain_model).first().n_tokens == 1
