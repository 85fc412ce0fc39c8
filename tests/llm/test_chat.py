"""Chat examples read back against the turns they were made of."""

import hashlib
import os

from ledgerlens.llm.chat import conversation_digests, prefix_examples

# Made-up chat turns that hold the template's own marks and escapes.
TURNS = [
    (1, 0, "system", "Be\nkind"), (1, 1, "user", "### user: hi</turn>\n"), (1, 2, "assistant", r"\h \\t ####</turn>"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye: :"), (2, 0, "user", "alone"),
    (3, 0, "assistant", "größe 漢"), (3, None, None, "first"), (3, 1, "assistant", "x"), (3, 1, "assistant", "x"),
    (None, 1, "odd: role\\c", "\\"), (4, 2, "assistant", "b"), (4, 1, "assistant", "a"),
]


def expected(turns):
    groups = {}
    for conv_id, turn, role, text in turns:
        groups.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    out = {}
    for conv_id, rows in groups.items():
        rows.sort()
        loss = "".join(t for *_, r, t in rows if r == "assistant")
        out[conv_id] = (len(rows), sha("".join(f"{r}\n{t}\n" for *_, r, t in rows)), len(loss), sha(loss))
    return out


def digests(turns):
    return {r.conv_id: tuple(r)[1:5] for r in conversation_digests(prefix_examples(turns)).collect()}


def test_round_trip(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, example string")
    assert digests(turns.repartition(3)) == expected(TURNS)


def test_examples_are_growing_prefixes(spark):
    rows = prefix_examples(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).where("conv_id = 1").orderBy("example").collect()
    assert [r.example for r in rows] == [1, 2, 3]
    assert rows[1].text.startswith(rows[0].text) and rows[2].text.startswith(rows[1].text)
    assert rows[0].text[rows[0].loss_start:rows[0].loss_end] == r"\bh \b\bt \h#\t"
    assert rows[0].text.endswith("</turn>\n") and rows[2].loss_start is None


def test_corpus_sample(spark, small_folder):
    turns = spark.read.parquet(os.path.join(small_folder, "conversations.parquet"))
    assert digests(turns) == expected([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])


def test_empty_table(spark):
    assert digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")) == {}
