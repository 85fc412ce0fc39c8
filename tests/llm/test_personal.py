"""Personal data against plain searches of the same forms, and discoveries by context."""

import hashlib
import os
import random
import re

from ledgerlens.llm import personal
from ledgerlens.llm.personal import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15
                    or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits))):
                continue
            spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    joined = ",".join(s for *_, s in sorted(spans))
    return tuple(sum(o == k for _, o, _ in spans) for k in range(4)) + (hashlib.sha256(joined.encode()).hexdigest(),)


def compare(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = personal_data(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:6] == expected(texts[r.doc_id]), texts[r.doc_id]


def test_odd_texts(spark):
    """Made-up identifiers, whole, broken and run together."""
    texts = [None, "", "a@b.c_x@y.z", "@a.b x@y x@.y é漢 ü.x@y-z.de.", "1.2.3.4.5.6.7.8", "256.1.1.1 000255.1.1.0001 1.2.3",
             "4111 1111 1111 1111", "4111-1111-1111-1111 4111111111111111", "4111  1111 1111 1111", "+1 (523) 555-1055 ", "+49", "+1-2",
             "𝒳 +1 234 567 890.", "9" * 60_000, "a" * 60_000 + "@", "+1" + " " * 60_000, "1." * 5000, "0000000000000 1.1.1.1x@y.z"]
    rng = random.Random(4)
    texts += ["".join(rng.choices("019 .-+@a()_\n", k=60)) for _ in range(300)]
    compare(spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string"))


def test_corpus_sample(spark, small_folder):
    compare(spark.read.parquet(os.path.join(small_folder, "documents.parquet")))


def test_patterns_discover_other_forms(spark):
    """Made-up contacts: a cue that introduces addresses also introduces a handle."""
    rows = [(i, f"the sea was calm. write me: person{i}@mail.example today") for i in range(8)]
    rows += [(90, "go on and write me: user77-at-home soon"), (91, "it was calm. the sea 1999 again"), (92, "in 1999 it was")]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[90].spans == "email:20:34" and got[90].n_discovered == 1 and got[90].n_email == 0
    assert got[91].spans == "" and got[92].spans == ""


def test_unrelated_documents_leave_discoveries(spark):
    """Made-up contacts: many addresses elsewhere don't take a pattern away."""
    rows = [(i, f"the sea was calm. write me: person{i}@mail.example today") for i in range(8)]
    rows += [(90, "go on and write me: user77-at-home soon"), *((
        100 + i, " ".join(f"x{i}.{k}@list.example" for k in range(50))) for i in range(400))]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100].n_email == 50 and got[90].spans == "email:20:34"


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_uses_are_counted_before_they_are_joined(spark):
    """The join gets one row for each pair of words, however often it occurs."""
    docs = spark.createDataFrame([(1, "Call me at once, call me " * 50), (2, "call  ME"), (3, None), (4, "me")], "doc_id long, text string")
    uses = personal._uses(docs, spark.createDataFrame([("call me",), ("never used",)], "context string"))
    assert list(map(tuple, uses.collect())) == [("call me", 101)]
    plan = uses._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate") < plan.index("Generate")
