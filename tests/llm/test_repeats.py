"""Repeated passages against passages planted in random texts."""

import random

import pytest

from ledgerlens.llm.repeats import repeated_passages, without_repeats


def words(rng, n):
    """Made-up words, some with accents."""
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture
def planted(spark):
    rng = random.Random(5)
    passages = [words(rng, 60) for _ in range(12)]
    texts = {i: words(rng, rng.randint(60, 400)) for i in range(60)}
    spots = {}
    for k, passage in enumerate(passages):
        for doc in rng.sample(range(60), 3):
            if doc not in spots:
                spots[doc] = (len(texts[doc]) + 1, passage)
                texts[doc] = f"{texts[doc]} {passage} {words(rng, 30)}"
    texts.update({100: None, 101: "", 102: "short"})
    rows = [(i, t, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string"), texts, spots


def test_finds_planted_passages_and_nothing_else(planted):
    docs, texts, spots = planted
    counts = {}
    for _, passage in spots.values():
        counts[passage] = counts.get(passage, 0) + 1
    wanted = {doc for doc, (_, passage) in spots.items() if counts[passage] > 1}
    got = repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == wanted
    for r in got:
        start, passage = spots[r.doc_id]
        assert start <= r.start < r.end <= start + len(passage) + 1
        assert texts[r.doc_id][r.start:r.end].strip() in passage


def test_removal_keeps_one_copy(spark):
    rng = random.Random(1)
    rows, own = [], {}
    for k in range(12):
        shared, a, own[k] = words(rng, 80), words(rng, 50), words(rng, 50)
        rows += [(k, f"{a} {shared}"), (100 + k, f"{shared} {own[k]}")]
    docs = spark.createDataFrame(rows + [(999, None)], "doc_id long, text string")
    got = dict(map(tuple, without_repeats(docs).collect()))
    before = dict(rows)
    assert got[999] is None
    assert all(got[k] == before[k] for k in own)
    assert all(got[100 + k].endswith(own[k][60:]) for k in own)
    removed = sum(len(before[100 + k]) - len(got[100 + k]) for k in own)
    assert removed > 0.65 * sum(len(before[100 + k]) - len(own[k]) for k in own)


def test_adjacent_passages_are_told_apart(spark):
    """A passage seen before, directly followed by one that occurs here first and again later."""
    rng = random.Random(6)
    rows, fresh = [], {}
    for k in range(20):
        old, fresh[k] = words(rng, 100 if k % 2 else 60), words(rng, 60 if k % 2 else 100)
        rows += [(k, f"{words(rng, 30)} {old}"), (100 + k, f"{old} {fresh[k]}"), (200 + k, f"{old} {fresh[k]}")]
    got = dict(map(tuple, without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    before = dict(rows)
    for k in fresh:
        assert got[k] == before[k] and got[100 + k].endswith(fresh[k])
        assert len(got[100 + k]) < len(before[100 + k]) - 100 and len(got[200 + k]) < 0.5 * len(before[200 + k])


def test_short_passages_are_found_to_their_ends(spark):
    """Passages of exactly 50 words are reported whole, those of 49 are not."""
    rng = random.Random(3)
    rows, spots = [], {}
    for k in range(500):
        passage, short = words(rng, 50), words(rng, 49)
        for doc in (k, 1000 + k):
            before = (words(rng, rng.randint(0, 60)) + " ").lstrip()
            spots[doc] = (len(before), len(before) + len(passage))
            rows += [(doc, f"{before}{passage} {words(rng, 20)}"), (5000 + doc, f"{words(rng, 30)} {short} {words(rng, 20)}")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in got} & set(spots)) >= 0.98 * len(spots)
    assert sum(r.doc_id >= 5000 for r in got) <= 4  # neighbouring words may agree by chance
    # A chunk can end behind the space that follows the passage.
    exact = sum(r.doc_id in spots and r.start == spots[r.doc_id][0] and r.end - spots[r.doc_id][1] in (0, 1) for r in got)
    assert exact >= 0.98 * len(got)


@pytest.mark.parametrize("partial, missed", [(False, 0.0), (True, 0.15)])
def test_matches_brute_force(spark, partial, missed):
    """Words inside any window that also occurs elsewhere, found by listing all windows.

    Passages that always occur whole are found exactly; of those that overlap in part, most words are.
    """
    rng = random.Random(11)
    least, pool = 50, [words(rng, 150).split() for _ in range(15)]
    texts = {}
    for doc in range(80):
        parts = []
        for _ in range(rng.randint(1, 4)):
            begin, end = rng.choice([(0, 60), (60, 100), (100, 150)])
            if partial:
                begin = rng.randint(0, 60)
                end = begin + rng.randint(5, 90)
            parts += rng.choice(pool)[begin:end] + words(rng, rng.randint(3, 60)).split()
        texts[doc] = parts
    texts[80] = words(rng, 70).split() * 2000  # a very long text that repeats itself
    windows = {}
    for doc, found in texts.items():
        for i in range(len(found) - least + 1):
            windows.setdefault(tuple(found[i:i + least]), []).append((doc, i))
    wanted = {(doc, i + k) for spots in windows.values() if len(spots) > 1 for doc, i in spots for k in range(least)}

    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()] + [(None, "x"), (90, None)], "doc_id long, text string")
    got = set()
    for r in repeated_passages(docs, least).collect():
        text = " ".join(texts[r.doc_id])
        begin = len(text[:r.start].split())
        got |= {(r.doc_id, begin + k) for k in range(len(text[r.start:r.end].split()))}
    assert {x for x in wanted - got if x[0] == 80} == set()
    wanted, got = ({x for x in spots if x[0] < 80} for spots in (wanted, got))
    assert len(wanted - got) <= missed * len(wanted)
    assert len(got - wanted) <= 0.2 * missed * len(wanted) + 5  # words beside a passage may agree by chance


def test_rows_that_share_an_id(spark):
    """Such rows are not told apart, but they do no harm to others."""
    rng = random.Random(2)
    passage = words(rng, 80)
    rows = [(1, passage), (2, f"{words(rng, 30)} {passage}"), (3, None), (3, passage), (3, passage), (3, ""), (None, passage)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} >= {1, 2}
    assert [(r.start, r.end) for r in got if r.doc_id == 1] == [(0, len(passage))]


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
