"""Journal balance rules on hand-sized journals, including odd rows."""

from __future__ import annotations

import math

import pytest

from ledgerlens.operators.journals import (
    journal_totals,
    unbalanced_journal_totals,
    unbalanced_lines,
)
from tests.helpers import as_set, gl_frame

NAN = float("nan")

JOURNALS = [
    ("U1-J1-2024", "1", "1000", 100.0), ("U1-J1-2024", "2", "2000", -100.0),
    ("U1-J2-2024", "1", "1000", 100.0), ("U1-J2-2024", "2", "2000", -60.0),
    ("U1-J2-2024", "3", "2000", 0.0), ("U1-J2-2024", "10", "2000", -30.0),
    ("U1-J3-2024", "1", "1000", 0.1), ("U1-J3-2024", "2", "1000", 0.2),
    ("U1-J3-2024", "3", "2000", -0.3),
    ("U1-J4-2024", "1", "1000", 10.001), ("U1-J4-2024", "2", "2000", -10.0),
    ("U1-J5-2024", "1", "1000", 0.005),
    ("U1-J6-2024", "1", "1000", 5.0), ("U1-J6-2024", "2", "1000", 0.000001),
    ("U1-J7-2024", "1", "1000", 5.0), ("U1-J7-2024", "2", "1000", None),
    ("U1-J8-2024", "1", "1000", 100.005), ("U1-J8-2024", "2", "2000", -100.0),
    ("U1-J9-2024", "1", "1000", NAN), ("U1-J9-2024", "2", "1000", 1.0),
    (None, "1", "1000", 9.0),
]


def _lines_by_journal(df):
    out: dict[str, list[str]] = {}
    for r in df.collect():
        out.setdefault(r["GL_Journal_ID"].split("-")[1], []).append(r["GL_Line_Number"])
    return out


@pytest.mark.parametrize("rule, expected", [
    ({}, {"J2": ["1", "10", "2"], "J5": ["1"], "J6": ["1", "2"], "J7": ["1"],
          "J8": ["1", "2"], "J9": ["1", "2"]}),
    ({"rounding": "half_even"}, {"J2": ["1", "10", "2"], "J6": ["1", "2"], "J7": ["1"],
                                 "J9": ["1", "2"]}),
    ({"tolerance": "0.00001"}, {"J2": ["1", "10", "2"], "J4": ["1", "2"], "J5": ["1"],
                                "J6": ["1"], "J7": ["1"], "J8": ["1", "2"], "J9": ["1", "2"]}),
])
def test_flag_rules(spark, rule, expected):
    report = unbalanced_lines(gl_frame(spark, JOURNALS), **rule)
    assert report.columns == ["GL_Journal_ID", "GL_Line_Number", "GL_Effective_Date",
                              "GL_Account_Number", "GL_Local_Amount"]
    assert _lines_by_journal(report) == expected


def test_report_is_sorted_as_text(spark):
    rows = [(r[0], r[1]) for r in unbalanced_lines(gl_frame(spark, JOURNALS)).collect()]
    assert rows == sorted(rows)


def test_shuffle_and_measured_joins_agree(spark):
    gl = gl_frame(spark, JOURNALS)
    a = as_set(unbalanced_lines(gl, join="shuffle"))
    b = as_set(unbalanced_lines(gl, join="measured", broadcast_limit_bytes=0))
    c = as_set(unbalanced_lines(gl, join="measured"))
    assert a == b == c


def test_repeated_line_appears_twice(spark):
    rows = [("U1-J1-2024", "1", "1000", 5.0), ("U1-J1-2024", "1", "1000", 5.0)]
    assert unbalanced_lines(gl_frame(spark, rows)).count() == 2


def test_journal_totals_are_exact(spark):
    totals = {r["GL_Journal_ID"]: (r["Journal_Total"], r["Line_Count"])
              for r in journal_totals(gl_frame(spark, JOURNALS)).collect()}
    assert totals["U1-J3-2024"] == (0.0, 3)
    assert totals["U1-J2-2024"] == (10.0, 3)
    assert math.isnan(totals["U1-J9-2024"][0])
    assert None not in totals
    flagged = {r["GL_Journal_ID"]: r["Line_Count"]
               for r in unbalanced_journal_totals(gl_frame(spark, JOURNALS)).collect()}
    assert set(flagged) == {f"U1-{j}-2024" for j in ("J2", "J5", "J6", "J7", "J8", "J9")}


def test_exact_totals_do_not_depend_on_partitioning(spark, small_folder):
    from ledgerlens.sources.readers import read_gl

    gl = read_gl(spark, f"{small_folder}/gl_lines.parquet")
    a = as_set(journal_totals(gl.repartition(3)))
    b = as_set(journal_totals(gl.repartition(7)))
    assert a == b


def test_unknown_rule_rejected(spark):
    with pytest.raises(ValueError):
        unbalanced_lines(gl_frame(spark, JOURNALS), rounding="up")
