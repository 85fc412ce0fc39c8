"""Audit controls: postings after year end, opening balances that do not carry over, and journals posted twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import EXACT_TYPE, ExactAmount, amount_parts, is_finite, sum_of_parts
from ledgerlens.operators.sizing import dealt_out, measured_join_side
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.contracts import GL_NAMES, TB_ACCOUNT_KEY


def posting_date(text: Column) -> Column:
    """A date written as YYYY-MM-DD, YYYYMMDD or DD/MM/YYYY; null for any other text and for impossible dates."""
    dashed = F.regexp_replace(text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    dashed = F.regexp_replace(dashed, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(dashed.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dashed).try_cast("date")


def _counted(gl: DataFrame) -> DataFrame:
    """Lines that belong to a journal and have an amount; NaN is one."""
    return gl.where(F.col("GL_Journal_ID").isNotNull() & (F.col("GL_Local_Amount") != 0))


def late_postings(gl: DataFrame, calendar: DataFrame) -> DataFrame:
    """Journals with lines dated after the end of the fiscal year they are posted to.

    A year that the calendar lists more than once ends on its latest end date.
    Lines without a readable date or a known year end are not late. Returns
    each journal's number of late lines, their latest date and the most days
    that one lies after its year end.
    """
    ends = (calendar.where("FC_End_Date is not null and FC_Business_Unit_Code is not null and FC_Fiscal_Year is not null")
            .groupBy(F.col("FC_Business_Unit_Code").alias("GL_Business_Unit_Code"),
                     F.col("FC_Fiscal_Year").alias("GL_Fiscal_Year"))
            .agg(F.max("FC_End_Date").alias("year_end")))
    ends = measured_join_side(ends, ["GL_Business_Unit_Code", "GL_Fiscal_Year"])
    dated = _counted(gl).select("GL_Journal_ID", "GL_Business_Unit_Code", "GL_Fiscal_Year",
                                posting_date(F.col("GL_Effective_Date")).alias("posted"))
    return (dated.join(ends, ["GL_Business_Unit_Code", "GL_Fiscal_Year"]).where("posted > year_end")
            .groupBy("GL_Journal_ID")
            .agg(F.count(F.lit(1)).alias("Late_Lines"), F.max("posted").alias("Latest_Date"),
                 F.max(F.date_diff("posted", "year_end")).alias("Days_Late")))


def opening_balance_check(tb: DataFrame) -> DataFrame:
    """Each account's opening balance against its ending balance of the year before.

    Covers every year of a unit that follows another year of that unit, and
    every account with rows in either year; a missing side counts as 0. Sums
    are exact. Rows without a unit, an account or a four-digit year are left
    out.
    """
    unit, year, account = TB_ACCOUNT_KEY
    tb = tb.where(F.col(unit).isNotNull() & F.col(account).isNotNull() & F.col(year).rlike(r"\A[0-9]{4}\z"))
    next_year = F.format_string("%04d", F.col(year).cast("int") + 1)

    def sums(year_label: Column, amount: str, name: str) -> DataFrame:
        return (tb.select(F.col(unit).alias("Business_Unit_Code"), year_label.alias("Fiscal_Year"),
                          F.col(account).alias("Account_Number"), *amount_parts(amount, name))
                .groupBy("Business_Unit_Code", "Fiscal_Year", "Account_Number").agg(*sum_of_parts(name)))

    years = tb.select(F.col(unit).alias("Business_Unit_Code"), F.col(year).alias("Fiscal_Year")).distinct()
    following = tb.select(F.col(unit).alias("Business_Unit_Code"), next_year.alias("Fiscal_Year")).distinct()
    checked = measured_join_side(years.join(following, ["Business_Unit_Code", "Fiscal_Year"]),
                                 ["Business_Unit_Code", "Fiscal_Year"])
    both = (sums(F.col(year), "TB_Amount_Opening_Balance", "opening")
            .join(sums(next_year, "TB_Amount_Ending_Balance", "prior"),
                  ["Business_Unit_Code", "Fiscal_Year", "Account_Number"], "full")
            .join(checked, ["Business_Unit_Code", "Fiscal_Year"], "left_semi"))
    prior, opening = (ExactAmount.from_columns(name).fill_zero() for name in ("prior", "opening"))
    return both.select("Business_Unit_Code", "Fiscal_Year", "Account_Number",
                       prior.as_double().alias("Prior_Ending_Balance"), opening.as_double().alias("Opening_Balance"),
                       (opening - prior).as_double().alias("Difference"))


def duplicate_journals(gl: DataFrame) -> DataFrame:
    """Journals whose lines pair off with those of another: same units, accounts and amounts, in any order.

    A line loaded twice counts once. Each journal is reduced to its number of
    lines and to sums of two 64-bit hashes of their contents, which do not
    depend on order, so that no journal has to fit into one task. Repeated lines
    are only looked for in journals whose smallest and largest hashes are those
    of another one: repeats don't change these, and twins share them.
    """
    checkpoint_root(gl.sparkSession)
    amount = F.col("GL_Local_Amount")
    content = [F.col("GL_Business_Unit_Code").isNull(), F.col("GL_Business_Unit_Code"), F.col("GL_Account_Number").isNull(),
               F.col("GL_Account_Number"), F.when(is_finite(amount), amount).cast(EXACT_TYPE),
               F.when(~is_finite(amount), amount)]
    hashes = [F.xxhash64(*content).alias("x"), F.xxhash64(F.lit("second"), *reversed(content)).alias("y")]
    ends = [end(name).alias(f"{name}_{end.__name__}") for name in ("x", "y") for end in (F.min, F.max)]
    outline = _counted(gl).select("GL_Journal_ID", *hashes).groupBy("GL_Journal_ID").agg(*ends).checkpoint()
    shared = outline.groupBy("x_min", "x_max", "y_min", "y_max").agg(F.count(F.lit(1)).alias("journals")).where("journals > 1").drop("journals")
    alike = outline.join(measured_join_side(shared, []), shared.columns, "left_semi").select("GL_Journal_ID")
    candidates = _counted(gl).join(measured_join_side(alike, ["GL_Journal_ID"]), "GL_Journal_ID", "left_semi").select(*GL_NAMES)
    lines = dealt_out(candidates, *[c for c in GL_NAMES if c != "GL_Local_Amount"]).distinct().select("GL_Journal_ID", *hashes)
    # Halves of the hashes are summed, so that the sums cannot overflow.
    halves = [F.sum(half(F.col(name))).alias(f"{name}{i}") for name in ("x", "y")
              for i, half in enumerate((lambda c: F.shiftright(c, 32), lambda c: c.bitwiseAND(F.lit(0xFFFFFFFF))))]
    journals = lines.groupBy("GL_Journal_ID").agg(F.count(F.lit(1)).alias("Line_Count"), *halves).checkpoint()
    same = ["Line_Count", "x0", "x1", "y0", "y1"]
    twins = (journals.groupBy(*same).agg(F.min("GL_Journal_ID").alias("First_Journal_ID"),
                                         F.count(F.lit(1)).alias("Journal_Count")).where("Journal_Count > 1"))
    return journals.join(twins, same).select("GL_Journal_ID", "First_Journal_ID", "Journal_Count", "Line_Count")
