"""Clearing of accounts: lines that cancel each other, and the lines left open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import EXACT_TYPE, is_finite
from ledgerlens.operators.controls import posting_date
from ledgerlens.operators.running import running_sums
from ledgerlens.operators.sizing import dealt_out, measured_join_side, split_by_keys
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.contracts import GL_NAMES
from ledgerlens.sources.readers import read_gl
from ledgerlens.sources.sinks import refuse_overlap, write_report

_SAME = ["GL_Business_Unit_Code", "GL_Account_Number", "_size"]


def offsetting_copies(gl: DataFrame) -> DataFrame:
    """Ledger lines with ``copies``, how many equal lines a row stands for, and ``cancelled``, how many of them cancel.

    A debit and a credit of one unit and account cancel if they add up to 0;
    each line cancels one other at most, and as many as possible do. The number
    of pairs of an amount is the smaller of its numbers of debits and credits,
    so pairs are never listed. Only where one side has more lines are these put
    in order, by posting date, journal and line number with nulls last. Lines of
    an amount that only one side has are passed on as they are read.
    """
    checkpoint_root(gl.sparkSession)
    amount = F.col("GL_Local_Amount")
    value = F.when(is_finite(amount), amount).cast(EXACT_TYPE)
    lines = gl.select(*GL_NAMES, value.alias("_value")).withColumn("_size", F.abs("_value"))
    sizes = lines.where("GL_Business_Unit_Code IS NOT NULL AND GL_Account_Number IS NOT NULL AND _size > 0").select(*_SAME, "_value")
    pairs = (dealt_out(sizes, *_SAME).groupBy(*_SAME)
             .agg(F.count_if(F.col("_value") > 0).alias("_debits"), F.count_if(F.col("_value") < 0).alias("_credits"))
             .where("_debits > 0 AND _credits > 0"))
    pairs = measured_join_side(pairs, _SAME[:2])
    likely, others = split_by_keys(lines, pairs, _SAME)
    known = likely.join(pairs, _SAME, "left")
    own = F.when(F.col("_value") > 0, F.col("_debits")).otherwise(F.col("_credits"))
    known = known.select(*GL_NAMES, "_value", F.coalesce(own, F.lit(0)).alias("_own"),
                         F.coalesce(F.least("_debits", "_credits"), F.lit(0)).alias("_pairs")).checkpoint()
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    settled = (known.where("_own = _pairs").select(*GL_NAMES, one.alias("copies"), F.when(F.col("_pairs") > 0, one).otherwise(none).alias("cancelled"))
               .unionByName(others.select(*GL_NAMES, one.alias("copies"), none.alias("cancelled"))))
    contested = (known.where("_own <> _pairs").groupBy(*GL_NAMES, "_value", "_pairs").agg(F.count(F.lit(1)).alias("copies"))
                 .withColumns({"_date": posting_date(F.col("GL_Effective_Date")), "_so_far": F.col("copies")}))
    order = [F.col(c).asc_nulls_last() for c in ("_date", "GL_Journal_ID", "GL_Line_Number", *GL_NAMES)]
    ranked = running_sums(contested, ["GL_Business_Unit_Code", "GL_Account_Number", "_value"], order, ["_so_far"])
    first = F.greatest(F.lit(0), F.least("copies", F.col("_pairs") - F.col("_so_far") + F.col("copies")))
    return settled.unionByName(ranked.select(*GL_NAMES, "copies", first.alias("cancelled")).checkpoint())


def clear_accounts(spark: SparkSession, gl_path: str, output: str) -> DataFrame:
    """Write ``output``/open.parquet, the lines left open, and return the cancelled lines.

    Open lines are stored as they came, repeats included. Amounts of cancelled
    lines are rounded to six decimals.
    """
    refuse_overlap(spark, output, [gl_path])
    lines = offsetting_copies(read_gl(spark, gl_path))
    each = lambda number: lines.where(number > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), number)))
    write_report(each(F.col("copies") - F.col("cancelled")).select(*GL_NAMES), f"{output}/open.parquet")
    return each(F.col("cancelled")).select(
        "GL_Business_Unit_Code", "GL_Account_Number", posting_date(F.col("GL_Effective_Date")).alias("Posting_Date"), "GL_Journal_ID",
        "GL_Line_Number", F.col("GL_Local_Amount").cast(EXACT_TYPE).cast("double").alias("GL_Local_Amount"))
