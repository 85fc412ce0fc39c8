"""Reports on single accounts: statements, outlying amounts, and accounts that are rarely booked against each other."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import EXACT_TYPE, SUM_PARTS, ExactAmount, amount_parts, is_finite, sum_of_parts
from ledgerlens.operators.controls import posting_date
from ledgerlens.operators.reconcile import REPORT_KEY, balance_sums
from ledgerlens.operators.running import running_sums
from ledgerlens.operators.sizing import dealt_out, measured_join_side
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.contracts import GL_ACCOUNT_KEY, TB_ACCOUNT_KEY


def running_account_balance(gl: DataFrame, tb: DataFrame) -> DataFrame:
    """The balance of every account after each day with postings.

    An account is a unit, year and account number as exact text. It starts with
    its opening balance, 0 if the trial balance has none. Lines without a
    readable date share one last row with a null date. Sums are exact; a NaN
    stays in all later balances.
    """
    days = (gl.where("GL_Local_Amount IS NOT NULL")
            .select(*[F.col(g).alias(r) for g, r in zip(GL_ACCOUNT_KEY, REPORT_KEY)],
                    posting_date(F.col("GL_Effective_Date")).alias("Posting_Date"), *amount_parts("GL_Local_Amount", "day"))
            .groupBy(*REPORT_KEY, "Posting_Date").agg(*sum_of_parts("day")))
    so_far = [f"so_far__{part}" for part in SUM_PARTS]
    days = days.withColumns({name: F.col(f"day__{part}") for name, part in zip(so_far, SUM_PARTS)})
    opening = balance_sums(tb).select(*[F.col(t).alias(r) for t, r in zip(TB_ACCOUNT_KEY, REPORT_KEY)],
                                      *[f"opening__{part}" for part in SUM_PARTS])
    balance = ExactAmount.from_columns("opening") + ExactAmount.from_columns("so_far")
    return (running_sums(days, REPORT_KEY, [F.col("Posting_Date").asc_nulls_last()], so_far).join(opening, REPORT_KEY, "left")
            .select(*REPORT_KEY, "Posting_Date", ExactAmount.from_columns("day").as_double().alias("Day_Total"),
                    balance.as_double().alias("Balance")))


def _size(amount: Column) -> Column:
    """The absolute value of a finite amount, exact to six decimals."""
    return F.abs(F.when(is_finite(amount), amount).cast(EXACT_TYPE))


def account_medians(gl: DataFrame) -> DataFrame:
    """(GL_Account_Number, median): the lower median of the absolute amounts of each account's lines.

    Lines without an account and amounts that are null, 0 or not finite don't count.
    Equal amounts are counted first, then the counts are added up in order.
    """
    amounts = (gl.where("GL_Account_Number IS NOT NULL AND GL_Local_Amount <> 0")
               .groupBy("GL_Account_Number", F.abs("GL_Local_Amount").alias("amount")).agg(F.count(F.lit(1)).alias("lines"))
               .withColumn("size", _size(F.col("amount"))).where("size > 0"))
    ranked = running_sums(amounts, ["GL_Account_Number"], [F.col("size"), F.col("amount")], ["lines"]).checkpoint()
    totals = measured_join_side(ranked.groupBy("GL_Account_Number").agg(F.max("lines").alias("all")), ["GL_Account_Number"])
    return (ranked.join(totals, "GL_Account_Number").where("lines * 2 >= all")
            .groupBy("GL_Account_Number").agg(F.min("size").alias("median")))


def amount_outliers(gl: DataFrame, factor: int = 1000) -> DataFrame:
    """Lines whose absolute amount is more than ``factor`` times their account's median, compared exactly."""
    checkpoint_root(gl.sparkSession)
    medians = measured_join_side(account_medians(gl), ["GL_Account_Number"])
    limit = (F.col("median") * F.lit(Decimal(factor))).cast(EXACT_TYPE)
    return (gl.join(medians, "GL_Account_Number").where(_size(F.col("GL_Local_Amount")) > limit)
            .select("GL_Journal_ID", "GL_Line_Number", "GL_Effective_Date", "GL_Account_Number", "GL_Local_Amount",
                    F.col("median").cast("double").alias("Account_Median")))


def unusual_account_pairs(gl: DataFrame) -> DataFrame:
    """Pairs of a debited and a credited account that only one journal combines.

    Lines are first reduced to the accounts that each journal debits and
    credits, so a journal gives no more pairs than the chart of accounts has,
    whatever its number of lines. Pairs are counted with a hash of their
    journal; amounts are summed for the journals found only. Lines without a
    journal, an account or an amount other than 0 and NaN don't count.
    """
    checkpoint_root(gl.sparkSession)
    amount, journal = F.col("GL_Local_Amount"), "GL_Journal_ID"
    lines = (gl.where(F.col(journal).isNotNull() & F.col("GL_Account_Number").isNotNull() & (amount != 0) & ~F.isnan(amount))
             .select(journal, F.col("GL_Account_Number").alias("account"), (amount > 0).alias("debit"), amount))
    booked = dealt_out(lines.select(journal, "account", "debit"), journal).distinct().checkpoint()
    debits, credits = (booked.where(F.col("debit") == debit).select(journal, F.col("account").alias(f"{name}_Account"))
                       for debit, name in ((True, "Debit"), (False, "Credit")))
    single = (debits.join(credits, journal).select("Debit_Account", "Credit_Account", F.xxhash64(journal).alias("hash"))
              .groupBy("Debit_Account", "Credit_Account").agg(F.count(F.lit(1)).alias("journals"), F.min("hash").alias("hash"))
              .where("journals = 1").drop("journals"))
    # Another journal with the same hash doesn't have both accounts, or the pair would have been counted twice.
    likely = (debits.withColumn("hash", F.xxhash64(journal))
              .join(measured_join_side(single, ["Debit_Account", "Credit_Account"]), ["hash", "Debit_Account"]).drop("hash"))
    pairs = credits.join(measured_join_side(likely, [journal, "Debit_Account", "Credit_Account"]), [journal, "Credit_Account"]).checkpoint()
    found = measured_join_side(pairs.select(journal).distinct(), [journal])
    sums = (lines.join(found, journal, "left_semi").select(journal, "account", "debit", *amount_parts("GL_Local_Amount", "total"))
            .groupBy(journal, "account", "debit").agg(*sum_of_parts("total"))
            .select(journal, "account", "debit", ExactAmount.from_columns("total").as_double().alias("total")).checkpoint())
    side = lambda debit, name: sums.where(F.col("debit") == debit).select(
        journal, F.col("account").alias(f"{name}_Account"), F.col("total").alias(f"{name}_Total"))
    return (pairs.join(side(True, "Debit"), [journal, "Debit_Account"]).join(side(False, "Credit"), [journal, "Credit_Account"])
            .select("Debit_Account", "Credit_Account", journal, "Debit_Total", "Credit_Total"))
