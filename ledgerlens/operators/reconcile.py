"""Completeness: does every account's opening balance plus its ledger
activity equal its ending balance?

The account key is (business unit, fiscal year, account) as exact text.
Ledger activity and trial-balance amounts are first summed per key, exactly
(see :mod:`ledgerlens.functions.amounts`), so repeated trial-balance rows add
up instead of multiplying the activity in the join. A key with a null part
forms its own group on each side and never matches the other side.

Variants, chosen by parameters of :func:`completeness`:

===================  =========  ==========  ==============================
variant              scope      keys        missing amounts
===================  =========  ==========  ==============================
default              all        either side zero
TB accounts          tb         either side null, zero in the difference
null gaps            all        either side null, difference null
TB keys              all        TB only     null and NaN become zero
===================  =========  ==========  ==============================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import EXACT_TYPE, ExactAmount, amount_parts, decimal_lit, is_finite, sum_of_parts
from ledgerlens.operators.duplicates import duplicate_lines
from ledgerlens.operators.ordering import sorted_report
from ledgerlens.sources.contracts import GL_ACCOUNT_KEY, GL_NAMES, TB_ACCOUNT_KEY, TB_NAMES

REPORT_KEY = ["Business_Unit_Code", "Fiscal_Year", "Account_Number"]
REPORT_COLUMNS = REPORT_KEY + ["Opening_Balance", "Activity", "Ending_Balance", "Difference"]

MISSING_MODES = ("zero", "null", "zero_in_difference", "nan_to_zero")


def activity_sums(gl: DataFrame) -> DataFrame:
    """Exact GL activity per account key, kept as exact parts."""
    return (gl.select(*GL_ACCOUNT_KEY, *amount_parts("GL_Local_Amount", "activity"))
            .groupBy(*GL_ACCOUNT_KEY).agg(*sum_of_parts("activity")))


def balance_sums(tb: DataFrame) -> DataFrame:
    """Exact opening and ending sums per TB key, kept as exact parts."""
    return (tb.select(*TB_ACCOUNT_KEY, *amount_parts("TB_Amount_Opening_Balance", "opening"),
                      *amount_parts("TB_Amount_Ending_Balance", "ending"))
            .groupBy(*TB_ACCOUNT_KEY).agg(*sum_of_parts("opening"), *sum_of_parts("ending")))


def account_activity(gl: DataFrame) -> DataFrame:
    """Ledger activity per (unit, year, account): the exact sum of all
    amounts, zero lines included; null if the group has only null amounts,
    NaN if any amount is NaN."""
    return activity_sums(gl).select(
        *GL_ACCOUNT_KEY, ExactAmount.from_columns("activity").as_double().alias("Activity"))


def account_balances(tb: DataFrame) -> DataFrame:
    """Opening and ending balance per TB key, rows sharing a key added up."""
    return balance_sums(tb).select(
        *TB_ACCOUNT_KEY,
        ExactAmount.from_columns("opening").as_double().alias("Opening_Balance"),
        ExactAmount.from_columns("ending").as_double().alias("Ending_Balance"))


def completeness(gl: DataFrame, tb: DataFrame, scope: str = "all", keys: str = "either",
                 missing: str = "zero", sort: bool = True) -> DataFrame:
    """The completeness report.

    ``scope``: ``"all"`` keeps every key of either side (full outer join),
    ``"tb"`` only trial-balance keys (left join from the TB).
    ``keys``: ``"either"`` takes each key column from whichever side has it,
    ``"tb"`` from the trial balance only, so a ledger-only key shows nulls.
    ``missing``: ``"zero"`` shows a missing side or null sum as 0 (NaN
    stays); ``"null"`` leaves them null and the difference is then null;
    ``"zero_in_difference"`` leaves them null but counts them as 0 in the
    difference; ``"nan_to_zero"`` turns null and NaN sums into 0.

    Difference = (Opening_Balance + Activity) - Ending_Balance, computed
    exactly and not rounded. Sorted by unit, year and account with nulls
    first, unless ``sort=False``; the report is checkpointed before the
    sort so the join is not computed twice.
    """
    return completeness_from_sums(activity_sums(gl), balance_sums(tb), scope, keys, missing, sort)


def completeness_from_sums(activity: DataFrame, balances: DataFrame, scope: str = "all",
                           keys: str = "either", missing: str = "zero",
                           sort: bool = True) -> DataFrame:
    """The completeness report from per-key sums already computed by
    :func:`activity_sums` and :func:`balance_sums` (or kept by a stream)."""
    if scope not in ("all", "tb"):
        raise ValueError(f"scope must be 'all' or 'tb', not {scope!r}")
    if keys not in ("either", "tb"):
        raise ValueError(f"keys must be 'either' or 'tb', not {keys!r}")
    if missing not in MISSING_MODES:
        raise ValueError(f"missing must be one of {MISSING_MODES}, not {missing!r}")
    on = [activity[g] == balances[t] for g, t in zip(GL_ACCOUNT_KEY, TB_ACCOUNT_KEY)]
    if scope == "tb":
        joined = balances.join(activity, on, "left")
    else:
        joined = activity.join(balances, on, "full")

    if keys == "tb":
        key_cols = [F.col(t).alias(r) for t, r in zip(TB_ACCOUNT_KEY, REPORT_KEY)]
    else:
        key_cols = [F.coalesce(F.col(t), F.col(g)).alias(r)
                    for g, t, r in zip(GL_ACCOUNT_KEY, TB_ACCOUNT_KEY, REPORT_KEY)]

    joined, (opening, act, ending) = ExactAmount.settle(joined, "opening", "activity", "ending")

    if missing == "zero":
        opening, act, ending = opening.fill_zero(), act.fill_zero(), ending.fill_zero()
        difference = (opening + act - ending).as_double()
    elif missing == "nan_to_zero":
        opening, act, ending = opening.nan_to_zero(), act.nan_to_zero(), ending.nan_to_zero()
        difference = (opening + act - ending).as_double()
    elif missing == "zero_in_difference":
        difference = (opening + act - ending).as_double()
    else:
        any_null = opening.is_null() | act.is_null() | ending.is_null()
        difference = F.when(~any_null, (opening + act - ending).as_double())

    report = joined.select(
        *key_cols,
        opening.as_double().alias("Opening_Balance"),
        act.as_double().alias("Activity"),
        ending.as_double().alias("Ending_Balance"),
        difference.alias("Difference"))
    return sorted_report(report, *REPORT_KEY) if sort else report


def completeness_rows(gl: DataFrame, tb: DataFrame) -> DataFrame:
    """The trial-balance rows behind each completeness difference.

    Every stored row, repeats included, whose account key has a difference
    other than 0 over all its rows; NaN counts as other. Null key parts are
    equal among trial-balance rows and never match ledger lines.
    """
    off = (completeness(gl, tb, scope="tb", sort=False).where("Difference <> 0")
           .select(*[F.col(k).alias(f"_{k}") for k in REPORT_KEY], "Difference"))
    same = [tb[t].eqNullSafe(off[f"_{k}"]) for t, k in zip(TB_ACCOUNT_KEY, REPORT_KEY)]
    return tb.join(off, same).select(*[tb[c] for c in tb.columns], "Difference")


def _extra_copies(rows: DataFrame, columns: list[str], key: list[str], amounts: dict[str, int], prefix: str) -> DataFrame:
    """For each account, the exact sum of ``amounts`` (column: sign) over all but one copy of equal rows."""
    copies = duplicate_lines(rows, columns=columns)
    times = (F.col("Copies") - 1).cast("decimal(20,0)")
    finite, other = [], []
    for name, sign in amounts.items():
        value = F.col(name)
        finite.append(F.coalesce((F.when(is_finite(value), value).cast(EXACT_TYPE) * times).cast(EXACT_TYPE) * sign, decimal_lit(0)))
        other.append(F.when(~is_finite(value), value * sign))
    either = other[0] if len(other) == 1 else F.coalesce(other[0] + other[1], *other)
    return (copies.select(*key, sum(finite[1:], finite[0]).cast(EXACT_TYPE).alias("finite"), either.alias("other")).groupBy(*key)
            .agg(F.sum("finite").cast(EXACT_TYPE).alias(f"{prefix}_finite"), F.sum("other").alias(f"{prefix}_other")))


def explain_differences(gl: DataFrame, tb: DataFrame) -> DataFrame:
    """Each account's difference, split into what repeated rows explain and what remains.

    Accounts go by unit, year and account number without the spaces around it;
    rows that lack one of these are ignored. ``Repeated_Lines`` and
    ``Repeated_Balances`` are what all but one copy of equal rows add to the
    difference. Accounts with a figure other than 0 are returned; NaN is one.
    """
    def trimmed(rows: DataFrame, key: list[str]) -> DataFrame:
        known = rows.where(" AND ".join(f"{k} IS NOT NULL" for k in key))
        return known.withColumns({name: F.trim(k) if name == REPORT_KEY[2] else F.col(k) for name, k in zip(REPORT_KEY, key)})

    gl, tb = trimmed(gl, GL_ACCOUNT_KEY), trimmed(tb, TB_ACCOUNT_KEY)
    activity = (gl.select(*REPORT_KEY, *amount_parts("GL_Local_Amount", "activity")).groupBy(*REPORT_KEY).agg(*sum_of_parts("activity")))
    balances = (tb.select(*REPORT_KEY, *amount_parts("TB_Amount_Opening_Balance", "opening"), *amount_parts("TB_Amount_Ending_Balance", "ending"))
                .groupBy(*REPORT_KEY).agg(*sum_of_parts("opening"), *sum_of_parts("ending"), F.lit(True).alias("listed")))
    lines = _extra_copies(gl, GL_NAMES + REPORT_KEY, REPORT_KEY, {"GL_Local_Amount": 1}, "lines")
    repeats = _extra_copies(tb, TB_NAMES + REPORT_KEY, REPORT_KEY, {"TB_Amount_Opening_Balance": 1, "TB_Amount_Ending_Balance": -1}, "balances")
    opening, act, ending = (ExactAmount.from_columns(name) for name in ("opening", "activity", "ending"))
    by_lines, by_balances = (ExactAmount(F.col(f"{name}_finite"), F.col(f"{name}_other")).fill_zero() for name in ("lines", "balances"))
    difference = opening + act - ending
    figures = {"Difference": difference, "Repeated_Lines": by_lines, "Repeated_Balances": by_balances,
               "Unexplained": difference - by_lines - by_balances}
    found = (activity.join(balances, REPORT_KEY, "full").join(lines, REPORT_KEY, "left").join(repeats, REPORT_KEY, "left")
             .select(*REPORT_KEY, F.coalesce("listed", F.lit(False)).alias("In_Trial_Balance"),
                     *[figure.as_double().alias(name) for name, figure in figures.items()]))
    return found.where(" OR ".join(f"{name} <> 0" for name in figures))
