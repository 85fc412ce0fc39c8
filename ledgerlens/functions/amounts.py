"""Exact amount arithmetic on top of Spark's decimal type.

Ledger amounts are doubles, and double sums change with the order in which a
shuffle delivers rows. Every report therefore sums amounts rounded to six
decimals as ``DECIMAL(38,6)``, which gives the same answer on any
partitioning, and casts to double only at the end.

A decimal cannot hold NaN or infinity. An :class:`ExactAmount` keeps those
values apart, as a double sum of the non-finite amounts only, and adds them
back when the value is read: a NaN anywhere still makes the total NaN, while
finite amounts stay exact.

Casting a double to a decimal parses its text form, and a decimal sum
buffer allocates on every update; both cost more than the sum itself. Most
amounts have at most six decimals, and for those ``rint(amount * 1e6)`` is
already the exact rounded value in millionths: below 1e9 the product is off
by far less than 0.01 from that integer. Such a value ``m`` is split into
three limbs, ``m >> 40`` and two 20-bit parts, each summed as a long: a limb
sum cannot overflow before a group holds 8.8e12 rows, and a long sum runs as
fast as a double sum. Any other finite amount is rounded through a
``DECIMAL(38,6)`` cast and summed as a decimal. The parts are recombined in
``DECIMAL(38,6)`` once per group.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_TYPE = DecimalType(38, 6)
MICRO_TYPE = DecimalType(38, 0)
LIMB_BITS = 20
LIMB_MASK = (1 << LIMB_BITS) - 1
# Amounts below this magnitude may be summed as whole millionths.
MICRO_LIMIT = 1e9
# How close amount * 1e6 must be to an integer to count as six decimals.
MICRO_SLACK = 0.01
INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a finite number, false for NaN or infinity, null for null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def decimal_lit(value: str | int) -> Column:
    return F.lit(Decimal(str(value))).cast(EXACT_TYPE)


@dataclass(frozen=True)
class ExactAmount:
    """An amount as an exact finite part plus a double non-finite part.

    ``finite`` is a ``DECIMAL(38,6)`` column, ``nonfinite`` a double column
    that is null unless a NaN or an infinity took part. The amount is null
    only when both parts are null.
    """

    finite: Column
    nonfinite: Column

    @staticmethod
    def from_columns(prefix: str) -> "ExactAmount":
        """Re-read an amount stored by :func:`exact_sum` under ``prefix``."""
        parts = [F.col(f"{prefix}__{p}") for p in SUM_PARTS]
        return ExactAmount(_join_parts(*parts[:4]), parts[4])

    @staticmethod
    def settle(rows: DataFrame, *prefixes: str) -> tuple[DataFrame, list["ExactAmount"]]:
        """Amounts stored by :func:`exact_sum`, each put together once per row.

        Use it where an amount takes part in several results: read through
        :meth:`from_columns`, it is put together for each of them.
        """
        totals = rows.withColumns({f"{p}__total": ExactAmount.from_columns(p).finite for p in prefixes})
        return totals, [ExactAmount(F.col(f"{p}__total"), F.col(f"{p}__nonfinite")) for p in prefixes]

    def as_double(self) -> Column:
        """The amount as a double: exact part first, then any NaN or infinity."""
        exact = self.finite.cast("double")
        return F.coalesce(self.nonfinite + exact, self.nonfinite, exact)

    def is_null(self) -> Column:
        return self.finite.isNull() & self.nonfinite.isNull()

    def is_nonfinite(self) -> Column:
        return self.nonfinite.isNotNull()

    def is_nan(self) -> Column:
        return F.coalesce(F.isnan(self.as_double()), F.lit(False))

    def fill_zero(self) -> "ExactAmount":
        """Null becomes 0; NaN and infinity stay as they are."""
        return ExactAmount(F.coalesce(self.finite, decimal_lit(0)), self.nonfinite)

    def nan_to_zero(self) -> "ExactAmount":
        """Null and NaN become exactly 0; infinity stays."""
        nan = self.is_nan()
        return ExactAmount(F.when(nan, decimal_lit(0)).otherwise(F.coalesce(self.finite, decimal_lit(0))),
                           F.when(~nan, self.nonfinite))

    def _combine(self, other: "ExactAmount", sign: int) -> "ExactAmount":
        # Both operands are taken as zero-filled; callers decide on nulls.
        a, b = self.fill_zero(), other.fill_zero()
        finite = a.finite + b.finite if sign > 0 else a.finite - b.finite
        some = a.nonfinite.isNotNull() | b.nonfinite.isNotNull()
        na, nb = F.coalesce(a.nonfinite, F.lit(0.0)), F.coalesce(b.nonfinite, F.lit(0.0))
        nonfinite = F.when(some, na + nb if sign > 0 else na - nb)
        return ExactAmount(finite.cast(EXACT_TYPE), nonfinite)

    def __add__(self, other: "ExactAmount") -> "ExactAmount":
        return self._combine(other, +1)

    def __sub__(self, other: "ExactAmount") -> "ExactAmount":
        return self._combine(other, -1)

    def abs_rounds_above_zero(self, rounding: str) -> Column:
        """True when |amount| rounded to cents is above 0 (NaN/inf count)."""
        magnitude = F.abs(self.finite)
        rounded = F.round(magnitude, 2) if rounding == "half_up" else F.bround(magnitude, 2)
        return self.is_nonfinite() | F.coalesce(rounded > decimal_lit(0), F.lit(False))

    def abs_above(self, tolerance: str) -> Column:
        """True when |amount| exceeds ``tolerance`` exactly (NaN/inf count)."""
        return self.is_nonfinite() | F.coalesce(F.abs(self.finite) > decimal_lit(tolerance),
                                                F.lit(False))


SUM_PARTS = ("hi", "mid", "lo", "other", "nonfinite")


def _join_parts(hi: Column, mid: Column, lo: Column, other: Column) -> Column:
    """The exact total of the limb sums (in millionths) and the decimal sum
    of the other finite amounts; null when neither kind occurred."""
    millionths = (hi.cast(MICRO_TYPE) * F.lit(1 << (2 * LIMB_BITS))
                  + mid.cast(MICRO_TYPE) * F.lit(1 << LIMB_BITS) + lo.cast(MICRO_TYPE))
    in_units = (millionths.cast(EXACT_TYPE) * F.lit(Decimal("0.000001"))).cast(EXACT_TYPE)
    return F.when(hi.isNotNull() | other.isNotNull(),
                  (F.coalesce(in_units, decimal_lit(0))
                   + F.coalesce(other, decimal_lit(0))).cast(EXACT_TYPE))


def _row_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """One amount as whole millionths (long), as another finite amount
    (``DECIMAL(38,6)``) or as a non-finite double; the other two are null."""
    c = _col(c)
    scaled = c * F.lit(1e6)
    whole = F.rint(scaled)
    tidy = (F.abs(c) < F.lit(MICRO_LIMIT)) & (F.abs(scaled - whole) < F.lit(MICRO_SLACK))
    # The casts apply to already filtered values, so NaN never reaches them.
    micro = F.when(tidy, whole).cast("long")
    other = F.when(~tidy & is_finite(c), c).cast(EXACT_TYPE)
    nonfinite = F.when(~tidy & ~is_finite(c), c)
    return micro, other, nonfinite


def _limb_sums(micro: Column, other: Column, nonfinite: Column) -> list[Column]:
    hi = F.shiftright(micro, 2 * LIMB_BITS)
    mid = F.shiftright(micro, LIMB_BITS).bitwiseAND(F.lit(LIMB_MASK))
    lo = micro.bitwiseAND(F.lit(LIMB_MASK))
    return [F.sum(hi), F.sum(mid), F.sum(lo), F.sum(other), F.sum(nonfinite)]


def _sum_parts(c: Column | str) -> list[Column]:
    """Sums of the three limbs of six-decimal amounts, of the other finite
    amounts and of the non-finite amounts, in ``SUM_PARTS`` order."""
    return _limb_sums(*_row_parts(c))


def amount_parts(c: Column | str, prefix: str) -> list[Column]:
    """Per-row columns that :func:`sum_of_parts` sums exactly.

    Selecting them before a ``groupBy`` computes each row's split once
    instead of once per aggregate, which is what large aggregations use.
    """
    micro, other, nonfinite = _row_parts(c)
    return [micro.alias(f"{prefix}__m"), other.alias(f"{prefix}__x"),
            nonfinite.alias(f"{prefix}__n")]


def sum_of_parts(prefix: str) -> list[Column]:
    """Aggregates over :func:`amount_parts` columns, read back with
    ``ExactAmount.from_columns(prefix)``."""
    sums = _limb_sums(F.col(f"{prefix}__m"), F.col(f"{prefix}__x"), F.col(f"{prefix}__n"))
    return [s.alias(f"{prefix}__{name}") for s, name in zip(sums, SUM_PARTS)]


def exact_sum(c: Column | str, prefix: str) -> list[Column]:
    """Aggregate columns that sum ``c`` exactly; read back with
    ``ExactAmount.from_columns(prefix)``. Nulls are skipped and a group of
    only nulls gives null, as in SQL."""
    return [part.alias(f"{prefix}__{name}") for part, name in zip(_sum_parts(c), SUM_PARTS)]


def exact_total(c: Column | str) -> Column:
    """A single aggregate expression: the exact sum of ``c`` as double."""
    hi, mid, lo, other, nonfinite = _sum_parts(c)
    return ExactAmount(_join_parts(hi, mid, lo, other), nonfinite).as_double()
