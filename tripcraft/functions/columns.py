"""Column expressions shared by the trip jobs.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
only, so the expressions stay inside whole-stage code generation and remain
visible to the optimizer (no Python UDFs).  None of them depends on the
session time zone: trip times are ``timestamp_ntz`` and durations come from
interval arithmetic, not from epoch conversions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Payment codes of the meter feeds and the labels the reports print for them.
# Code 5, NULL and every unlisted code are reported as 'Unknown'.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_FALLBACK_LABEL = "Unknown"

# Meter vendor codes and their names; other codes have no name.
VENDOR_NAMES: dict[int, str] = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
}

# Text hashed in place of a NULL part when building a surrogate key, so a NULL
# key gets a fixed hash distinct from every real value.
NULL_KEY_MARKER = "_null_key_part_"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: ColumnOrName, end: ColumnOrName, mode: str = "elapsed") -> Column:
    """Whole minutes from ``start`` to ``end``.

    ``elapsed`` (the default) truncates the elapsed time, so 10:00:50 to
    10:01:10 is 0.  ``boundary`` counts minute boundaries crossed instead
    (that pair gives 1).  Both work on timestamp_ntz through intervals and
    never consult the session time zone.
    """
    s, e = col(start), col(end)
    if mode == "elapsed":
        return (e - s).cast("interval minute").cast("long")
    if mode == "boundary":
        return (
            F.date_trunc("minute", e) - F.date_trunc("minute", s)
        ).cast("interval minute").cast("long")
    raise ValueError(f"unknown minute mode {mode!r}")


def hour_of(ts: ColumnOrName) -> Column:
    return F.hour(col(ts)).cast("long")


def weekday_of(ts: ColumnOrName) -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(col(ts)).cast("long")


def month_number(ts: ColumnOrName) -> Column:
    return F.month(col(ts)).cast("long")


def year_of(ts: ColumnOrName) -> Column:
    return F.year(col(ts)).cast("long")


def day_of(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(ts))


def month_of(ts: ColumnOrName) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def round_half_away(c: ColumnOrName, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Scaling first and rounding to an integer keeps the result equal to what a
    SQL engine rounding binary doubles gives, instead of Spark's decimal
    re-reading of the double (which turns 1.005 into 1.01).
    """
    scale = float(10**places)
    return F.round(col(c) * F.lit(scale)) / F.lit(scale)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName, places: int | None = 2) -> Column:
    """Quotient rounded to ``places``; NULL unless the denominator is above 0.

    A zero, negative or NULL denominator gives NULL (the guard also keeps ANSI
    mode from raising on division by zero).
    """
    n, d = col(numerator), col(denominator)
    q = F.when(d > 0, n / d)
    return q if places is None else round_half_away(q, places)


def exact_parts(c: ColumnOrName) -> dict[str, Column]:
    """Sums over the rows that :func:`sum_of_parts` makes a total of, also after adding them up over groups.

    Whole parts and billionths are added up as integers, so every split of the rows into tasks gives the same bits.
    Values beyond 10**15, infinities and NaN are added as they are.
    """
    value = col(c).cast("double")
    usual = F.abs(value) < 1e15  # false for NaN
    whole = F.floor(value)
    return {
        "whole": F.sum(F.when(usual, whole)),
        "billionths": F.sum(F.when(usual, F.rint((value - whole) * 1e9).cast("long"))),
        "others": F.sum(F.when(~usual, value)),
        "values": F.count(value),
    }


def sum_of_parts(parts: Mapping[str, Column]) -> Column:
    """The total that the parts stand for; NULL if there were no values."""
    billionth = F.lit(Decimal("0.000000001"))
    total = (parts["whole"].cast("decimal(28,9)") + parts["billionths"].cast("decimal(19,0)") * billionth).cast("double")
    return F.when(parts["others"].isNull(), total).otherwise(parts["others"] + F.coalesce(total, F.lit(0.0)))


def exact_sum(c: ColumnOrName) -> Column:
    """Sum that does not depend on the order of the rows; NULL if all values are."""
    return sum_of_parts(exact_parts(c))


def exact_mean(c: ColumnOrName) -> Column:
    """Mean of the non-null values that does not depend on the order of the rows."""
    return exact_sum(c) / F.nullif(F.count(col(c)), F.lit(0))


def revenue_per_mile(amount: ColumnOrName, miles: ColumnOrName) -> Column:
    """Unrounded amount per mile; NULL unless the distance is above 0."""
    return safe_divide(amount, miles, places=None)


def speed_mph(miles: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Unrounded mean speed from whole minutes; NULL unless minutes > 0."""
    m = col(minutes)
    return F.when(m > 0, col(miles) / (m / F.lit(60.0)))


def zero_filled_total(*cols: ColumnOrName) -> Column:
    """Sum of the columns with NULL read as 0."""
    parts = [F.coalesce(col(c), F.lit(0)) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def first_matching_label(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Searched CASE: the label of the first rule that is true names the row."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def any_rule(rules: Iterable[Column]) -> Column:
    """True when any rule is true; a NULL rule does not hide a hit in another."""
    out = None
    for r in rules:
        r = F.coalesce(r, F.lit(False))
        out = r if out is None else (out | r)
    return out if out is not None else F.lit(False)


def flag_equals(c: ColumnOrName, value: object) -> Column:
    """Two-valued equality: NULL compares as false, not NULL."""
    return col(c).eqNullSafe(F.lit(value))


def label_from_codes(code: ColumnOrName, labels: Mapping[int, str], default: str | None) -> Column:
    """Map integer codes to labels with a chained CASE; others get ``default``."""
    c = col(code)
    expr = None
    for k, v in labels.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def payment_label(code: ColumnOrName) -> Column:
    """Payment label of a payment code; 5, NULL and unlisted codes are 'Unknown'."""
    return label_from_codes(code, PAYMENT_LABELS, PAYMENT_FALLBACK_LABEL)


def vendor_name(code: ColumnOrName) -> Column:
    return label_from_codes(code, VENDOR_NAMES, None)


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Stable lower-case hex MD5 key of one or more values.

    Parts are written as text (integers in plain decimal), NULL as a fixed
    marker, and joined with '-'.  A single non-NULL integer 7 hashes '7'.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
