"""Column expressions used across the pipelines.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact type for money and distance arithmetic. Doubles are converted through their shortest decimal text,
#: so 12.3 becomes exactly 12.300000000; sums of this type are exact and independent of row order.
EXACT = "decimal(24,9)"
#: Amounts from here on are kept as doubles.
LARGEST = 1e14

#: Text that stands for a null part inside a surrogate key, so that ('a', null) and (null, 'a') differ.
NULL_MARKER = "_tw_null_"

#: Payment type codes and their labels; any other code, or null, is labelled EMPTY.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass. Spark orders NaN above every number, so predicates need this."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_up(c, scale: int = 0) -> Column:
    """Round a double half away from zero (Spark's ``round``), NaN treated as null."""
    return F.round(nan_to_null(c), scale)


def round_to_long(c) -> Column:
    """Round half away from zero, then make it a long: 2.5 -> 3, -2.5 -> -3. NaN and overflow give null."""
    return F.round(nan_to_null(c), 0).try_cast("long")


def exact(c) -> Column:
    """A double as an exact decimal (via its shortest text form); NaN and amounts of ``LARGEST`` or more become null."""
    value = nan_to_null(c)
    return F.when(F.abs(value) < LARGEST, value).cast(EXACT)


def hundredths(c) -> Column:
    """Amounts of whole hundredths below 100,000 as the number of these, a long; null for all others.

    Most money is such an amount. Whole numbers are as exact as decimals and much faster.
    """
    value = nan_to_null(c)
    whole = F.rint(value * 100)
    return F.when((F.abs(value) < 1e5) & (whole / 100 == value), whole.cast("long"))


def _decimal_sum(c) -> Column:
    """The sum of ``exact`` amounts; only those that are no whole hundredths are added as decimals."""
    whole = hundredths(c)
    most = F.sum(whole).cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    others = F.sum(F.when(whole.isNull(), exact(c)))
    return F.coalesce(most + others, most, others).cast("decimal(34,9)")


def exact_sum(c) -> Column:
    """Order-independent sum of a double column, returned as double (null when no values).

    Absurdly large and infinite amounts do not fit the exact type; they are summed as doubles and added.
    """
    value = nan_to_null(c)
    usual, huge = _decimal_sum(c).cast("double"), F.sum(F.when(F.abs(value) >= LARGEST, value))
    return F.coalesce(usual + huge, usual, huge)


def exact_mean(c) -> Column:
    """Mean over non-null, non-NaN values: an exact sum divided by the count, as double."""
    return F.try_divide(exact_sum(c), F.count(nan_to_null(c)).cast("double"))


def sum_parts(c, name: str) -> list[Column]:
    """Aggregates from which sums and means are made (``parts_sum``, ``parts_mean``, ``rounded_sum``, ``rounded_mean``); parts of several groups can be added up."""
    value = nan_to_null(c)
    return [_decimal_sum(c).alias(name), F.sum(F.when(F.abs(value) >= LARGEST, value)).alias(f"{name}_huge"),
            F.count(value).alias(f"{name}_n")]


def parts_sum(name: str) -> Column:
    """What ``exact_sum`` gives, from the parts stored under ``name``."""
    usual, huge = F.col(name).cast("double"), F.col(f"{name}_huge")
    return F.coalesce(usual + huge, usual, huge)


def parts_mean(name: str) -> Column:
    """What ``exact_mean`` gives, from the parts stored under ``name``."""
    return F.try_divide(parts_sum(name), F.col(f"{name}_n").cast("double"))


def rounded_sum(name: str, places: int = 2) -> Column:
    """The sum whose parts are stored under ``name``, rounded half away from zero; exact unless an amount is absurdly large."""
    usual, huge = F.col(name), F.col(f"{name}_huge")
    return F.when(huge.isNull(), F.round(usual, places).cast("double")).otherwise(
        F.round(F.coalesce(usual.cast("double"), F.lit(0.0)) + huge, places))


def rounded_mean(name: str, places: int = 2) -> Column:
    """The mean whose parts are stored under ``name``, rounded like ``rounded_sum``."""
    usual, huge, n = F.col(name), F.col(f"{name}_huge"), F.col(f"{name}_n")
    mean = F.round(F.try_divide(usual, n.cast("decimal(20,0)")), places).cast("double")
    return F.when(huge.isNull(), mean).otherwise(F.round((F.coalesce(usual.cast("double"), F.lit(0.0)) + huge) / n, places))


def trim_blanks(c) -> Column:
    """Remove whitespace at both ends (``trim`` alone strips only the space character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def payment_label(c) -> Column:
    """Label a payment type code; the code is rounded to an integer first."""
    code = round_to_long(_col(c).cast("double"))
    expr = None
    for key, label in PAYMENT_LABELS.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise("EMPTY")


def surrogate_key(*cols) -> Column:
    """32-character MD5 hex of the parts' text joined with '-', with a marker for nulls.

    Timestamps render as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` in the UTC session, so equal inputs give equal keys.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


_CAMEL_1 = re.compile(r"(.)([A-Z][a-z]+)")
_CAMEL_2 = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """Column-name normaliser for loaded JSON records: ``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``."""
    out = _CAMEL_2.sub(r"\1_\2", _CAMEL_1.sub(r"\1_\2", name))
    out = re.sub(r"[^0-9a-zA-Z]+", "_", out)
    return re.sub(r"_+", "_", out).strip("_").lower()


def timestamp_literal(value) -> Column:
    """A timestamp constant read in the session time zone (UTC for the jobs).

    Python ``datetime`` values without a zone would otherwise be converted with the driver machine's local
    zone, so they are passed as text; zone-aware values are converted to UTC first.
    """
    import datetime as _dt

    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")
