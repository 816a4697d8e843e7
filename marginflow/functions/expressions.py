"""Column expressions shared by the pipelines.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation (JSON parsing and higher-order functions run interpreted in the JVM,
still without Python).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import MODERATE_CORRELATION, STRONG_CORRELATION
from marginflow.schemas import MONEY_SUM, RATE_SUM


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """The value, or 0 when NULL, optionally cast first."""
    c = col(c)
    if dtype is not None:
        c = c.cast(dtype)
        return F.coalesce(c, F.lit(0).cast(dtype))
    return F.coalesce(c, F.lit(0))


def local_date(ts: str | Column, utc_offset_hours: int) -> Column:
    """Business date of a UTC wall-clock timestamp at a fixed offset (no DST)."""
    shifted = col(ts).cast(T.TimestampNTZType()) + F.make_dt_interval(hours=F.lit(utc_offset_hours))
    return shifted.cast(T.DateType())


def utc_wall_time(instant: str | Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an instant, whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), col(instant).cast(T.TimestampType()).cast(T.TimestampNTZType()))


def utc_instant(d: str | Column) -> Column:
    """The instant at UTC midnight starting a date, whatever the session time zone."""
    d = col(d)
    zero = F.lit(0)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), zero, zero, zero, F.lit("UTC"))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def week_start(d: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", col(d)).cast(T.DateType())


def _shape_error(column_name: str, shape: str) -> Column:
    return F.raise_error(F.lit(f"{column_name}: JSON text is not {shape}"))


def listed_json(c: Column, shape: str) -> Column:
    """The text as the first of two array elements; ``shape`` is 'object' or 'array', the kind of the second.

    Text that goes on after its value gives malformed JSON, more elements, or a shorter array.
    """
    return F.concat(F.lit("["), c, F.lit(",{}]" if shape == "object" else ",[]]"))


def _strict_json(c: str | Column, schema: T.DataType, column_name: str, opening: str, shape: str) -> Column:
    c = col(c)
    parsed = F.from_json(listed_json(c, shape), T.ArrayType(schema), {"mode": "FAILFAST"})
    error = _shape_error(column_name, f"an {shape}").cast(schema)
    # The one-element array makes the parsed value available without parsing again.
    complete = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & F.get(p, F.lit(0)).isNotNull(), F.get(p, F.lit(0))).otherwise(error))
    return (
        F.when(c.isNull(), F.lit(None).cast(schema))
        .when(~F.regexp_like(c, F.lit(rf"^\s*\{opening}")), error)
        .otherwise(F.get(complete, F.lit(0)))
    )


def strict_json_array(c: str | Column, schema: T.ArrayType, column_name: str) -> Column:
    """Parse a JSON array of objects, failing on malformed text, trailing text or another JSON kind.

    NULL text gives NULL. ``from_json`` alone would turn a lone object into a
    one-element array, malformed text into NULL, and ignore text after the value.
    """
    return _strict_json(c, schema, column_name, "[", "array")


def strict_json_object(c: str | Column, schema: T.StructType, column_name: str) -> Column:
    """Parse a JSON object, failing on malformed text, trailing text or another JSON kind."""
    return _strict_json(c, schema, column_name, "{", "object")


def action_sum(actions: Column, action_type: str) -> Column:
    """Sum of ``value`` over the elements whose ``action_type`` matches exactly.

    Works on the row's own parsed array, so it adds no join or shuffle. NULL
    values are skipped like SQL ``sum``; no match or no array gives 0.
    """
    matching = F.filter(actions, lambda a: a["action_type"] == F.lit(action_type))
    zero = F.lit(0).cast(RATE_SUM)
    total = F.aggregate(
        matching,
        zero,
        lambda acc, a: (acc + F.coalesce(a["value"].cast(RATE_SUM), zero)).cast(RATE_SUM),
    )
    return F.coalesce(total, zero)


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Decimal rounding, halves away from zero (``F.round`` on decimals)."""
    return F.round(c, scale)


def exact_quotient(numerator: Column, denominator: Column) -> Column:
    """Decimal quotient with 16 fractional digits, enough to round to cents exactly.

    Spark keeps only 6 fractional digits when dividing wide decimals, which can
    round twice; widening the numerator's scale first avoids that.
    """
    return numerator.cast(T.DecimalType(30, 12)) / denominator


def ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """round(n / d, scale) when d > 0, else 0."""
    n, d = col(numerator), col(denominator)
    return F.when(d > 0, round_half_up(exact_quotient(n, d), scale)).otherwise(F.lit(0)).cast(MONEY_SUM)


def split_tax(net: Column, rate: Decimal) -> tuple[Column, Column]:
    """Tax-inclusive amount split into (amount without tax, tax), each rounded to cents."""
    divisor = F.lit(Decimal(1) + Decimal(rate))
    ex_tax = exact_quotient(net, divisor)
    return (
        round_half_up(ex_tax, 2).cast(MONEY_SUM),
        round_half_up(net.cast(T.DecimalType(30, 12)) - ex_tax, 2).cast(MONEY_SUM),
    )


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; NULL under two pairs or for a constant series.

    ``F.corr`` raises on a constant series under ANSI mode and, across partitions,
    can report rounding noise for one; testing min < max first avoids both.
    """
    x, y = col(x).cast("double"), col(y).cast("double")
    varying = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (F.count(x) >= 2)
    value = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(varying, value)


def guarded_slope(y: str | Column, x: str | Column) -> Column:
    """Least-squares slope of y on x as an aggregate; NULL for a constant x."""
    x, y = col(x).cast("double"), col(y).cast("double")
    return F.when(F.min(x) < F.max(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def strength(r: str | Column) -> Column:
    a = F.abs(col(r))
    return (
        F.when(a >= STRONG_CORRELATION, "strong")
        .when(a >= MODERATE_CORRELATION, "moderate")
        .otherwise("weak")
    )
