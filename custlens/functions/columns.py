"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as a decimal so that a sum does not depend on the order in
# which partial sums meet (double addition is not associative); six places keep
# every two-decimal amount exact.
MONEY_DECIMAL = T.DecimalType(38, 6)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Order-independent sum of a money column; null when all values are null."""
    return F.sum(col(c).cast(MONEY_DECIMAL)).cast(T.DoubleType())


def money_sum_or_zero(c: str | Column) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def contains_text(c: str | Column, needle: str) -> Column:
    """Case-sensitive substring test by code point; a null text never matches."""
    return F.coalesce(col(c).contains(F.lit(needle)), F.lit(False))


def matches_pattern(c: str | Column, pattern: str | Column) -> Column:
    """Regular-expression search anywhere in the text; a null text never matches."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.coalesce(F.rlike(col(c), p), F.lit(False))


def clamp(c: str | Column, low: float, high: float) -> Column:
    """Values below ``low`` become ``low``, above ``high`` become ``high``; null stays null."""
    x = col(c)
    return (F.when(x < F.lit(low), F.lit(low).cast(T.DoubleType()))
            .when(x > F.lit(high), F.lit(high).cast(T.DoubleType()))
            .otherwise(x))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``: midnights crossed for dates,
    floored elapsed time for timestamps."""
    return F.datediff(col(end), col(start)).cast(T.LongType())


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns."""
    x = col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when the denominator is 0 or either side is null."""
    d = col(den)
    return F.when(d != 0, col(num).cast(T.DoubleType()) / d.cast(T.DoubleType()))


def literal_frame(spark, rows: list[tuple], schema: str | T.StructType):
    """A small DataFrame of driver-side values built from literals on the JVM.

    Used for cut points, fences, fitted parameters and bracket tables: no Python
    worker or serialisation is involved, and the plan is a projection of literals.
    """
    st = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    if not rows:
        return spark.createDataFrame([], st)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, st.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
