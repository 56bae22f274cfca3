"""Table profiling: shape, column profile, missing values, numeric description,
preview, repeated ids and data-quality checks.

Every profile is one or two aggregates over the table; the per-column results
are unpivoted on the executors with ``inline`` so nothing is looped on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_missing
from ..sources import snapshot as s
from .quantiles import exact_quantiles

KNOWN_CHANNELS = ["android_app", "ios_app", "web_desktop", "web_mobile", "store"]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast(T.IntegerType()).alias("n_columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, short type name, non-null count.

    NaN is a stored value and counts as non-null.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).cast(T.IntegerType()).alias("position"),
                              F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"c{i}").cast(T.LongType()).alias("non_null"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows where it is null, or NaN for double columns."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"c{i}")
                      for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.col(f"c{i}").cast(T.LongType()).alias("n_missing"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.IntegerType,
                                       T.LongType, T.ShortType, T.DecimalType))]


def describe_numeric(df: DataFrame, columns: list[str] | None = None, **quantile_args) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, q25, q50, q75, max.

    Nulls and NaN are skipped. Quartiles interpolate linearly between the two
    values around position ``p (count - 1)``, unlike ``DataFrame.summary``.
    """
    cols = numeric_columns(df) if columns is None else columns
    clean = {c: F.nanvl(F.col(c).cast(T.DoubleType()), F.lit(None).cast(T.DoubleType()))
             for c in cols}
    stats = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(clean[c]).alias(f"n{i}"), F.avg(clean[c]).alias(f"mean{i}"),
        F.stddev_samp(clean[c]).alias(f"std{i}"), F.min(clean[c]).alias(f"min{i}"),
        F.max(clean[c]).alias(f"max{i}"))])
    probs = [0.25, 0.5, 0.75]
    q, _ = exact_quantiles(df, cols, probs, **quantile_args)

    def lit_or_null(v):
        return F.lit(v).cast(T.DoubleType()) if v is not None else F.lit(None).cast(T.DoubleType())

    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"n{i}").cast(T.LongType()).alias("count"),
        F.col(f"mean{i}").alias("mean"),
        F.col(f"std{i}").alias("std"),
        F.col(f"min{i}").alias("min"),
        lit_or_null(q[(c, 0.25)]).alias("q25"),
        lit_or_null(q[(c, 0.5)]).alias("q50"),
        lit_or_null(q[(c, 0.75)]).alias("q75"),
        F.col(f"max{i}").alias("max")) for i, c in enumerate(cols)])
    return stats.select(F.inline(rows))


def preview(df: DataFrame, n: int = 10, first: tuple[str, ...] = (s.ID, s.EXTRACTED_AT)) -> DataFrame:
    """The first ``n`` rows in a stable order: the ``first`` columns, then the rest
    in table order, ascending with nulls first. Plans as a per-partition top-k."""
    rest = [c for c in df.columns if c not in first]
    order = [F.col(c).asc_nulls_first() for c in list(first) + rest]
    return df.orderBy(*order).limit(n)


def repeated_ids(df: DataFrame, key: str = s.ID) -> DataFrame:
    """Ids on two or more rows, with their row count and number of different rows.

    Rows compare on all columns, nulls equal to nulls and NaN to NaN. Both
    aggregations combine partial counts before the shuffle, so a hot id costs
    one row per partition, not one task holding all its rows.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("_copies").cast(T.LongType()).alias("n_rows"),
                 F.count(F.lit(1)).cast(T.LongType()).alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1))


def snapshot_quality_report(raw: DataFrame) -> DataFrame:
    """Rows failing each data-quality check of the raw snapshot (a row may fail several)."""
    on, off = F.col(s.ORDERS_ONLINE), F.col(s.ORDERS_OFFLINE)
    von, voff = F.col(s.VALUE_ONLINE), F.col(s.VALUE_OFFLINE)
    channel = F.col(s.CHANNEL)
    first = s.parse_iso_date(s.FIRST_DATE)
    last = s.parse_iso_date(s.LAST_DATE)

    def fractional(c):
        return F.coalesce(~F.isnan(c) & (c != F.floor(c)), F.lit(False))

    def negative(c):
        return F.coalesce(~F.isnan(c) & (c < 0), F.lit(False))

    row_checks = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((on == 0) & (off == 0)).alias("zero_orders"),
        F.count_if(von.isNull() | F.isnan(von) | voff.isNull() | F.isnan(voff)).alias("missing_spend"),
        F.count_if(negative(von) | negative(voff)).alias("negative_spend"),
        F.count_if(fractional(on) | fractional(off)).alias("fractional_orders"),
        F.count_if(F.coalesce(last < first, F.lit(False))).alias("last_before_first"),
        F.count_if(channel.isNull()).alias("missing_channel"),
        F.count_if(channel.isNotNull() & ~channel.isin(*KNOWN_CHANNELS)).alias("unknown_channel"),
    )
    per_id = raw.groupBy(s.ID).agg(F.count(F.lit(1)).alias("k"))
    repeated = per_id.agg(F.coalesce(F.sum(F.when(F.col("k") > 1, F.col("k"))), F.lit(0))
                          .cast(T.LongType()).alias("n_rows")
                          ).select(F.lit("repeated_id").alias("check"), "n_rows")
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("k"))
    copies = distinct.agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0))
                          .cast(T.LongType()).alias("n_rows")
                          ).select(F.lit("exact_copy").alias("check"), "n_rows")
    checks = ["zero_orders", "missing_spend", "negative_spend", "fractional_orders",
              "last_before_first", "missing_channel", "unknown_channel"]
    rows = F.array(*[F.struct(F.lit(c).alias("check"),
                              F.col(c).cast(T.LongType()).alias("n_rows")) for c in checks])
    return row_checks.select(F.inline(rows)).unionByName(repeated).unionByName(copies)
