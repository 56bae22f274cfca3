"""Outlier fences from the 1st and 99th percentiles, and capping at those fences.

The fences are ``p01 - 1.5 w`` and ``p99 + 1.5 w`` with ``w = p99 - p01``,
rounded half to even to whole numbers (money included). Capping replaces a
value beyond a fence by the fence and keeps nulls, then truncates the two
order counts to whole numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import clamp, literal_frame
from ..sources import snapshot as s
from .quantiles import approx_quantiles_of, exact_quantiles

LOW_P, HIGH_P = 0.01, 0.99
FENCE_WIDTH = 1.5
FENCE_SCHEMA = "column_name string, p01 double, p99 double, low_limit bigint, up_limit bigint"


def fence_limits(p01: float, p99: float) -> tuple[int, int]:
    """Rounded (half to even) fences around the two percentiles."""
    w = p99 - p01
    return int(round(p01 - FENCE_WIDTH * w)), int(round(p99 + FENCE_WIDTH * w))


def outlier_fences(df: DataFrame, columns: list[str] | None = None, **quantile_args) -> dict:
    """``{column: (p01, p99, low_limit, up_limit)}`` over all rows, nulls and NaN skipped."""
    cols = columns or s.COUNT_SPEND_COLUMNS
    q, counts = exact_quantiles(df, cols, [LOW_P, HIGH_P], **quantile_args)
    out = {}
    for c in cols:
        if counts.get(c, 0) == 0:
            raise ValueError(f"no values in {c} to fence")
        p01, p99 = q[(c, LOW_P)], q[(c, HIGH_P)]
        out[c] = (p01, p99) + fence_limits(p01, p99)
    return out


def approx_outlier_fences(df: DataFrame, columns: list[str] | None = None,
                          rank_error: float = 0.001) -> dict:
    """Fences from sketch percentiles, each within ``rank_error n`` ranks of exact."""
    cols = columns or s.COUNT_SPEND_COLUMNS
    found = approx_quantiles_of(df, cols, [LOW_P, HIGH_P], rank_error)
    return {c: (p01, p99) + fence_limits(p01, p99) for c, (p01, p99) in found.items()}


def fences_frame(spark, fences: dict) -> DataFrame:
    rows = [(c, float(v[0]), float(v[1]), int(v[2]), int(v[3])) for c, v in fences.items()]
    return literal_frame(spark, rows, FENCE_SCHEMA)


def cap_outliers(typed: DataFrame, fences: dict) -> DataFrame:
    """Clamp the fenced columns to their fences, then truncate order counts to bigint."""
    capped = typed.withColumns({c: clamp(c, float(v[2]), float(v[3])) for c, v in fences.items()})
    return capped.withColumns({c: F.col(c).cast(T.LongType())
                               for c in s.ORDER_COLUMNS if c in fences or c in capped.columns})


def capping_report(typed: DataFrame, fences: dict) -> DataFrame:
    """Per fenced column: values strictly below / above the fences and null or NaN values."""
    aggs = []
    for i, (c, v) in enumerate(fences.items()):
        x = F.col(c)
        aggs += [F.count_if(x < F.lit(float(v[2]))).alias(f"b{i}"),
                 F.count_if(x > F.lit(float(v[3]))).alias(f"a{i}"),
                 F.count_if(x.isNull() | F.isnan(x)).alias(f"n{i}")]
    stats = typed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.lit(int(v[2])).cast(T.LongType()).alias("low_limit"),
                              F.lit(int(v[3])).cast(T.LongType()).alias("up_limit"),
                              F.col(f"b{i}").cast(T.LongType()).alias("n_below"),
                              F.col(f"a{i}").cast(T.LongType()).alias("n_above"),
                              F.col(f"n{i}").cast(T.LongType()).alias("n_null"))
                     for i, (c, v) in enumerate(fences.items())])
    return stats.select(F.inline(rows))


def finite(x: float) -> bool:
    return x is not None and not math.isnan(x)
