"""Customer preparation: channel totals, the analysis date, channel summary, top-k lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import money_sum_or_zero, sum_or_zero
from ..sources import snapshot as s

TOTAL_ORDERS = "total_order_num"
TOTAL_VALUE = "total_customer_value"
ANALYSIS_DATE = "analysis_date"
DAYS_AFTER_LAST_ORDER = 2


def add_totals(df: DataFrame) -> DataFrame:
    """Total orders and total spend across online and store channels.

    A null in either spend column makes the total null; no null is read as 0.
    """
    return df.withColumns({
        TOTAL_ORDERS: F.col(s.ORDERS_ONLINE) + F.col(s.ORDERS_OFFLINE),
        TOTAL_VALUE: F.col(s.VALUE_ONLINE) + F.col(s.VALUE_OFFLINE),
    })


def prepare_customers(df: DataFrame) -> DataFrame:
    """Typed snapshot rows (dates parsed, NaN cleaned) plus the two totals."""
    return add_totals(s.type_snapshot(df))


def analysis_date(df: DataFrame, date_col: str = s.LAST_DATE,
                  days_after: int = DAYS_AFTER_LAST_ORDER) -> DataFrame:
    """One row: the latest order date over all rows plus ``days_after`` days."""
    return df.agg(F.date_add(F.max(F.col(date_col)), days_after).alias(ANALYSIS_DATE))


def analysis_date_value(df: DataFrame, date_col: str = s.LAST_DATE,
                        days_after: int = DAYS_AFTER_LAST_ORDER) -> dt.date:
    """The analysis date as a driver-side scalar (one small aggregate job)."""
    value = analysis_date(df, date_col, days_after).first()[ANALYSIS_DATE]
    if value is None:
        raise ValueError("no order dates: the snapshot is empty")
    return value


def channel_summary(prepared: DataFrame) -> DataFrame:
    """Per non-null channel (exact text): rows, summed total orders, summed total spend."""
    return (prepared.where(F.col(s.CHANNEL).isNotNull())
            .groupBy(s.CHANNEL)
            .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_customers"),
                 sum_or_zero(TOTAL_ORDERS).cast(T.DoubleType()).alias("total_orders"),
                 money_sum_or_zero(TOTAL_VALUE).alias("total_value")))


def top_k(df: DataFrame, value_col: str, k: int, id_col: str = s.ID,
          columns: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest value, nulls last, ties by ascending id.

    Spark plans this as a per-partition top-k followed by one small merge.
    """
    cols = columns or [id_col, value_col]
    return (df.orderBy(F.col(value_col).desc_nulls_last(), F.col(id_col).asc())
            .limit(k).select(*cols))
