"""Model inputs for lifetime value, per capped snapshot row.

Rows are not grouped, so a repeated id gives several model rows. ``frequency``
is the total order count (not repeat orders), ``recency_cltv_weekly`` the
weeks from first to last order, ``T_weekly`` the customer's age in weeks at
the analysis date and ``monetary_cltv_avg`` the average order value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import days_between, safe_ratio
from ..sources import snapshot as s

CUSTOMER_ID = "customer_id"
RECENCY_W = "recency_cltv_weekly"
AGE_W = "T_weekly"
FREQUENCY = "frequency"
MONETARY_AVG = "monetary_cltv_avg"
FEATURE_COLUMNS = [CUSTOMER_ID, RECENCY_W, AGE_W, FREQUENCY, MONETARY_AVG]
DAYS_PER_WEEK = 7.0


def _orders_value(capped: DataFrame) -> dict:
    orders = F.col(s.ORDERS_ONLINE).cast(T.LongType()) + F.col(s.ORDERS_OFFLINE).cast(T.LongType())
    orders = F.when(orders.isNull(), F.raise_error(F.lit(
        "order count is null; lifetime features need whole order counts")).cast(T.LongType())
    ).otherwise(orders)
    value = F.col(s.VALUE_ONLINE) + F.col(s.VALUE_OFFLINE)
    return {"_orders": orders, "_value": value}


def with_lifetime_columns(capped: DataFrame, as_of: dt.date) -> DataFrame:
    """All capped rows with the five model columns added (nothing filtered)."""
    base = capped.withColumns(_orders_value(capped))
    return base.withColumns({
        CUSTOMER_ID: F.col(s.ID),
        RECENCY_W: days_between(s.FIRST_DATE, s.LAST_DATE) / DAYS_PER_WEEK,
        AGE_W: days_between(F.col(s.FIRST_DATE), F.lit(as_of)) / DAYS_PER_WEEK,
        FREQUENCY: F.col("_orders"),
        MONETARY_AVG: safe_ratio("_value", "_orders"),
    })


def eligible(df: DataFrame) -> DataFrame:
    """Rows the models can use: more than one order and a positive average value."""
    return df.where((F.col(FREQUENCY) > 1) & (F.col(MONETARY_AVG) > 0))


def lifetime_features(capped: DataFrame, as_of: dt.date, keep: list[str] | None = None) -> DataFrame:
    """Model inputs per eligible row: the five model columns (plus ``keep``)."""
    return eligible(with_lifetime_columns(capped, as_of)).select(*FEATURE_COLUMNS, *(keep or []))


REASONS = ["one_or_no_order", "no_average", "non_positive_average", "eligible"]


def lifetime_eligibility(capped: DataFrame, as_of: dt.date) -> DataFrame:
    """Row counts per first failing reason; all four reasons are listed."""
    df = with_lifetime_columns(capped, as_of)
    reason = (F.when(F.col(FREQUENCY) <= 1, F.lit(REASONS[0]))
              .when(F.col(MONETARY_AVG).isNull(), F.lit(REASONS[1]))
              .when(F.col(MONETARY_AVG) <= 0, F.lit(REASONS[2]))
              .otherwise(F.lit(REASONS[3])))
    counts = df.agg(*[F.count_if(reason == F.lit(r)).alias(f"r{i}") for i, r in enumerate(REASONS)])
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"r{i}").cast(T.LongType()).alias("n_rows"))
                     for i, r in enumerate(REASONS)])
    return counts.select(F.inline(rows))
