"""Builds the customer snapshot from single orders, for shops that record transactions, not totals."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_missing, money_sum_or_zero
from ..sources import snapshot as s
from .joins import attach_per_key

STORE = "store"
NEEDED = ["customer_id", "ordered_at", "amount", "channel"]
INTEREST_MONTHS = 12


def split_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable orders, and those set aside as they lack a customer, time, amount or channel."""
    usable = reduce(and_, (~is_missing(c, orders.schema[c].dataType) for c in NEEDED))
    return orders.where(usable), orders.where(~usable)


def snapshot_from_orders(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One snapshot row per customer of usable orders, dates typed and without extraction time.

    ``orders``: order_id, customer_id, ordered_at, amount, channel (``store`` is offline, all
    others online). ``lines``: order_id, product_id. ``products``: product_id, category, one row
    each. Interests are the categories ordered in the last 12 months of the log.
    """
    day, offline = F.to_date("ordered_at"), F.col("channel") == STORE
    when = F.struct("ordered_at", "order_id")
    count = lambda which: F.count_if(which).cast("double")
    totals = orders.groupBy("customer_id").agg(
        F.min_by("channel", when).alias(s.CHANNEL), F.max_by("channel", when).alias(s.LAST_CHANNEL),
        F.min(day).alias(s.FIRST_DATE), F.max(day).alias(s.LAST_DATE),
        F.max(F.when(~offline, day)).alias(s.LAST_DATE_ONLINE), F.max(F.when(offline, day)).alias(s.LAST_DATE_OFFLINE),
        count(~offline).alias(s.ORDERS_ONLINE), count(offline).alias(s.ORDERS_OFFLINE),
        money_sum_or_zero(F.when(offline, F.col("amount"))).alias(s.VALUE_OFFLINE),
        money_sum_or_zero(F.when(~offline, F.col("amount"))).alias(s.VALUE_ONLINE))
    latest = orders.agg(F.max(day)).first()[0]
    recent = orders.where(day > F.add_months(F.lit(latest).cast("date"), -INTEREST_MONTHS)).select("order_id", "customer_id")
    bought = recent.join(lines.select("order_id", "product_id"), "order_id").select("customer_id", "product_id").distinct()
    named = attach_per_key(bought, products.where("category is not null").select("product_id", "category"), "product_id")
    interests = (named.select("customer_id", "category").distinct().groupBy("customer_id")
                 .agg(F.concat_ws(", ", F.sort_array(F.collect_set("category"))).alias("_categories")))
    columns = [c for c in s.RAW_SCHEMA.names if c not in (s.ID, s.INTERESTS, s.EXTRACTED_AT)]
    return totals.join(interests, "customer_id", "left").select(
        F.col("customer_id").cast("string").alias(s.ID), *columns,
        F.concat(F.lit("["), F.coalesce("_categories", F.lit("")), F.lit("]")).alias(s.INTERESTS))
