"""Shopping categories in the interest text, and which one to advertise to each customer next."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import snapshot as s
from .joins import checked_broadcast_join

NO_CATEGORY = {"", "NAN", "NULL"}


def categories_in(text: str) -> list[str]:
    """Categories of one interest text, folded so that ``çocuk`` and ``ÇOCUK`` are both ``COCUK``."""
    folded = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.category(c).startswith("M")).upper()
    pieces = (piece.strip() for piece in re.split("[,;]", re.sub(r"[\[\]]", "", folded)))
    return list(dict.fromkeys(p for p in pieces if p not in NO_CATEGORY))


@F.pandas_udf(T.ArrayType(T.StringType()))
def categories(texts: pd.Series) -> pd.Series:
    """Spark has no Unicode folding; each distinct text of a batch is folded once."""
    known = {text: categories_in(text) for text in texts.dropna().unique()}
    return pd.Series([known.get(text, []) for text in texts])


def next_category(snapshot: DataFrame) -> DataFrame:
    """Per customer with a category: the one it lacks that most customers with all of its categories have.

    Ties go to the first by code point. Customers are compared as counts of equal category sets,
    and the sets that contain another are sought only among those with its rarest category.
    """
    owned = (snapshot.select(s.ID, F.explode(categories(s.INTERESTS)).alias("category")).distinct()
             .groupBy(s.ID).agg(F.sort_array(F.collect_set("category")).alias("_owned")))
    sets = owned.groupBy("_owned").agg(F.count(F.lit(1)).alias("_n"))
    by_category = sets.select("_owned", "_n", F.explode("_owned").alias("category"))
    spread = by_category.groupBy("category").agg(F.count(F.lit(1)).alias("_sets"))
    rarest = (by_category.join(spread, "category").groupBy("_owned")
              .agg(F.min(F.struct("_sets", "category")).alias("_rarest")).select("_owned", "_rarest.category"))
    others = by_category.select("category", F.col("_owned").alias("_other"), "_n")
    alike = rarest.join(others, "category").where(F.size(F.array_except("_owned", "_other")) == 0)
    # A null further category stands for all customers alike.
    further = F.concat(F.array(F.lit(None).cast("string")), F.array_except("_other", "_owned"))
    counts = alike.select("_owned", "_n", F.explode(further).alias("_more")).groupBy("_owned", "_more").agg(F.sum("_n").alias("_n"))
    best = counts.groupBy("_owned").agg(
        F.max(F.when(F.col("_more").isNull(), F.col("_n"))).alias("n_alike"),
        F.min(F.when(F.col("_more").isNotNull(), F.struct((-F.col("_n")).alias("_n"), "_more"))).alias("_best"))
    n_with = F.coalesce(-F.col("_best._n"), F.lit(0))
    advice = best.select("_owned", F.col("_best._more").alias("next_category"), n_with.alias("n_with"), "n_alike",
                         (n_with / F.col("n_alike")).alias("share"))
    return checked_broadcast_join(owned, advice, "_owned", salt_column=s.ID).drop("_owned")
