"""A lifetime-value model as a table: learned from one snapshot, kept, and applied to later ones.

What is kept is all that scoring needs from the rows learned from: the outlier fences, the
parameters of both models and the tier edges. Scores and tiers of different exports then mean
the same, and scoring a row does not depend on the other rows of its export.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import literal_frame
from . import lifetime as lt
from . import models as md
from . import outliers as ol
from . import tiers as tr
from .prepare import analysis_date_value

SAVED = "part string, name string, value double"


@dataclass(frozen=True)
class LifetimeModel:
    """Fences as {column: (low, up)}, fitted parameters, ascending tier edges and the months scored."""

    fences: dict[str, tuple[float, float]]
    purchases: md.BetaGeoParams
    spend: md.GammaGammaParams
    edges: list[float]
    months: int = 6

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new table of one row for each number."""
        rows = [(part, c, float(v)) for i, part in enumerate(("low_limit", "up_limit")) for c, v in ((c, f[i]) for c, f in self.fences.items())]
        rows += [(part, name, value) for part, params in (("purchases", self.purchases), ("spend", self.spend)) for name, value in asdict(params).items()]
        rows += [("edge", str(i), edge) for i, edge in enumerate(self.edges)] + [("months", "months", float(self.months))]
        literal_frame(spark, rows, SAVED).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LifetimeModel:
        held: dict[str, dict[str, float]] = {}
        for part, name, value in spark.read.parquet(path).collect():
            held.setdefault(part, {})[name] = value
        read = lambda kind, part: kind(**{f.name: held[part][f.name] for f in fields(kind)})
        return cls({c: (low, held["up_limit"][c]) for c, low in held["low_limit"].items()}, read(md.BetaGeoParams, "purchases"),
                   read(md.GammaGammaParams, "spend"), [held["edge"][k] for k in sorted(held["edge"], key=int)], int(held["months"]["months"]))

    def features(self, typed: DataFrame, as_of: dt.date | None = None) -> DataFrame:
        """Model rows of a typed snapshot, capped at the saved fences."""
        capped = ol.cap_outliers(typed, {c: (None, None, *limits) for c, limits in self.fences.items()})
        return lt.lifetime_features(capped, as_of or analysis_date_value(typed))

    def score(self, typed: DataFrame, as_of: dt.date | None = None) -> DataFrame:
        """Forecasts, lifetime value and tier of every model row of a typed snapshot.

        ``as_of`` defaults to the snapshot's own analysis date. A tier counts the saved edges
        strictly below the value, so tiers need not be of equal size.
        """
        scored = md.score_lifetime(self.features(typed, as_of), self.purchases, self.spend, self.months)
        return tr.assign_tiers(scored.select(*lt.FEATURE_COLUMNS, "exp_sales_3_month", "exp_sales_6_month", "exp_average_value", tr.CLTV), self.edges)


def expected_by_frequency(rows: DataFrame, purchases: md.BetaGeoParams, spend: md.GammaGammaParams, weeks: float) -> DataFrame:
    """Forecast and actual orders and spend after ``weeks`` weeks, as means for each order count.

    ``rows`` are model rows with the columns ``more_orders`` and ``more_value``: what each
    customer added by then. Means skip nulls.
    """
    orders = md.expected_purchases(purchases, weeks)
    found = rows.withColumns({"_orders": orders, "_value": md.expected_order_value(spend)})
    return found.groupBy(lt.FREQUENCY).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("_orders").alias("mean_expected_orders"), F.avg("more_orders").alias("mean_actual_orders"),
        F.avg(F.col("_orders") * F.col("_value")).alias("mean_expected_value"), F.avg("more_value").alias("mean_actual_value"))
