"""Random control groups: customers of an audience who are not contacted, to measure a campaign against."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import snapshot as s
from .rfm import SEGMENT

GROUP = ["campaign_id", SEGMENT]


def hold_back(members: DataFrame, seed: int = 0, one_in: int = 10) -> DataFrame:
    """Mark one in ``one_in`` customers of each campaign and segment, rounded down, as control.

    ``members`` has one row per campaign and customer, with the segment. Those with the lowest
    hash of seed, campaign and id are held back, so row order and partitioning don't matter and
    campaigns draw independently. A place in that order is the number of customers in lower
    slices of the hash range plus the place within the slice: no group is sorted in one task.
    """
    draw = F.xxhash64(F.lit(seed), "campaign_id", s.ID)
    drawn = members.withColumn("_draw", draw).withColumn("_slice", F.shiftright("_draw", 52))
    sizes = drawn.groupBy(*GROUP, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*GROUP)
    slices = sizes.select(*GROUP, "_slice", F.sum("_n").over(group).alias("_size"),
                          (F.sum("_n").over(group.orderBy("_slice")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*GROUP, "_slice").orderBy("_draw", s.ID))
    return (drawn.join(slices, [*GROUP, "_slice"])
            .select("campaign_id", s.ID, SEGMENT, (F.col("_before") + place <= F.floor(F.col("_size") / one_in)).alias("is_control")))
