"""Campaign audiences selected from the RFM table.

Each audience row is an RFM-table row (so a customer on several snapshot rows
appears once per row) whose segment, total spend and interest text meet the
campaign's conditions. Interest text is matched case-sensitively by code point
on the raw text; a null interest never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import contains_text, matches_pattern
from ..sources import snapshot as s
from .joins import checked_broadcast_join
from .rfm import MONETARY, SEGMENT

# Up to this many different patterns are tried on each row's text once, each compiled once a task.
MAX_PATTERNS = 100

# The two standing campaigns: segments, spend threshold and interest words.
NEW_BRAND_SEGMENTS = ["champions", "loyal_customers"]
NEW_BRAND_MIN_MONETARY = 250.0
NEW_BRAND_INTEREST = "KADIN"
DISCOUNT_SEGMENTS = ["cant_loose", "hibernating", "new_customers"]
DISCOUNT_INTEREST_PATTERN = "ERKEK|COCUK"


def audience_new_brand(rfm_table: DataFrame) -> DataFrame:
    """Best segments, total spend strictly above 250, interests containing KADIN."""
    return (rfm_table.where(F.col(SEGMENT).isin(*NEW_BRAND_SEGMENTS)
                            & (F.col(MONETARY) > F.lit(NEW_BRAND_MIN_MONETARY))
                            & contains_text(s.INTERESTS, NEW_BRAND_INTEREST))
            .select(s.ID))


def audience_discount(rfm_table: DataFrame) -> DataFrame:
    """Lapsed or new segments whose interests contain ERKEK or COCUK (no spend condition)."""
    return (rfm_table.where(F.col(SEGMENT).isin(*DISCOUNT_SEGMENTS)
                            & matches_pattern(s.INTERESTS, DISCOUNT_INTEREST_PATTERN))
            .select(s.ID))


def campaign_audiences(rfm_table: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rows of every campaign's audience: (campaign_id, campaign_name, master_id).

    Campaigns are exploded to one row per distinct targeted segment and joined on
    the segment name. Segments are few, so the campaign side is broadcast after a
    size check (a shuffle on ten keys would leave most tasks idle). Interest patterns are
    matched before the join; only a rule table with more than ``MAX_PATTERNS`` different ones
    has them compiled for each pair of row and campaign.
    """
    patterns = [r[0] for r in campaigns.select("interest_pattern").where("interest_pattern is not null").distinct()
                .limit(MAX_PATTERNS + 1).collect()]
    few = len(patterns) <= MAX_PATTERNS
    matched = F.array(*[F.when(matches_pattern(s.INTERESTS, p), F.lit(p)) for p in patterns if few]).cast("array<string>")
    targets = (campaigns
               .select("campaign_id", "campaign_name", "min_monetary", "interest_pattern",
                       F.explode(F.array_distinct(F.col("segments"))).alias(SEGMENT)))
    rows = rfm_table.select(s.ID, SEGMENT, MONETARY, matched.alias("_matched") if few else s.INTERESTS)
    joined = checked_broadcast_join(rows, targets, SEGMENT, salt_column=s.ID)
    spend_ok = F.col("min_monetary").isNull() | (F.col(MONETARY) > F.col("min_monetary"))
    pattern = F.col("interest_pattern")
    interest_ok = pattern.isNull() | (F.coalesce(F.array_contains("_matched", pattern), F.lit(False)) if few
                                      else matches_pattern(s.INTERESTS, pattern))
    return (joined.where(spend_ok & interest_ok)
            .select(F.col("campaign_id").cast(T.LongType()), "campaign_name", s.ID))


def audience_sizes(audiences: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rows and distinct customers per campaign, 0 for campaigns with no audience."""
    sizes = (audiences.groupBy("campaign_id")
             .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_rows"),
                  F.countDistinct(s.ID).cast(T.LongType()).alias("n_customers")))
    return (campaigns.select(F.col("campaign_id").cast(T.LongType()), "campaign_name")
            .join(sizes, "campaign_id", "left")
            .select("campaign_id", "campaign_name",
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast(T.LongType()).alias("n_rows"),
                    F.coalesce(F.col("n_customers"), F.lit(0)).cast(T.LongType()).alias("n_customers")))
