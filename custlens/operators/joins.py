"""Joins that stay balanced when one key holds a large share of the rows.

The snapshot has a shared walk-in account that holds a tenth of all rows, and a
real export may hold worse. A plain shuffle join on the customer id sends all
rows of such a key to one task, even if the other side lacks the key.
``attach_per_key`` finds the hot keys among the rows themselves with a
heavy-hitter sketch, joins their rows in place with the hot keys' few rows of
the other side, and shuffles only the rest. Adaptive execution's skew-join
splitting stays on for anything less hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 50_000
SKETCH_KEYS = 1_000
DEFAULT_BROADCAST_ROWS = 100_000


def hot_keys(rows: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> list:
    """Non-null keys on more than ``hot_rows`` rows, by one scan of the key column.

    The sketch tracks a bounded number of keys, so the list is short; it never misses a
    key that holds more than about a thousandth of the rows.
    """
    sketch = F.expr(f"approx_top_k(`{key}`, {SKETCH_KEYS}, {8 * SKETCH_KEYS})")
    found = rows.where(F.col(key).isNotNull()).agg(sketch.alias("top")).first()["top"]
    return [item for item, count in found or [] if count > hot_rows]


def attach_per_key(rows: DataFrame, keyed: DataFrame, key: str, how: str = "inner",
                   hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Join every row of ``rows`` with the single row of ``keyed`` holding its key.

    ``how`` is ``inner`` or ``left`` (rows without a key row are kept with nulls).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = hot_keys(rows, key, hot_rows)
    if not hot:
        return rows.join(keyed, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    few = F.broadcast(keyed.where(is_hot))  # at most one row for each hot key
    return rows.where(is_hot).join(few, key, how).unionByName(rows.where(~is_hot).join(keyed.where(~is_hot), key, how))


def checked_broadcast_join(big: DataFrame, small: DataFrame, on: str | list[str],
                           how: str = "inner",
                           max_rows: int = DEFAULT_BROADCAST_ROWS,
                           salt_column: str | None = None,
                           salt_buckets: int = 64) -> DataFrame:
    """Broadcast ``small`` after checking its row count; salt the join beyond it.

    Used where the join key has very few distinct values (such as a segment name),
    so a shuffle join would put each value in one task. When ``small`` is larger
    than ``max_rows``, both sides get a salt: ``big`` rows a bucket from the hash
    of ``salt_column`` and ``small`` rows one copy per bucket.
    """
    n_small = small.count()
    if n_small <= max_rows:
        return big.join(F.broadcast(small), on, how)
    if salt_column is None:
        raise ValueError(f"small side has {n_small} rows; give salt_column to salt the join")
    keys = [on] if isinstance(on, str) else list(on)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_column)),
                                                F.lit(salt_buckets)))
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")
