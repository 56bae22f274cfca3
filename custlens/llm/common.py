"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder

# The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

BITS_PER_KEY = 32
MOST_BITS = 1 << 27


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Cuts the lineage: later jobs read files that every executor sees, so work done
    before this point is neither repeated nor lost with an executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_among(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``df`` with a column ``among``: false only where ``keys`` has no row with the same values in ``columns``.

    Keys are hashed into a bitmap that every task gets, of 16 MB at most, so that rows
    without a partner can be left out before a join moves them. A chance hit, about one row
    in 32 or more if there are over four million keys, is left to the join. ``keys`` is read twice.
    """
    places = min(MOST_BITS, BITS_PER_KEY * (keys.count() + 1))
    place = F.pmod(F.xxhash64(*columns), F.lit(places))
    bitmap = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    among = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return df.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("part"), "left").select(*df.columns, among.alias("among"))


def share_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Write ``data`` to the shared checkpoint folder and have every executor fetch it.

    Tasks find their machine's copy with ``SparkFiles.get`` of the name returned; an
    executor that starts later fetches it too.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_folder(spark, name))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all slices, one after another."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Names for working columns that no column of ``df`` has, in any case."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def passages(text: Column, chars: int, number: int = 4) -> Column:
    """A text of at most ``chars`` characters as it is; of a longer one, ``number`` passages spread evenly over it, one a line."""
    size = chars // number
    start = lambda i: (F.floor((F.length(text) - size) * i / (number - 1)) + 1).cast("int")
    return F.when(F.length(text) <= chars, text).otherwise(F.concat_ws("\n", *[F.substring(text, start(i), F.lit(size)) for i in range(number)]))


def sampled_texts(docs: DataFrame, labelled: DataFrame, per_label: int, chars: int,
                  key: str = "doc_id", text: str = "text") -> list[tuple[object, str]]:
    """(label, text) of ``per_label`` documents for each label, or of all if it has fewer: those with the smallest key hashes.

    ``labelled`` has columns ``k`` and ``y``. The choice reads keys and labels only: twice
    the rows wanted pass by their hash, and of these the smallest stay. The keys chosen are
    few enough to broadcast to the scan that fetches their texts, of which ``passages`` of
    ``chars`` characters in all are taken. Null keys, labels and texts are left out; rows
    that share a key send one text.
    """
    labelled = labelled.where("k is not null and y is not null").withColumn("h", F.xxhash64("k"))
    shares = labelled.groupBy("y").agg((2.0 * per_label / F.approx_count_distinct("k")).alias("share"))
    near = labelled.join(F.broadcast(shares), "y").where(F.pmod("h", F.lit(1 << 40)) < F.col("share") * (1 << 40))
    order = Window.partitionBy("y").orderBy(F.pmod("h", F.lit(1 << 40)), "k")
    chosen = near.select("y", "k", "h").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label).select("y", "k")
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null")
    found = texts.join(F.broadcast(chosen), "k").select("y", "k", passages(F.col("t"), chars).alias("t"))
    return sorted((r[0], r[1]) for r in found.groupBy("y", "k").agg(F.min("t").alias("t")).select("y", "t").collect())
