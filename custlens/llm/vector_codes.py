"""Short codes for vectors: each of 16 parts becomes the number of its nearest codebook entry.

Codebooks are learned by ball k-means. An entry and the parts assigned to it form a ball;
only entries within twice its radius can take a part over, a part nearer to its entry than
half the way to the closest other one is certain to stay, and the others meet just the
entries within twice their own distance. All arithmetic is on integers, so results do not
depend on the order of rows or partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_names, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS = 256  # integer steps a unit of a component
LARGEST = 1 << 24  # integers beyond stay here, so that squared distances fit 64 bits


def nearest_entries(parts: np.ndarray, entries: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) nearest to each part, ties to the smaller entry.

    Takes at least one part. ``held`` is an entry that each part was assigned to before; any is right, a near one
    leaves little to compare.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    near_first = np.argsort(between, 1, kind="stable")
    distance, best = ((parts - entries[held]) ** 2).sum(1), held.copy()
    by_entry = np.argsort(held, kind="stable")
    for members in np.split(by_entry, np.flatnonzero(np.diff(held[by_entry])) + 1):
        entry, own = held[members[0]], distance[members]
        rings = between[entry, near_first[entry]]
        neighbours = near_first[entry, :np.searchsorted(rings, 4 * own.max(), "right")]
        reach = np.searchsorted(rings, 4 * own, "right")  # entries that may be as near, itself included
        members, reach = members[reach > 1], reach[reach > 1]
        if len(members):
            ends = np.cumsum(reach)
            rival = neighbours[np.arange(ends[-1]) - np.repeat(ends - reach, reach)]
            far = ((parts[np.repeat(members, reach)] - entries[rival]) ** 2).sum(1)
            distance[members] = np.minimum.reduceat(far, ends - reach)
            nearest = np.where(far == np.repeat(distance[members], reach), rival, len(entries))
            best[members] = np.minimum.reduceat(nearest, ends - reach)
    return best, distance


def finite(vector: Column) -> Column:
    """Whether a vector is not null and has no null, NaN or infinite component."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def encode_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                   entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebook of each part.

    Components become ``floor(256 x)``; vectors are cut into ``parts`` equal parts. A part's
    codebook starts as that part of the vectors with the smallest keys. Each round assigns
    every part to its nearest entry and moves entries to the floor of their parts' mean;
    entries without parts stay. The driver holds codebooks and sums for each entry only.

    Returns the columns of ``vectors`` for usable rows with ``code`` (entry numbers, a byte each)
    and ``error`` (squared distances summed over parts), under other names where these are taken.
    Vectors that are null or hold null, NaN or infinite components are left out. Shorter vectors
    count as filled with zeros up to the longest, and to a multiple of ``parts``. Repeated keys
    are rows of their own, a null key comes last. Integers beyond 2**24 count as 2**24. Fewer
    rows than ``entries``, at most 256, give fewer entries; an empty table gives no rows and no codebooks.
    """
    values, code, error = free_names(vectors, "values", "code", "error")
    number = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * STEPS))).cast("int")
    rows = vectors.where(finite(F.col(vector))).withColumn(values, F.transform(F.col(vector), number))
    longest = rows.agg(F.max(F.size(values))).first()[0]
    if longest is None:
        return rows.drop(values).withColumns({code: F.lit(None).cast("binary"), error: F.lit(None).cast("long")}), []
    width = max(1, -(-longest // parts))
    fill = F.array_repeat(F.lit(0), F.lit(width * parts) - F.size(values))
    rows = rows.withColumn(values, F.concat(values, fill))
    first = rows.orderBy(F.col(key).asc_nulls_last(), values).limit(entries).select(values).collect()
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    step = max(1, (1 << 22) // (entries * width))  # rows compared at once

    def assign(table: DataFrame, books: np.ndarray) -> DataFrame:
        def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(i, step) for b in batches for i in range(0, len(b), step)):
                x = matrix(batch, values).reshape(-1, parts, width)
                held = np.frombuffer(b"".join(batch[code].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                found = [nearest_entries(x[:, p], books[p], held[:, p]) for p in range(parts)]
                best, far = np.stack([f[0] for f in found], 1).astype(np.uint8), sum(f[1] for f in found)
                columns = {code: pa.array([x.tobytes() for x in best], pa.binary()), error: pa.array(far, pa.int64())}
                yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(i)) for i, n in enumerate(batch.schema.names)], names=batch.schema.names)

        return table.mapInArrow(codes, table.schema)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x = matrix(batch, values).reshape(-1, parts, width)
            held = np.frombuffer(b"".join(batch[code].to_pylist()), np.uint8).reshape(-1, parts)
            for p in range(parts):
                np.add.at(total[p], held[:, p], x[:, p])
                count[p] += np.bincount(held[:, p], minlength=entries)
        used = np.argwhere(count)
        yield pa.record_batch([pa.array(used[:, 0], pa.int32()), pa.array(used[:, 1], pa.int32()), pa.array(count[count > 0], pa.int64()),
                               pa.array(list(total[count > 0]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    table = rows.withColumns({code: F.lit(bytes(parts)), error: F.lit(0).cast("long")})
    for _ in range(rounds):
        table = stored(assign(table, books), "codes")
        each = table.mapInArrow(sums, "part int, entry int, n long, total array<long>")
        moved = each.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width)]).collect()
        books = books.copy()
        for r in moved:
            books[r["part"], r["entry"]] = [r[f"s{i}"] // r["n"] for i in range(width)]
    return assign(table, books).drop(values), list(books)


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long lists as 64-bit rows."""
    held = batch[column]
    return held.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(held), -1)
