"""Best-fit packing of items into sequences of fixed capacity by bin completion.

Items of equal length are interchangeable, so the search works on the number of items of
each length: at most ``capacity`` numbers, whatever the size of the corpus. It yields
patterns (lengths that share a sequence) with the number of sequences of each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import free_names

SHARES = 128
BRANCHES = 3
EXTRA_STEPS = 3_000


class Lengths:
    """The items left, by length, and the totals that up to three of them reach.

    The totals are bit masks. They are renewed only when one of them proves stale, since
    taking items can make totals unreachable but never adds any.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.tolist()
        self.one = sum(1 << x for x in np.flatnonzero(counts).tolist())
        self.renew()

    def renew(self) -> None:
        self.two = self.three = 0
        full = (1 << len(self.counts)) - 1
        held = [x for x, n in enumerate(self.counts) if n]
        for x in held:
            self.two |= self.one << x
        self.two &= full
        for x in held:
            self.three |= self.two << x
        self.three &= full

    def take(self, lengths: Sequence[int], times: int = 1) -> None:
        """Take items out, or put them back with negative ``times``."""
        for x in lengths:
            self.counts[x] -= times
            if self.counts[x]:
                self.one |= 1 << x
            else:
                self.one &= ~(1 << x)

    def longest(self, room: int) -> int:
        """The longest length of at most ``room``, 0 if none fits."""
        return max(0, (self.one & ((2 << room) - 1)).bit_length() - 1)

    def pair(self, total: int) -> tuple[int, ...]:
        a = self.longest(total - 1)
        while 2 * a >= total:
            if self.counts[total - a] > (2 * a == total):
                return a, total - a
            a = self.longest(a - 1)
        return ()

    def parts(self, total: int) -> tuple[int, ...]:
        """The fewest, longest items of exactly this total: one, two or three; else none.

        One item dominates several of the same total, and so on."""
        if self.counts[total]:
            return (total,)
        if self.two >> total & 1 and (found := self.pair(total)):
            return found
        a = self.longest(total - 2)
        while 3 * a >= total:
            if self.two >> (total - a) & 1:
                self.take((a,))
                found = self.pair(total - a)
                self.take((a,), -1)
                if found:
                    return a, *found
            a = self.longest(a - 1)
        return ()

    def fullest(self, room: int) -> tuple[int, ...]:
        """Up to three items that leave the least of ``room``."""
        for _ in range(2):
            reached = (self.one | self.two | self.three) & ((2 << room) - 1)
            for _ in range(4):
                total = reached.bit_length() - 1
                if total < 1:
                    return ()
                if found := self.parts(total):
                    return found
                reached &= ~(1 << total)
            self.renew()
        return (x,) if (x := self.longest(room)) else ()

    def filling(self, room: int) -> tuple[tuple[int, ...], int]:
        """(items, waste) of the best fit found: the longest first, the last three chosen together."""
        taken: list[int] = []
        best, waste, left = (), room, room
        while left:
            last = self.fullest(left)
            if (lost := left - sum(last)) < waste:
                best, waste = (*taken, *last), lost
            if not waste or not (x := self.longest(left)):
                break
            taken.append(x)
            self.take((x,))
            left -= x
        self.take(taken, -1)
        return best, waste

    def fillings(self, room: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """The best filling, then others that go without the longest items of those before."""
        banned: list[int] = []
        for _ in range(BRANCHES):
            held = [(x, self.counts[x]) for x in dict.fromkeys(banned)]
            for x, n in held:
                self.take((x,), n)
            found = self.filling(room)
            for x, n in held:
                self.take((x,), -n)
            yield found
            if not found[0]:
                return
            banned.append(found[0][0])


def complete_bins(counts: np.ndarray, capacity: int, extra_steps: int = EXTRA_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) for all items, in few sequences.

    ``counts[x]`` items have length ``x``. Bin completion: the sequence around the longest
    item left is completed with an undominated filling, as often as the items allow, then
    the next. The first descent takes the best fit each time and is the incumbent. The
    search then goes back and tries other fillings wherever the waste so far still allows
    fewer sequences than the incumbent has. It ends when the incumbent meets the lower
    bound (all tokens / capacity), or after ``extra_steps`` with the incumbent.
    """
    total = int((counts * np.arange(len(counts))).sum())
    if not total:
        return []
    bound = -(-total // capacity)
    left, trail, waste, number = Lengths(counts), [], 0, 0
    best: list[tuple[tuple[int, ...], int]] = []
    allowed, steps = None, 0

    def options() -> Iterator[tuple[tuple[int, ...], int]]:
        longest = left.longest(capacity)
        left.take((longest,))
        choices = left.fillings(capacity - longest)
        while True:
            choice = next(choices, None)
            left.take((longest,), -1)
            if choice is None:
                return
            yield (longest, *choice[0]), choice[1]
            left.take((longest,))

    open_choices = [options()]
    while open_choices and (allowed is None or steps < extra_steps):
        steps += allowed is not None
        choice = next(open_choices[-1], None)
        if choice is not None:
            lengths, lost = choice
            times = min(left.counts[x] // lengths.count(x) for x in set(lengths))
            if allowed is not None and waste + lost * times > allowed:
                continue
            left.take(lengths, times)
            trail.append((lengths, times, lost * times))
            waste, number = waste + lost * times, number + times
            if left.one:
                open_choices.append(options())
                continue
            if not best or number < sum(n for _, n in best):
                best = [x[:2] for x in trail]
                allowed = (number - 1) * capacity - total
            if number <= bound:
                break
        else:
            open_choices.pop()
        if trail:
            lengths, times, lost = trail.pop()
            left.take(lengths, -times)
            waste, number = waste - lost, number - times
    return best


def slots(patterns: list[tuple[tuple[int, ...], int]], capacity: int) -> pd.DataFrame:
    """Where the items of each length go: runs of their numbers with the first sequence and the offset."""
    rows, sequence, used = [], 0, [0] * (capacity + 1)
    for lengths, times in patterns:
        offset = 0
        for x in lengths:
            rows.append((x, used[x], sequence, offset))
            used[x] += times
            offset += x
        sequence += times
    return pd.DataFrame(rows, columns=["length", "number", "sequence", "offset"], dtype="int64").sort_values(["length", "number"])


def pack(items: DataFrame, capacity: int, order: Sequence[str], length: str = "length") -> DataFrame:
    """Give every item a sequence and a place in it, using as few sequences as the search finds.

    ``items`` must read the same rows each time (a stored table); ``order`` names columns
    that tell its rows apart. Lengths must lie between 1 and ``capacity``. Items are numbered
    within a length in up to 128 parts, so a length that many items share is no single
    task's work; the driver sees only counts by length and part.

    Returns the rows of ``items`` with ``sequence_id`` and ``offset``, gapless from 0 in
    each sequence; these replace columns of the same names. Repeated rows are separate
    items; an empty table gives an empty result.
    """
    items = items.select(*[F.col(f"`{c}`") for c in items.columns if c.lower() not in ("sequence_id", "offset")])
    part, place = free_names(items, "pack_part", "pack_place")
    shared = items.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(SHARES)).cast("int"))
    counted = shared.groupBy(F.col(length).cast("int").alias("length"), F.col(part).alias("part")).count().toPandas()
    if len(counted) and not counted["length"].between(1, capacity).all():
        raise ValueError(f"item lengths must lie between 1 and {capacity}")
    by_part = np.zeros((capacity + 1, SHARES), np.int64)
    by_part[counted["length"], counted["part"]] = counted["count"]
    runs = slots(complete_bins(by_part.sum(1), capacity), capacity)
    before = items.sparkSession.sparkContext.broadcast(np.cumsum(by_part, 1) - by_part)
    spread = 1 << 48
    starts = items.sparkSession.sparkContext.broadcast(
        (runs["length"].to_numpy() * spread + runs["number"].to_numpy(), runs["number"].to_numpy(), runs["sequence"].to_numpy(), runs["offset"].to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, parts: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        keys, first, sequence, offset = starts.value
        x = lengths.to_numpy(np.int64)
        number = before.value[x, parts.to_numpy()] + numbers.to_numpy(np.int64) - 1
        run = np.searchsorted(keys, x * spread + number, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + number - first[run], "offset": offset[run]})

    numbered = shared.withColumn(place, F.row_number().over(Window.partitionBy(length, part).orderBy(*order)))
    return (numbered.withColumn(place, placed(F.col(length), F.col(part), F.col(place)))
            .select(*[F.col(f"`{c}`") for c in items.columns], f"{place}.sequence_id", f"{place}.offset"))
