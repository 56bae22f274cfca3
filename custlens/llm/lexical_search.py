"""Exact ranked search by weighted terms, with ball trees over sparse document vectors.

A document's score for an item is an inner product of integers: the weights of the item's
terms with how strongly the document holds them. Documents are grouped into balls around
their mean. No document of a ball can score more than the mean does plus the ball's radius
times the item's length, nor more than the mean plus the ball's radius along each term of
the item, which is the closer bound for items of few terms. Whole subtrees are left out once
enough better documents are known. What remains is scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import ranges, stored
from .hashing import BYTES, LETTER, LOWER, Words, text_chunks

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = LETTER | (BYTES >= 48) & (BYTES <= 57)
TREE_ROWS = 4096
LEAF_ROWS = 32
BLOCK_TERMS = 1 << 14  # terms of all items searched in one pass over the documents
SAFETY = 1e-9  # well above the relative error of any sum of doubles below


class SparseRows:
    """Rows of (term, value) entries, each row with at least one."""

    def __init__(self, size: np.ndarray, term: np.ndarray, value: np.ndarray):
        self.size, self.term, self.value = size, term, value
        self.start = np.cumsum(size) - size

    def take(self, rows: np.ndarray) -> SparseRows:
        at = ranges(self.start[rows], self.size[rows])
        return SparseRows(self.size[rows], self.term[at], self.value[at])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.value * vector[self.term], self.start)


class BallTree:
    """A binary tree of balls over sparse rows; node i has children 2 i + 1 and 2 i + 2.

    Each ball is halved across the line between two rows far apart. ``order`` lists the rows
    so that every node holds the slice ``span[i]`` of it. ``most`` is the centre plus the
    radius along each term: the largest value of the ball's rows.
    """

    def __init__(self, rows: SparseRows, terms: int):
        count = len(rows.size)
        self.order, self.leaves = np.arange(count), 1 << max(0, math.ceil(math.log2(count / LEAF_ROWS)))
        self.span, self.radius = [(0, count)], []
        self.centre, self.most = np.zeros((2 * self.leaves - 1, terms)), np.zeros((2 * self.leaves - 1, terms))
        square = np.add.reduceat(rows.value ** 2, rows.start)
        for node in range(2 * self.leaves - 1):
            low, high = self.span[node]
            own = self.order[low:high]
            held, length = rows.take(own), square[own]
            centre = np.bincount(held.term, held.value, terms) / len(own)
            apart = length - 2 * held.dot(centre) + centre @ centre
            self.centre[node] = centre
            np.maximum.at(self.most[node], held.term, held.value)
            self.radius.append(math.sqrt(max(0.0, apart.max()) + SAFETY * (length.max() + centre @ centre)))
            if node < self.leaves - 1:
                one = self._dense(rows, own[apart.argmax()], terms)
                other = self._dense(rows, own[(length - 2 * held.dot(one)).argmax()], terms)
                self.order[low:high] = own[np.argsort(held.dot(other - one), kind="stable")]
                middle = (low + high) // 2
                self.span += [(low, middle), (middle, high)]
        self.radius = np.array(self.radius)

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """For each node, a sum that its rows' values for ``terms`` never exceed, rounding included."""
        whole = self.centre[:, terms].sum(1) + self.radius * math.sqrt(len(terms))
        return np.minimum(whole, self.most[:, terms].sum(1)) * (1 + SAFETY)

    @staticmethod
    def _dense(rows: SparseRows, row: int, terms: int) -> np.ndarray:
        at = slice(rows.start[row], rows.start[row] + rows.size[row])
        return np.bincount(rows.term[at], rows.value[at], terms)


class Best:
    """The highest scores of one item so far, ties to the smaller document id."""

    def __init__(self, count: int):
        self.count, self.ids, self.scores, self.floor = count, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.floor
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            first = np.lexsort((ids, -scores))[:self.count]
            self.ids, self.scores = ids[first], scores[first]
            if len(first) == self.count:
                self.floor = int(self.scores[-1])


def search(ids: np.ndarray, rows: SparseRows, weights: np.ndarray, items: list[np.ndarray], best: list[Best]) -> int:
    """Add the best of some documents to what is known for each item; the number of leaves scored.

    ``items`` holds each item's terms. Balls are opened in the order of their bounds until
    none can hold a better document.
    """
    weighted = SparseRows(rows.size, rows.term, (rows.value * weights[rows.term]).astype(float))
    tree = BallTree(weighted, len(weights))
    ids, rows = ids[tree.order], rows.take(tree.order)
    asked, scored = np.zeros(len(weights), np.int64), 0
    for terms, found in zip(items, best):
        bounds = tree.bounds(terms)
        asked[terms] = weights[terms]
        open_balls = [(-bounds[0], 0)]
        while open_balls and -open_balls[0][0] >= found.floor:
            node = heapq.heappop(open_balls)[1]
            if node < tree.leaves - 1:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(open_balls, (-bounds[child], child))
                continue
            low, high = tree.span[node]
            at = slice(rows.start[low], rows.start[high - 1] + rows.size[high - 1])
            scores = np.add.reduceat(rows.value[at] * asked[rows.term[at]], rows.start[low:high] - rows.start[low])
            found.add(ids[low:high], scores)
            scored += 1
        asked[terms] = 0
    return scored


def term_counts(docs: DataFrame, vocabulary: list[str], key: str, text: str) -> DataFrame:
    """(doc, n, terms, counts): all terms of each text with repeats, and how often it holds those
    of the vocabulary, by their place there."""
    wanted = pa.array([x.encode() for x in vocabulary], pa.binary())

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                words = Words(data, offsets, TERM_BYTES)
                cuts = np.cumsum(np.append(0, words.end - words.start)).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(words.start), [None, pa.py_buffer(cuts), pa.py_buffer(LOWER[data[TERM_BYTES[data]]])])
                term = pc.index_in(held, value_set=wanted).fill_null(-1).to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(last - first), np.diff(words.first))
                pairs, times = np.unique(doc[term >= 0] * len(wanted) + term[term >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(last - first + 1) * len(wanted)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x, pa.int32())) for x in (pairs % max(1, len(wanted)), times)]
                yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(np.diff(words.first), pa.int64()), *lists],
                                      ["doc", "n", "terms", "counts"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(counts, "doc long, n long, terms array<int>, counts array<int>")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for each item: (item, rank, doc, score).

    Terms are runs of ASCII letters and digits and of other characters beyond ASCII, in lower
    case for A to Z. With N documents that have terms and L terms in all, a document of n terms
    has m = 10 + 90 n N div L, a term in df documents weighs floor(1000 ln((2 N + 2) / (2 df + 1))),
    and a document that holds it tf times gains that weight times 10**9 tf div (1000 tf + 8 m).

    Each pass over the documents serves items of about 16,000 terms together, so that tasks and
    driver hold a bounded part of any number of items. Every task answers them from ball trees
    over 4,096 documents at a time.

    Equal scores rank by smaller document id. Rows without a document id count in N, L and df but
    are never returned. Rows that repeat a document id are documents of their own; rows that share
    an item id, null included, are one item with the terms of all. Items without terms and
    tables without documents give no rows.
    """
    lower = F.translate(F.col(item_text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = (items.select(F.col(item).alias("item"), F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)).alias("terms"))
             .groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0))
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    kind = items.schema[item].dataType.simpleString()
    found = []
    for block in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        found.append(_best_of_pass(docs, [(r["item"], r["terms"]) for r in held], count, key, text, kind))
    if not found:
        return docs.sparkSession.createDataFrame([], f"item {kind}, rank int, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("item", "rank", "doc", "score")


def _best_of_pass(docs: DataFrame, items: list[tuple[object, list[str]]], count: int, key: str, text: str, kind: str) -> DataFrame:
    """(item, doc, score): each task's best documents for some items."""
    vocabulary = sorted({t for _, terms in items for t in terms})
    place = {t: i for i, t in enumerate(vocabulary)}
    asked = [np.array([place[t] for t in terms]) for _, terms in items]
    table = stored(term_counts(docs, vocabulary, key, text), "term-counts")
    documents, total = table.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    frequency = dict(table.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    length = F.expr(f"10 + cast(90 * n as decimal(20, 0)) * {documents} div {max(1, total or 0)}").cast("long").alias("m")

    def best_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(count) for _ in asked]
        for batch in (b.slice(i, TREE_ROWS) for b in batches for i in range(0, len(b), TREE_ROWS)):
            size = batch["terms"].value_lengths().to_numpy()
            times = batch["counts"].flatten().to_numpy().astype(np.int64)
            gain = 10 ** 9 * times // (1000 * times + 8 * np.repeat(batch["m"].to_numpy(), size))
            search(batch["doc"].to_numpy(), SparseRows(size.astype(np.int64), batch["terms"].flatten().to_numpy(), gain), weights, asked, best)
        of = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.record_batch([pa.array(of, pa.int32()), pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
                              ["place", "doc", "score"])

    rows = table.where("doc is not null and size(terms) > 0").select("doc", length, "terms", "counts")
    names = docs.sparkSession.createDataFrame(list(enumerate(i for i, _ in items)), f"place int, item {kind}")
    return rows.mapInArrow(best_documents, "place int, doc long, score long").join(F.broadcast(names), "place").select("item", "doc", "score")
