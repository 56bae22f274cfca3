"""Near-duplicate documents: consistent weighted samples of TF-IDF shingles, banded and verified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import send_few_texts
from .common import maybe_among, stored
from .components import components
from .hashing import Words, mix, text_chunks

WORDS = 5
CELLS = 1 << 16
BANDS, ROWS = 12, 3
HASH_BITS = 44
PLACES = 1 << 16
BLOCK = 512


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, hash, times) of the distinct runs of ``words`` words, ordered by document and hash.

    A shorter text has one shingle of all its words; a text without words has none.
    """
    found = Words(data, offsets)
    hashes, first = found.hashes(), found.first
    count = np.diff(first)
    size = np.minimum(count, words)
    runs = np.where(count > 0, count - size + 1, 0)
    doc = np.repeat(np.arange(len(count)), runs)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + first[doc]
    total = np.zeros(len(doc), np.uint64)
    for i in range(words):
        at = np.minimum(start + i, max(0, len(hashes) - 1))
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(i < size[doc], hashes[at] if len(hashes) else 0, 0).astype(np.uint64)
    keys = np.sort(doc.astype(np.uint64) << np.uint64(HASH_BITS) | mix(total) >> np.uint64(64 - HASH_BITS))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1), times


def cell(hashes: np.ndarray) -> np.ndarray:
    """The cell of the document-frequency table that a shingle counts in."""
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Weight of each cell: 1 + ln((1 + texts) / (1 + texts with a shingle of the cell)).

    Shingles are counted in a fixed number of hashed cells, over all distinct texts, so the
    table has the same size for any corpus. Common shingles stand out; rare ones share their
    cell's small count. Equal texts count once: texts whose digest is repeated are grouped by
    it, and all others are counted where they are read.
    """
    digests = [F.xxhash64(F.lit(seed), F.col(text)).alias(name) for seed, name in ((1, "high"), (2, "low"))]
    repeated = stored(docs.select(*digests).groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    texts = maybe_among(docs.select(F.col(text).alias("text"), *digests), repeated, "high", "low")
    once = texts.where("among").groupBy("high", "low").agg(F.first("text").alias("text"))
    distinct = texts.where("not among").select("text").union(once.select("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(0)):
                seen[:CELLS] += np.bincount(cell(shingles(data, offsets)[1]), minlength=CELLS)
                seen[CELLS] += last - first
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])], ["cell", "n"])

    counts = distinct.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(CELLS + 1)
    seen[counts["cell"]] = counts["n"]
    return (1 + np.log((1 + seen[CELLS]) / (1 + np.minimum(seen[:CELLS], seen[CELLS])))).astype("f4")


def sample_tables(seed: int = 11) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The random numbers of consistent weighted sampling: gamma(2, 1), ln gamma(2, 1) and uniform."""
    rng = np.random.default_rng(seed)
    return rng.gamma(2, 1, PLACES).astype("f4"), np.log(rng.gamma(2, 1, PLACES)).astype("f4"), rng.random(PLACES, "f4")


def weighted_samples(doc: np.ndarray, hashes: np.ndarray, weights: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, samples): ``number`` samples of each document that has shingles.

    Improved consistent weighted sampling: two documents share a sample with a probability
    of their weighted Jaccard similarity. A shingle with random r, c, b and weight w gets the
    level t = floor(ln w / r + b) and the value ln c - r (t - b + 1); the smallest value of a
    document is its sample, known by shingle and level. Equal values fall to the smaller hash.
    """
    r_table, c_table, b_table = sample_tables()
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
    log_weight = np.log(weights).astype("f4")
    samples = np.empty((len(first), number), np.int64)
    rng = np.random.default_rng(3)
    spread = hashes << np.uint64(64 - HASH_BITS)
    for k, factor in enumerate(rng.integers(1 << 62, 1 << 63, number, dtype=np.uint64) | np.uint64(1)):
        h = spread ^ (spread >> np.uint64(29))
        h *= factor
        place = (h >> np.uint64(48)).astype(np.int64)
        r, b = r_table[place], b_table[place]
        level = np.floor(log_weight / r + b)
        value = (c_table[place] - r * (level - b + 1)).view(np.int32)
        # Order-preserving whole numbers: negative floats have their other bits turned.
        value = np.where(value < 0, ~value, value | np.int32(-(1 << 31))).view(np.uint32).astype(np.uint64)
        name = ((h >> np.uint64(16)) ^ (level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1))) & np.uint64(0xFFFFFFFF)
        samples[:, k] = np.minimum.reduceat(value << np.uint64(32) | name, first).view(np.int64) if len(first) else 0
    return doc[first], samples


def signatures(docs: DataFrame, weights: np.ndarray, key: str, text: str) -> DataFrame:
    """(doc, high, low, bands): the hash of each text that has words, and its band hashes."""
    kind = docs.schema[key].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                doc, hashes, times = shingles(data, offsets)
                owner, samples = weighted_samples(doc, hashes, times * weights[cell(hashes)], BANDS * ROWS)
                bands = np.zeros((len(owner), BANDS), np.uint64)
                for i in range(ROWS):
                    bands = mix(bands ^ samples[:, i::ROWS].view(np.uint64)) + np.arange(BANDS, dtype=np.uint64)
                held, cuts = data.tobytes(), offsets.tolist()
                whole = np.frombuffer(b"".join(xxhash.xxh3_128_digest(held[cuts[i]:cuts[i + 1]]) for i in owner.tolist()), "<i8").reshape(-1, 2)
                ends = pa.array(np.arange(len(owner) + 1, dtype=np.int32) * BANDS)
                yield pa.record_batch([batch.column(0).slice(first, last - first).take(pa.array(owner)), pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                                       pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1).view(np.int64)))], ["doc", "high", "low", "bands"])

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    return rows.mapInArrow(sign, f"doc {kind}, high long, low long, bands array<long>")


def weighed(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, weight) of the distinct shingles of some texts, weighted by TF-IDF."""
    parts = []
    for first, _, data, offsets in text_chunks(texts):
        doc, hashes, times = shingles(data, offsets)
        parts.append((doc + first, hashes, times * weights[cell(hashes)]))
    doc, hashes, weight = (np.concatenate(x) for x in zip(*parts))
    return doc, hashes, weight


def jaccard(both: np.ndarray, total: np.ndarray) -> np.ndarray:
    """What two sets share as a part of their union; ``total`` is the sum of their sizes."""
    return both / np.maximum(total - both, 1e-9)


def similarities(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the shingles of each pair of texts: weighted by TF-IDF or plain, whichever is larger."""
    pairs = len(left)
    doc, hashes, weight = (np.concatenate(x) for x in zip(weighed(left, weights), weighed(right, weights)))
    order = np.lexsort((hashes, doc))
    doc, hashes, weight = doc[order], hashes[order], weight[order]
    same = np.flatnonzero((doc[1:] == doc[:-1]) & (hashes[1:] == hashes[:-1]))
    both = np.bincount(doc[same], np.minimum(weight[same], weight[same + 1]), pairs)
    return np.maximum(jaccard(both, np.bincount(doc, weight, pairs)), jaccard(np.bincount(doc[same], minlength=pairs), np.bincount(doc, minlength=pairs)))


def links_among(texts: pa.Array, classes: np.ndarray, asks: np.ndarray, weights: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join the classes of some texts, after comparing each text that asks with all of other classes.

    Classes that a link joins count as one from then on, so there are fewer links than texts.
    """
    doc, hashes, weight = weighed(texts, weights)
    names, place = np.unique(hashes, return_inverse=True)
    cuts, total = np.searchsorted(doc, np.arange(len(texts) + 1)), np.bincount(doc, weight, len(texts))
    number = np.diff(cuts)
    classes, own, links = classes.copy(), np.zeros(len(names)), []
    for i in np.flatnonzero(asks).tolist():
        if (classes == classes[i]).all():
            continue
        mine = slice(cuts[i], cuts[i + 1])
        own[place[mine]] = weight[mine]
        shared = np.minimum(weight, own[place])
        own[place[mine]] = 0
        close = np.maximum(jaccard(np.bincount(doc, shared, len(texts)), total + total[i]),
                           jaccard(np.bincount(doc, shared > 0, len(texts)), number + number[i])) >= similarity - 1e-6
        for j in np.flatnonzero(close & (classes != classes[i])).tolist():
            if classes[j] != classes[i]:
                links.append((i, j))
                classes[classes == classes[j]] = classes[i]
    return links


def near_duplicates(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Documents are linked if the Jaccard similarity of their five-word shingles, weighted by
    TF-IDF or plain, is at least ``similarity``; a class is what links connect. The plain one
    keeps a large group of edited copies together, whose shared shingles weigh little. Equal
    texts are joined first, and one of them stands for all. Texts that share a band (three
    samples) are candidates. Each is first compared with one leader of its bucket, the text
    with the most candidates, which joins most copies of an original at the cost of one pair
    each. What is still apart from its leader is then compared with the whole bucket, so
    every two candidates end up in one class or have been compared.

    Returns one row (``doc``, ``class_id``) for each distinct non-null key, with the smallest
    key of its class. Documents without words (null, empty, white space) are classes of
    their own. Rows that share a key are one document. An empty table gives an empty result.
    """
    send_few_texts(docs.sparkSession)
    weights = document_frequencies(docs, text)
    signed = stored(signatures(docs, weights, key, text), "signatures")
    first = signed.groupBy("high", "low").agg(F.min("doc").alias("first"), F.min("bands").alias("bands"))
    copies = (signed.join(first.select("high", "low", "first"), ["high", "low"])
              .where("doc != first").select(F.col("doc").alias("a"), F.col("first").alias("b")))
    banded = first.select("first", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(sizes, "bucket"), "members")
    candidates = members.groupBy("first").agg(F.sum("n").alias("candidates"))
    leaders = members.join(candidates, "first").groupBy("bucket").agg(F.min(F.struct(-F.col("candidates"), "first"))["first"].alias("leader"))
    leaders = stored(leaders, "leaders")
    pairs = (members.join(leaders, "bucket").where("first != leader")
             .select(F.col("first").alias("a"), F.col("leader").alias("b")).distinct())
    led = stored(components(verified(stored(pairs, "pairs"), docs, weights, similarity, key, text)), "led")
    rest = remaining_links(members, leaders, led, docs, weights, similarity, key, text)
    classes = components(led.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest).union(copies))
    keys = docs.select(F.col(key).alias("doc")).where("doc is not null").distinct()
    return (keys.join(classes, keys["doc"] == classes["node"], "left")
            .select("doc", F.coalesce("root", "doc").alias("class_id")))


def texts_of(keys: DataFrame, name: str, docs: DataFrame, key: str, text: str, as_text: str) -> DataFrame:
    """(``name``, ``as_text``): texts of the documents that column ``name`` of ``keys`` lists, and of few others.

    Most documents have no candidate, so a join with these texts moves a part of the corpus only.
    """
    texts = docs.select(F.col(key).alias(name), F.col(text).alias(as_text)).where(F.col(name).isNotNull() & F.col(as_text).isNotNull())
    return maybe_among(texts, keys, name).where("among").drop("among")


def verified(pairs: DataFrame, docs: DataFrame, weights: np.ndarray, similarity: float, key: str, text: str) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity."""

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        found = [similarities(left.slice(i, 256), right.slice(i, 256), weights) for i in range(0, len(left), 256)]
        return pa.array(np.concatenate(found) >= similarity - 1e-6)

    left, right = (texts_of(pairs, name, docs, key, text, side) for name, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").where(close("left", "right")).select("a", "b")


def remaining_links(members: DataFrame, leaders: DataFrame, led: DataFrame, docs: DataFrame, weights: np.ndarray,
                    similarity: float, key: str, text: str) -> DataFrame:
    """Links (a, b) between members of a bucket that are in different classes after the comparison with its leader.

    Members outside their leader's class are compared with the whole bucket. Both sides are
    dealt into blocks, and each two blocks meet in one group, so no group grows with its bucket.
    """
    kind = members.schema["first"].dataType.simpleString()
    classed = members.join(led, members["first"] == led["node"], "left").select("bucket", "n", "first", F.coalesce("root", "first").alias("class"))
    main = leaders.join(led, leaders["leader"] == led["node"], "left").select("bucket", F.coalesce("root", "leader").alias("main"))
    apart = stored(classed.where("n > 2").join(main, "bucket").withColumn("asks", F.col("class") != F.col("main")).drop("main"), "apart")
    asking = apart.where("asks").groupBy("bucket").agg(F.count(F.lit(1)).alias("asking"))
    deal = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "first"), F.ceil(F.col(n) / BLOCK))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.ceil(F.col(n) / BLOCK) - 1)
    meeting = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    asked = F.transform(every("asking"), lambda i: meeting(i, F.col("held_in")))
    asks = F.transform(every("n"), lambda j: meeting(F.col("asks_in"), j))
    blocks = (apart.join(asking, "bucket").withColumn("asks_in", deal(1, "asking")).withColumn("held_in", deal(2, "n"))
              .withColumn("at", F.explode(F.when(F.col("asks"), F.array_union(asked, asks)).otherwise(asked)))
              .select("bucket", "at.i", "at.j", "first", "class", (F.col("asks") & (F.col("at.i") == F.col("asks_in"))).alias("asks")))

    def compare(block: pa.Table) -> pa.Table:
        keys, classes = block["first"].combine_chunks(), block["class"].combine_chunks().dictionary_encode().indices.to_numpy()
        asks = block["asks"].to_numpy()
        links = links_among(block["t"].combine_chunks(), classes, asks, weights, similarity)
        return pa.table({"a": keys.take(pa.array([i for i, _ in links], pa.int64())), "b": keys.take(pa.array([j for _, j in links], pa.int64()))})

    blocks = stored(blocks, "blocks")
    return blocks.join(texts_of(blocks, "first", docs, key, text, "t"), "first").groupBy("bucket", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")
